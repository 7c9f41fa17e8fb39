"""Batch jobs that read raw files and publish their results to an output directory."""
