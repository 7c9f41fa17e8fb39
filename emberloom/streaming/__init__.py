"""Structured Streaming jobs that watch a directory for new files and resume from checkpoints."""
