"""Readers and writers for the file formats, tables and output directories that jobs use."""
