"""Batch jobs that read from input paths, write to output paths and return the written data."""
