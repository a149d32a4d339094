"""Parquet datasets on shared storage: scratch tables, outputs and state for long-running jobs."""
