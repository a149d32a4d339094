"""Long-running Structured Streaming jobs.

Most keep their state in Parquet tables, because recursion cannot be expressed as a streaming plan
and other teams need to read that state. Spark's state store holds only job-private keyed state.
There are no watermarks: any node can move at any time, and there is no lateness threshold.
"""
