"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    micros = f"unix_micros({timestamp_col})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) "
        f"DIV {MICROS_PER_DAY}))"
    )


def elapsed_ms(start_col: str, end_col: str) -> Column:
    """Return whole milliseconds between two timestamp columns, clamping negative values to 0."""
    return expr(
        f"greatest(unix_micros({end_col}) - unix_micros({start_col}), 0) DIV 1000"
    )


def sent_before(cutoff: datetime) -> Column:
    """Return whether ``sent_at`` is before ``cutoff``, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise ValueError(f"{cutoff} has no time zone")
    return expr(f"sent_at < TIMESTAMP '{cutoff.isoformat()}'")
