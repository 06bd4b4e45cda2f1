"""UTC date and hour expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return expr(
        f"timestamp_seconds(unix_seconds({column}) - pmod(unix_seconds({column}), 3600))"
    )
