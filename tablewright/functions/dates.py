"""Date arithmetic for dates and timestamps without a time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablewright.functions.text import identifier


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal with second precision, independent of any time zone setting."""
    return expr(
        f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ', 'seconds')}'"
    )


def birth_date(age_column: str, year: int) -> Column:
    """Return 1 January of ``year`` minus the truncated age, or null if that is outside the years 1 to 9999."""
    age = identifier(age_column)
    in_range = f"{age} > {year - 10000} AND {age} < {year}"
    return expr(f"CASE WHEN {in_range} THEN make_date({year} - int({age}), 1, 1) END")


def add_days(column: str, days: int) -> Column:
    """Cast a timestamp to a date and add ``days`` days."""
    return expr(f"date_add(CAST({identifier(column)} AS DATE), {days})")


def interpolate_timestamp(
    fraction_column: str, start: datetime, period: timedelta
) -> Column:
    """Return ``start`` plus the given fraction of ``period``, rounded to the nearest second."""
    seconds = f"bigint(rint({identifier(fraction_column)} * {period.total_seconds()}D))"
    return timestamp_ntz_literal(start) + expr(f"{seconds} * INTERVAL 1 SECOND")
