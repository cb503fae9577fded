"""Date arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
# Sentinel month for rows with a null or out-of-range timestamp.
NO_MONTH = 0

_END_OF_YEAR_9999 = 253_402_300_799


def is_valid_epoch(col_name: str) -> Column:
    """Check whether the epoch seconds fall within the UTC years 1970 to 9999."""
    return F.col(col_name).between(0, _END_OF_YEAR_9999)


def year_month(col_name: str, time_zone: str = "UTC") -> Column:
    """Return the month in ``time_zone`` as a yyyyMM integer, or ``NO_MONTH`` for null or out-of-range input."""
    seconds = F.col(col_name)
    if time_zone != "UTC":
        seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
        )
    date = F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
    return (
        F.when(is_valid_epoch(col_name), F.year(date) * 100 + F.month(date))
        .otherwise(NO_MONTH)
        .cast("bigint")
    )


def next_month(col_name: str) -> Column:
    """Add one month to a yyyyMM integer column."""
    month = F.col(col_name)
    return F.when(month % 100 == 12, month + 100 - 11).otherwise(month + 1)


def period_start(seconds: Column, length: int) -> Column:
    """Round epoch seconds down to a multiple of ``length`` seconds."""
    return seconds - F.pmod(seconds, F.lit(length))


def day_number(col_name: str) -> Column:
    """Return the number of UTC days since the epoch, negative before 1970. Defined for every bigint."""
    return F.expr(f"{col_name} DIV {DAY} - if({col_name} % {DAY} < 0, 1, 0)")


def second_of_day(col_name: str) -> Column:
    """Return the seconds since midnight UTC."""
    return F.pmod(col_name, F.lit(DAY))


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour and return it as epoch seconds."""
    return period_start(F.unix_seconds(timestamp_col), HOUR)
