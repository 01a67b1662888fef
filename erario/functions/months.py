"""Calendar arithmetic on reference months."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds

from erario.schema import Month


def month_serial() -> Column:
    """Return the row's reference month as a serial number, matching :attr:`erario.schema.Month.serial`."""
    return 12 * col("ano_referencia") + col("mes_referencia") - 1


def month_from_serial(serial: Column) -> list[Column]:
    """Convert a month serial number to the reference year and month columns."""
    return [
        floor(serial / 12).alias("ano_referencia"),
        (serial % 12 + 1).cast("bigint").alias("mes_referencia"),
    ]


def in_months(months: Iterable[Month]) -> Column:
    """Check whether the row's reference month is in ``months``."""
    return month_serial().isin([month.serial for month in months])


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
