"""Strict parsing of input date and time strings.

All timestamps are timezone-naive and share one clock, so nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

# Spark's casts accept whitespace, unpadded fields and suffixes, so validate the format first.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def try_parse_date(date_col: str) -> Column:
    """Parse a column as a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    text = col(date_col)
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def try_parse_timestamp(date_col: str, time_col: str) -> Column:
    """Parse `yyyy-MM-dd` and `HH:mm:ss` columns as a timestamp, returning null if either is invalid."""
    text = concat(date_col, lit(" "), time_col)
    return when(
        text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    return expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return seconds_between(start_col, end_col) / SECONDS_PER_HOUR


def parse_date(text: str) -> date:
    """Parse a date argument. Raises `ValueError` unless it is a valid `yyyy-MM-dd` date."""
    error_message = f"{text!r} is not a real day written as yyyy-MM-dd"
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(error_message) from None


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of conversion dates, which applies only when both bounds are given."""

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        dates = [parse_date(bound) for bound in (self.start, self.end) if bound]
        if dates != sorted(dates):
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    def select(self, conversions: DataFrame) -> DataFrame:
        """Filter conversions to this range. Bounds are compared as strings to allow predicate pushdown."""
        if not (self.start and self.end):
            return conversions
        return conversions.where(col("conv_date").between(self.start, self.end))
