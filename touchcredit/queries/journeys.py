"""Queries for customer journeys and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.functions.times import DateRange, hours_between
from touchcredit.operators import timeline
from touchcredit.operators.journeys import touches, with_cost
from touchcredit.plans import journeys
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.sources.scratch import new_folder
from touchcredit.tables import CONVERSIONS, COSTS, INPUT_TABLES, SESSIONS


def filter_conversion_dates(
    spark: SparkSession,
    folder: str,
    start_date: str = "2024-02-01",
    end_date: str = "2024-02-14",
) -> DataFrame:
    """Filter conversions to an inclusive date range."""
    return DateRange(start_date, end_date).select(
        read_table(spark, folder, CONVERSIONS)
    )


def attach_session_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return every session with its cost, or null if it has none."""
    return with_cost(*read_tables(spark, folder, SESSIONS, COSTS))


def journey_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each conversion to its user's sessions at or before it, adding the hours to conversion."""
    touches_df = touches(*read_tables(spark, folder, SESSIONS, CONVERSIONS))
    time_cols = ("session_datetime", "conv_datetime")
    return touches_df.select(
        "conv_id",
        "session_id",
        "user_id",
        *time_cols,
        hours_between(*time_cols).alias("time_to_conv"),
    )


def build_journeys(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Build a validated journey per conversion, with each touch's position, cost and time to conversion."""
    return journeys.build_validated_journeys(
        *read_tables(spark, folder, *INPUT_TABLES), start_date, end_date
    )


def export_journeys(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Write all journeys to sorted files and return each touch with its position in the export."""
    inputs = read_tables(spark, folder, *INPUT_TABLES)
    output_path = new_folder(spark, "export")
    position_cols = ("file_position", "conv_id", "session_id", "position")
    detail_cols = (
        "user_id",
        "channel_name",
        "session_datetime",
        "revenue",
        "cost",
        "time_to_conv",
    )
    return journeys.export_journeys(*inputs, output_path, start_date, end_date).select(
        *position_cols, *detail_cols
    )


def journey_stats(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Return a single-row summary of all journeys: counts, channels, date range and revenue."""
    return journeys.log_journey_stats(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS), start_date, end_date
    )


def won_and_lost_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sessions to converting and non-converting paths, starting a new path after each conversion."""
    return timeline.won_and_lost_paths(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )
