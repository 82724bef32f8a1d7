"""Validate, build, export and summarise the journeys for a run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from touchcredit.functions.times import DateRange
from touchcredit.operators.journeys import build_journeys, touches
from touchcredit.operators.quality import REQUIRED_JOURNEY_COLUMNS, report_nulls
from touchcredit.operators.timeline import journey_stats
from touchcredit.sources.journey_files import read_journey_files, write_journey_files
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import CONVERSIONS, SESSIONS, require_columns

log = logging.getLogger(__name__)


def validate_journeys(sessions: DataFrame, conversions: DataFrame) -> None:
    """Check for missing columns and report nulls in the required journey columns. No rows are dropped.

    Touches can only contain nulls if their inputs do, which is cheap to check using Parquet
    statistics. Touches are therefore only built and counted when the inputs contain nulls.
    """
    null_dfs = []
    for df, table in ((sessions, SESSIONS), (conversions, CONVERSIONS)):
        require_columns(df.columns, table.columns, table.name)
        any_null = " OR ".join(
            f"{name} IS NULL"
            for name in REQUIRED_JOURNEY_COLUMNS
            if name in table.types
        )
        null_dfs.append(df.where(any_null).select("user_id"))
    if DataFrame.union(*null_dfs).count():
        report_nulls(touches(sessions, conversions))
    else:
        log.info("0 nulls in %s", ", ".join(REQUIRED_JOURNEY_COLUMNS))


def build_validated_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Validate and build journeys for the conversions in the date range."""
    conversions = DateRange(start_date, end_date).select(conversions)
    validate_journeys(sessions, conversions)
    return build_journeys(sessions, conversions, costs)


def export_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame,
    output_path: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Overwrite `output_path` with the sorted journeys in the date range and read the export back."""
    write_journey_files(
        build_validated_journeys(sessions, conversions, costs, start_date, end_date),
        output_path,
    )
    return read_journey_files(sessions.sparkSession, output_path)


def log_journey_stats(
    sessions: DataFrame,
    conversions: DataFrame,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Validate the journeys in the date range, then log and return their statistics as a single row."""
    conversions = DateRange(start_date, end_date).select(conversions)
    validate_journeys(sessions, conversions)
    stats = checkpoint(journey_stats(sessions, conversions))
    log.info("journey statistics: %s", stats.first().asDict())
    return stats
