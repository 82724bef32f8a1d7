"""Queries that read, initialize, merge into and delete from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import feeds
from touchcredit.plans import merges, retention, typed_inputs
from touchcredit.plans.setup import describe_tables, set_up, create_scratch_store
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.sources.scratch import new_folder
from touchcredit.tables import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    INPUT_TABLES,
    SESSION_FEED,
    SESSIONS,
    STORED_TABLES,
)


def scan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read sessions with their declared schema and parse the date and time."""
    return typed_inputs.with_typed_time(read_table(spark, folder, SESSIONS), SESSIONS)


def scan_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Read conversions with their declared schema and parse the date and time."""
    return typed_inputs.with_typed_time(
        read_table(spark, folder, CONVERSIONS), CONVERSIONS
    )


def scan_session_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Read session costs with their declared schema, preserving null costs."""
    return read_table(spark, folder, COSTS)


def setup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run setup twice on a store with only the inputs. Setup is idempotent, so the second run creates nothing."""
    store = create_scratch_store(spark, folder, *INPUT_TABLES)
    first_run, second_run = (
        set_up(store).selectExpr(f"{run} AS run", "*") for run in (1, 2)
    )
    return first_run.unionByName(second_run)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each of the five stored tables exists, and its row count."""
    return describe_tables(
        create_scratch_store(spark, folder, *STORED_TABLES).snapshot()
    ).drop("column_names")


def load_typed_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write sessions and conversions as typed tables partitioned by day, and return their union."""
    inputs = read_tables(spark, folder, *INPUT_TABLES)
    sessions, conversions = typed_inputs.load_typed_inputs(
        *inputs, new_folder(spark, "typed")
    )
    common_cols = ("user_id", "day", "happened_at")
    session_events = sessions.selectExpr(
        "'session' AS kind",
        "session_id AS id",
        *common_cols,
        "channel_name",
        "cost AS amount",
    )
    conversion_events = conversions.selectExpr(
        "'conversion' AS kind", "conv_id AS id", *common_cols, "revenue AS amount"
    )
    return session_events.unionByName(conversion_events, allowMissingColumns=True)


def merge_session_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the session feed and return the session table with each row's merge outcome."""
    return merges.merge_sessions(
        create_scratch_store(spark, folder, SESSIONS),
        read_table(spark, folder, SESSION_FEED),
    )


def merge_conversion_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the conversion feed and return the conversion table with the previous values of corrected rows."""
    store = create_scratch_store(spark, folder, CONVERSIONS)
    return merges.merge_conversions(store, read_table(spark, folder, CONVERSION_FEED))


def restate_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cost feed and return the change in each channel's daily spend."""
    return merges.restate_costs(
        create_scratch_store(spark, folder, SESSIONS, COSTS),
        read_table(spark, folder, COST_FEED),
    )


def journeys_to_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored conversions whose journeys the session feed would change."""
    return feeds.find_journeys_to_rescore(
        *read_tables(spark, folder, SESSION_FEED, SESSIONS, CONVERSIONS)
    )


def erase_inactive_users(
    spark: SparkSession, folder: str, cutoff: str = "2024-02-01"
) -> DataFrame:
    """Delete users inactive since `cutoff` and summarize the deleted and retained data per table."""
    return retention.erase_inactive_users(
        create_scratch_store(spark, folder, *retention.AMOUNTS), cutoff
    )
