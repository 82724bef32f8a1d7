"""Write sessions and orders with typed dates and timestamps, partitioned by day to allow partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchcredit.functions.times import try_parse_date, try_parse_timestamp
from touchcredit.operators.journeys import with_cost
from touchcredit.session import run_concurrently
from touchcredit.tables import EVENT_TIME_COLUMNS, CONVERSIONS, SESSIONS, Table


def with_typed_time(df: DataFrame, table: Table) -> DataFrame:
    """Add `happened_at` and `day`. Invalid strings parse to null; values are not trimmed or repaired."""
    date_col, time_col = EVENT_TIME_COLUMNS[table]
    return df.withColumns(
        {
            "happened_at": try_parse_timestamp(date_col, time_col),
            "day": try_parse_date(date_col),
        }
    )


def load_typed_inputs(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame, folder: str
) -> list[DataFrame]:
    """Write `sessions` (joined with costs) and `conversions` under a new folder, and read both back.

    Rows without a valid date go to the null `day` partition and keep their original strings.
    """
    return run_concurrently(
        sessions.sparkSession,
        lambda: _write_by_day(
            with_typed_time(with_cost(sessions, costs), SESSIONS), f"{folder}/sessions"
        ),
        lambda: _write_by_day(
            with_typed_time(conversions, CONVERSIONS), f"{folder}/conversions"
        ),
    )


def _write_by_day(df: DataFrame, path: str) -> DataFrame:
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
