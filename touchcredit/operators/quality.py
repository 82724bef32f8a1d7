"""Data quality checks for keys, nulls and timestamps. Checks report violations and never drop rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from touchcredit.functions.times import try_parse_timestamp
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import (
    EVENT_TIME_COLUMNS,
    FEED_TARGETS,
    ENGAGEMENT_FLAGS,
    Table,
    require_columns,
)

log = logging.getLogger(__name__)

# Columns required to score a journey.
REQUIRED_JOURNEY_COLUMNS = (
    "conv_id",
    "user_id",
    "session_id",
    "channel_name",
    *ENGAGEMENT_FLAGS,
)


def null_profile(touches: DataFrame) -> DataFrame:
    """Return the `null_count` and total `touches` for each required column. Raise if a column is missing."""
    require_columns(touches.columns, REQUIRED_JOURNEY_COLUMNS, "the journey table")
    null_rules = {
        name: f"count_if({name} IS NULL)" for name in REQUIRED_JOURNEY_COLUMNS
    }
    return _count_violations(touches, null_rules).toDF(
        "column_name", "null_count", "touches"
    )


def report_nulls(touches: DataFrame) -> DataFrame:
    """Log a warning for each required column that has nulls, and return the profile."""
    profile = checkpoint(null_profile(touches))
    for name, null_count, row_count in profile.where("null_count > 0").collect():
        log.warning("%s is null in %d of %d touches", name, null_count, row_count)
    return profile


def count_feed_violations(deliveries: DataFrame, feed: Table) -> DataFrame:
    """Count the distinct feed records that violate each constraint of the target table.

    `repeated_row` counts exact duplicates and `repeated_key` counts additional versions of a key.
    """
    target = FEED_TARGETS[feed]
    deduplicated = deliveries.groupBy(*feed.columns).agg(count("*").alias("copies"))
    rules = {
        "repeated_row": "coalesce(sum(copies - 1), 0)",
        **_build_constraint_rules(target),
    }
    violations = _count_violations(_with_time_check(deduplicated, target), rules)
    return violations.selectExpr(
        f"'{feed.name}' AS feed", "rule", "violations", "row_count AS deliveries"
    )


def count_table_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each constraint of a stored table. Parquet does not enforce constraints."""
    violations = _count_violations(
        _with_time_check(df, table), _build_constraint_rules(table)
    )
    return violations.selectExpr(f"'{table.name}' AS table_name", "*")


def _build_constraint_rules(table: Table) -> dict[str, str]:
    key = ", ".join(table.key)
    rules = {f"null:{name}": f"count_if({name} IS NULL)" for name in table.required}
    rules["repeated_key"] = f"count({key}) - count(DISTINCT {key})"
    if table in EVENT_TIME_COLUMNS:
        rules["bad_time"] = "count_if(bad_time)"
    return rules


def _with_time_check(df: DataFrame, table: Table) -> DataFrame:
    if table not in EVENT_TIME_COLUMNS:
        return df
    date_col, time_col = EVENT_TIME_COLUMNS[table]
    is_populated = expr(f"{date_col} IS NOT NULL AND {time_col} IS NOT NULL")
    return df.withColumn(
        "bad_time", is_populated & try_parse_timestamp(date_col, time_col).isNull()
    )


def _count_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Evaluate each rule's SQL aggregate in a single pass and return one row per rule."""
    entries = ", ".join(f"'{rule}', {aggregate}" for rule, aggregate in rules.items())
    counts = df.selectExpr(f"map({entries}) AS counts", "count(*) AS row_count")
    return counts.select(explode("counts").alias("rule", "violations"), "row_count")
