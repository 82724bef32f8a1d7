"""Approximate audience sizes and time-to-conversion quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from touchcredit.functions.times import hours_between
from touchcredit.operators.journeys import touches
from touchcredit.operators.ordered import number_rows
from touchcredit.operators.report import filter_valid_dates, preceding_days
from touchcredit.tables import Table

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DAILY_AUDIENCES = Table(
    "daily_audiences",
    {
        "channel_name": "string",
        "date": "date",
        "sessions": "bigint",
        "audience": "binary",
    },
    key=("channel_name", "date"),
)


def _build_user_sketch() -> Column:
    # Hash IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION).alias("audience")


def _size(sketch: str | Column) -> Column:
    # Union the sketch with itself; otherwise its estimate varies slightly with insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def daily_audiences(sessions: DataFrame) -> DataFrame:
    """Return the session count and an HLL sketch of users for each channel and valid date."""
    daily_groups = sessions.groupBy("channel_name", col("event_date").alias("date"))
    return filter_valid_dates(
        daily_groups.agg(count("*").alias("sessions"), _build_user_sketch())
    )


def channel_reach(audiences: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct users per day and over the trailing `window_days`, using only the daily sketches."""
    rolling_sketches = audiences.withColumn(
        "period", hll_union_agg("audience").over(preceding_days(window_days - 1))
    )
    user_count_cols = (
        _size("audience").alias("users_day"),
        _size("period").alias(f"users_{window_days}d"),
    )
    return rolling_sketches.select("channel_name", "date", "sessions", *user_count_cols)


def audience_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels.

    Only sketches are joined, one per channel. The intersection is derived by inclusion-exclusion:
    the sum of the two audience sizes minus the size of their union.
    """
    channel_sketches = number_rows(
        sessions.groupBy("channel_name").agg(_build_user_sketch()),
        ["channel_name"],
        "number",
    )
    left = channel_sketches.selectExpr(
        "number", "channel_name AS channel_a", "audience AS a"
    )
    right = channel_sketches.where("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number",
        "channel_name AS channel_b",
        "audience AS b",
    )
    overlap = _size("a") + _size("b") - col("either_users")
    return (
        left.join(right, "number")
        .withColumn("either_users", _size(hll_union("a", "b")))
        .withColumn("both_users", greatest(lit(0), least(overlap, "either_users")))
        .selectExpr(
            "channel_a",
            "channel_b",
            "either_users",
            "both_users",
            "both_users / either_users AS jaccard",
        )
    )


def time_to_conversion_quantiles(
    sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum hours from touch to conversion for each channel."""
    return (
        touches(sessions, conversions)
        .withColumn("hours", hours_between("session_datetime", "conv_datetime"))
        .groupBy("channel_name")
        .agg(
            count("*").alias("touches"),
            percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
            F.max("hours").alias("max_hours"),
        )
        .selectExpr(
            "channel_name",
            "touches",
            "at[0] AS p50_hours",
            "at[1] AS p90_hours",
            "at[2] AS p99_hours",
            "max_hours",
        )
    )
