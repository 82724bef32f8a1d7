"""Attribution models that split each conversion among its journey's channels, regardless of touch order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from touchcredit.operators.journeys import (
    JOURNEY_KEY,
    channel_sets,
    channel_touches,
    parse_session_times,
)
from touchcredit.operators.skew import broadcast_if_small
from touchcredit.sources.scratch import checkpoint

MIN_CELLS_PER_TASK = 20_000


def shapley_channel_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute exact Shapley values per channel, valuing a coalition by the journeys it fully covers.

    This game is a sum of unanimity games, one per journey, each requiring all of that journey's channels.
    A unanimity game's value is split equally among those channels, so no coalitions have to be enumerated.
    """
    return (
        channel_sets(sessions, conversions)
        .selectExpr("*", "explode(channels) AS channel_name")
        .groupBy("channel_name")
        .agg(
            expr("sum(journeys) AS journeys"),
            expr("sum(journeys / size(channels)) AS credit"),
            expr("sum(revenue / size(channels)) AS revenue"),
        )
    )


def iterated_channel_weights(
    sessions: DataFrame, conversions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Iteratively estimate each channel's conversions per session, with all weights initialised to 1.

    Each iteration splits every conversion among its touches by weight, then sets each channel's
    weight to its credit per session. Journeys with the same channel mix are aggregated up front.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    mixes = (
        channel_touches(sessions, conversions)
        .groupBy(*JOURNEY_KEY)
        .agg(expr("sort_array(collect_list(struct(channel_name, touches))) AS mix"))
        .groupBy("mix")
        .agg(count("*").alias("journeys"), F.min("conv_id").alias("mix_id"))
    )
    # Cache the rows partitioned and sorted by mix_id so that no iteration has to shuffle or sort them.
    mix_channels = checkpoint(mixes).selectExpr("mix_id", "journeys", "inline(mix)")
    max_partitions = int(
        mix_channels.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    mix_channels = mix_channels.repartition(
        min(1 + mix_channels.count() // MIN_CELLS_PER_TASK, max_partitions), "mix_id"
    )
    mix_channels = mix_channels.sortWithinPartitions("mix_id").persist()
    channels = (
        parse_session_times(sessions)
        .groupBy("channel_name")
        .agg(count("*").alias("sessions"))
    )
    channels = checkpoint(channels.withColumn("weight", lit(1.0)))
    channel_count = channels.count()

    share = expr(
        "journeys * touches * weight / sum(touches * weight) OVER (PARTITION BY mix_id)"
    )
    agg_exprs = [
        expr("max(sessions) AS sessions"),
        expr("sum(share) AS credit"),
        expr("sum(share) / max(sessions) AS weight"),
        expr("max(weight) AS previous_weight"),
    ]
    try:
        for _ in range(iterations):
            weighted = mix_channels.join(
                broadcast_if_small(channels, channel_count), "channel_name"
            )
            channels = checkpoint(
                weighted.withColumn("share", share)
                .groupBy("channel_name")
                .agg(*agg_exprs)
            )
    finally:
        mix_channels.unpersist()
    return channels
