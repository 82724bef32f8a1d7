"""Logistic regression estimates of how each channel's presence affects a path's conversion odds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
)

from touchcredit.functions.metrics import sum_or_zero
from touchcredit.models.regression import MAX_PASSES, fit_logistic
from touchcredit.operators.ordered import next_non_null, number_rows
from touchcredit.operators.skew import broadcast_if_small
from touchcredit.operators.timeline import build_timeline
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.sources.scratch import checkpoint

EFFECT_SCHEMA = "channel_name string, paths bigint, won_paths bigint, odds_ratio double"


def logistic_channel_effects(
    sessions: DataFrame,
    conversions: DataFrame,
    l2_penalty: float = 1.0,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Estimate odds ratios by logistic regression on converting and non-converting paths, one feature per channel.

    Minimises the total log loss plus `l2_penalty` times half the sum of squared channel coefficients, and
    raises if the fit does not converge. Paths with the same channels and outcome are aggregated into one
    weighted row to reduce the data scanned per pass. Channel names stay in DataFrames; the driver holds
    only a few numbers per channel.
    """
    path_groups = checkpoint(
        build_timeline(sessions, conversions, "channel_name")
        .measure(winner=next_non_null("IF(is_order, id, NULL)"))
        .rows()
        .where("NOT is_order")
        .groupBy("user_id", "winner")
        .agg(expr("sort_array(collect_set(channel_name)) AS channels"))
        .groupBy("channels", expr("IF(winner IS NULL, 0D, 1D)").alias("label"))
        .agg(count("*").alias("paths"))
        .withColumn("kind", monotonically_increasing_id())
    )
    count_aggs = [
        sum_or_zero("paths").alias("paths"),
        sum_or_zero("paths", "label = 1").alias("won_paths"),
    ]
    path_count, conversion_count = path_groups.select(*count_aggs).first()
    if conversion_count in (0, path_count):
        return create_small_dataframe(path_groups.sparkSession, [], EFFECT_SCHEMA)

    path_channels = path_groups.withColumn("channel_name", explode("channels"))
    channel_totals = (
        path_channels.groupBy("channel_name")
        .agg(*count_aggs)
        .withColumn("rarity", -col("paths"))
    )
    channels = number_rows(channel_totals, ["rarity", "channel_name"], "feature")
    channel_count = channels.count()
    training = checkpoint(
        path_channels.join(
            broadcast_if_small(
                channels.select("channel_name", "feature"), channel_count
            ),
            "channel_name",
        )
        .groupBy("kind", "label", col("paths").alias("weight"))
        .agg(array_prepend(collect_list("feature"), 0).alias("features"))
    )
    coefficients = fit_logistic(
        training,
        np.full(channel_count, l2_penalty),
        conversion_count / path_count,
        max_passes=max_passes,
    )
    odds_ratios = pa.table(
        {"feature": np.arange(channel_count + 1), "odds_ratio": np.exp(coefficients)}
    )
    channel_effects = channels.join(
        path_groups.sparkSession.createDataFrame(odds_ratios), "feature"
    )
    return channel_effects.select("channel_name", "paths", "won_paths", "odds_ratio")
