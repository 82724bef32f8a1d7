"""Confidence intervals for each channel's return on ad spend (ROAS), using a user-level Poisson bootstrap."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from touchcredit.functions.metrics import safe_divide, sum_columns
from touchcredit.operators.report import session_amounts

# The increment and the two mixing steps of the SplitMix64 random number generator.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

SUBTOTAL_SCHEMA = "channel_name string, resample bigint, payers bigint, cost double, ihc_revenue double"


def bootstrap_roas_intervals(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame,
    credit: DataFrame,
    num_resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute each paid channel's observed `roas` with its 95% bootstrap confidence interval and standard error.

    Each resample weights a user by a Poisson count derived deterministically from the user id and `seed`.
    All resamples are therefore computed in one pass and are reproducible across reruns and task retries.
    """
    user_totals = (
        session_amounts(sessions, conversions, costs, credit)
        .where("cost <> 0 OR ihc_revenue <> 0")
        .groupBy("channel_name", "user_id")
        .agg(*sum_columns("cost", "ihc_revenue"))
        .select(
            "channel_name",
            xxhash64(lit(seed), "user_id").alias("user_seed"),
            "cost",
            "ihc_revenue",
        )
    )
    return (
        user_totals.mapInArrow(
            partial(_compute_subtotals, num_resamples), SUBTOTAL_SCHEMA
        )
        .groupBy("channel_name", "resample")
        .agg(
            *sum_columns("payers"),
            safe_divide("sum(ihc_revenue)", "sum(cost)").alias("value"),
        )
        .withColumn("resampled", expr("IF(resample > 0, value, NULL)"))
        .groupBy("channel_name")
        .agg(
            expr("max(payers) AS paid_users"),
            expr("max(IF(resample = 0, value, NULL)) AS roas"),
            expr("percentile(resampled, 0.025) AS roas_low"),
            expr("percentile(resampled, 0.975) AS roas_high"),
            expr("stddev(resampled) AS roas_se"),
        )
        .where("roas IS NOT NULL")
    )


def _compute_subtotals(
    num_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums per channel and resample. Resample 0 is the original sample."""
    for batch in batches:
        channels = batch["channel_name"].dictionary_encode()
        amounts = np.stack([batch["cost"].to_numpy(), batch["ihc_revenue"].to_numpy()])
        weights = draw_poisson_counts(batch["user_seed"].to_numpy(), 1 + num_resamples)
        weights[:, 0] = 1
        for channel_index, channel in enumerate(channels.dictionary):
            channel_mask = channels.indices.to_numpy() == channel_index
            cost, revenue = np.einsum(
                "au,ur->ar", amounts[:, channel_mask], weights[channel_mask]
            )
            yield pa.record_batch(
                {
                    "channel_name": pa.repeat(channel, len(cost)),
                    "resample": np.arange(len(cost)),
                    "payers": np.full(len(cost), np.sum(amounts[0, channel_mask] > 0)),
                    "cost": cost,
                    "ihc_revenue": revenue,
                }
            )


def draw_poisson_counts(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Draw a row of Poisson(1) counts for each 64-bit seed. Each count uses 16 random bits."""
    steps = np.arange(1, math.ceil(num_draws / 4) + 1, dtype=np.uint64)
    bits = seeds.view(np.uint64)[:, None] + steps * SPLITMIX_INCREMENT
    for shift, multiplier in SPLITMIX_STEPS:
        bits = (bits ^ (bits >> shift)) * multiplier
    bits ^= bits >> 31

    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    inverse_cdf = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(
        np.uint8
    )
    return inverse_cdf[bits.view(np.uint16)[:, :num_draws]]
