"""Removal effects in a first-order Markov chain of the observed paths.

Removing a channel loses exactly the conversions that pass through it: the probability of reaching it times
the probability of converting from it. Neither changes when other states are eliminated, that is, when
transitions into them are replaced by transitions to their successors. Channels are therefore split into
blocks by frequency, and the sparse chain is reduced to each block and solved. The most frequent block is
never eliminated, since that would make the transition matrix dense.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from touchcredit.functions.metrics import sum_or_zero
from touchcredit.operators.ordered import next_non_null, number_rows
from touchcredit.operators.timeline import build_timeline
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.sources.scratch import checkpoint

# A task inverts a matrix spanning at most two blocks, which takes 32 MB.
BLOCK_CHANNELS = 1_000
# Channel states are numbered from 1. Transitions to the non-converting (null) state are omitted.
WON_STATE = 0


def markov_removal_effect(
    sessions: DataFrame, conversions: DataFrame, block_channels: int = BLOCK_CHANNELS
) -> DataFrame:
    """Compute each channel's removal effect (the fraction of conversions lost without it) and attributed credit.

    Paths restart after each order, and the sessions after a user's last order form a non-converting path.
    The result is empty if no path converts.
    """
    transitions = checkpoint(
        build_timeline(sessions, conversions, "channel_name")
        .measure(next=next_non_null("struct(channel_name, is_order)"))
        .rows()
        .where("NOT is_order")
        .selectExpr(
            "channel_name",
            "next.channel_name AS next_name",
            "next.is_order <=> true AS wins",
        )
        .groupBy("channel_name", "next_name", "wins")
        .count()
    )
    channel_count, conversion_count = transitions.select(
        count_distinct("channel_name"), sum_or_zero("count", "wins")
    ).first()
    if not conversion_count:
        return create_small_dataframe(
            transitions.sparkSession,
            [],
            "channel_name string, removal_effect double, credit double",
        )

    visit_counts = (
        transitions.groupBy("channel_name")
        .agg(F.sum("count").alias("visits"))
        .withColumn("rarity", -col("visits"))
    )
    channels = number_rows(visit_counts, ["rarity", "channel_name"], "source")
    chain = (
        transitions.join(channels, "channel_name")
        .join(
            channels.selectExpr("channel_name AS next_name", "source AS target"),
            "next_name",
            "left",
        )
        .selectExpr(
            "source",
            f"IF(wins, {WON_STATE}, target) AS target",
            "count / visits AS value",
        )
        .dropna()
    )
    blocks = [
        (start, start + block_channels - 1)
        for start in range(1, channel_count + 1, block_channels)
    ]
    solutions = reduce(DataFrame.union, _solve_blocks(checkpoint(chain), blocks[1:]))
    wins_per_visit = solutions.groupBy("source").agg(F.min("wins").alias("wins"))
    channel_stats = channels.join(wins_per_visit, "source", "left")
    lost_conversions = checkpoint(
        channel_stats.selectExpr("channel_name", "visits * coalesce(wins, 0) AS wins")
    )
    return lost_conversions.select(
        "channel_name",
        (col("wins") / conversion_count).alias("removal_effect"),
        (
            col("wins")
            / lost_conversions.select(F.sum("wins")).scalar()
            * conversion_count
        ).alias("credit"),
    )


def _solve_blocks(
    chain: DataFrame, blocks: list[tuple[int, int]]
) -> Iterator[DataFrame]:
    """Yield solutions for `blocks` and the most frequent block, bisecting recursively to share elimination work."""
    if len(blocks) <= 1:
        yield chain.groupBy().applyInArrow(
            _compute_wins_per_visit, "source long, wins double"
        )
        return
    halves = blocks[: len(blocks) // 2], blocks[len(blocks) // 2 :]
    for retained, eliminated in (halves, halves[::-1]):
        yield from _solve_blocks(
            reduce(_eliminate_block, reversed(eliminated), chain), retained
        )


def _eliminate_block(chain: DataFrame, block: tuple[int, int]) -> DataFrame:
    """Eliminate the block's states from the chain, replacing paths through them with direct transitions."""
    from_block = col("source").between(*block)
    to_block = col("target").between(*block)
    internal = chain.where(from_block & to_block)
    outgoing = chain.where(from_block & ~to_block)
    internal_visits = internal.groupBy().applyInArrow(
        _compute_later_visits, "source long, target long, value double"
    )
    exit_probs = _sum_entries(
        outgoing.union(_multiply_entries(internal_visits, outgoing))
    )
    return checkpoint(
        _sum_entries(
            chain.where(~from_block & ~to_block).union(
                _multiply_entries(chain.where(~from_block & to_block), exit_probs)
            )
        )
    )


def _compute_expected_visits(transitions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the states (`WON_STATE` first) and the fundamental matrix of expected visits, including the initial one."""
    sources = transitions["source"].to_numpy()
    targets = transitions["target"].to_numpy()
    states = np.unique(np.concatenate([[WON_STATE], sources, targets]))
    system = np.eye(len(states))
    system[
        np.searchsorted(states, sources), np.searchsorted(states, targets)
    ] -= transitions["value"].to_numpy()
    return states, np.linalg.inv(system)


def _compute_later_visits(transitions: pa.Table) -> pa.Table:
    states, visits = _compute_expected_visits(transitions)
    visits -= np.eye(len(states))
    sources, targets = np.nonzero(visits > 0)
    return pa.table(
        {
            "source": states[sources],
            "target": states[targets],
            "value": visits[sources, targets],
        }
    )


def _compute_wins_per_visit(transitions: pa.Table) -> pa.Table:
    """Divide each channel's conversion probability by the expected number of visits to it once reached."""
    states, visits = _compute_expected_visits(transitions)
    return pa.table({"source": states, "wins": visits[:, 0] / np.diag(visits)})


def _multiply_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.toDF("source", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return joined.selectExpr("source", "target", "first * second AS value")


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source", "target").agg(F.sum("value").alias("value"))
