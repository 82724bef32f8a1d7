"""Sample a weighted mixture of sources using hierarchical token budgets.

The token budget is allocated down a tree, by default domain, language and source. Each node splits its
budget among its children by weight. A child with too few tokens is capped at its capacity and the surplus
is redistributed to its siblings, so a shortfall propagates upwards only if the parent as a whole lacks capacity.

Each leaf fills its quota with full epochs of its documents, then a partial epoch in seeded hash order.
The partial epoch's cutoff is found from token totals per hash range, so no task sorts more than about the
square root of a leaf's document count, and documents are selected without shuffling their text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from touchcredit.llm.columns import text_or_empty, row_as_struct, word_count
from touchcredit.operators.skew import broadcast_if_small
from touchcredit.sources.scratch import checkpoint

DRAW_BITS = 62
ADDED_COLUMNS = ("epoch", "n_tokens", "leaf_quota")


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    `weights` maps a path such as `("web", "en")` to its weight relative to its siblings. `"*"` is a wildcard,
    and the matching path with the fewest wildcards takes precedence. Weights default to 1, and 0 excludes a
    branch. The budget is `tokens` if set, otherwise `share` of the corpus. Each document is used at most
    `max_epochs` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.share, self.tokens or 0)
        ):
            raise ValueError("weights and budgets must be finite and not negative")
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                f"each weight needs a path through the levels {self.levels}"
            )
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at `depth` along `path`."""
        weight = lit(1.0)
        for pattern in sorted(
            (p for p in self.weights if len(p) == depth), key=lambda p: -p.count("*")
        ):
            matches = lit(True)
            for level, value in enumerate(pattern):
                matches = (
                    matches if value == "*" else matches & path[level].eqNullSafe(value)
                )
            weight = when(matches, float(self.weights[pattern])).otherwise(weight)
        return weight


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and zero-based `epoch`, with `n_tokens` and `leaf_quota` added.

    `docs` must have `doc_id`, `text` and the columns in `config.levels`. `n_tokens` is the token count per row
    and defaults to the word count. Documents are never split, so a leaf may exceed its quota by less than the
    size of its last document. The sample is deterministic for the same rows and seed.

    Nulls in a level or id are treated as ordinary values. Null and empty texts count as zero tokens and can
    still be sampled, but leaves with no tokens are excluded. Duplicate rows with the same id and text all
    count towards the quota and are sampled together. Empty input returns an empty result.
    """
    n_tokens = (
        word_count(text_or_empty())
        if n_tokens is None
        else greatest(n_tokens.cast("long"), lit(0))
    )
    keyed_docs = docs.select(
        array(*(col(level).cast("string") for level in config.levels)).alias("leaf"),
        xxhash64("doc_id", "text").alias("identity"),
        n_tokens.alias("n_tokens"),
        row_as_struct(docs.drop(*ADDED_COLUMNS)).alias("row"),
    )
    sizes = checkpoint(keyed_docs.drop("row"))
    leaves = checkpoint(
        sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("documents")
        )
    )
    leaf_count = leaves.count()
    plans = checkpoint(
        leaves.join(compute_leaf_quotas(leaves, config), "leaf").select(
            "leaf",
            "leaf_quota",
            expr("leaf_quota div supply").alias("whole_epochs"),
            expr("leaf_quota % supply").alias("remainder"),
            expr(f"{1 << DRAW_BITS} div ceil(sqrt(documents))").alias("slice_width"),
        )
    )
    sample_key = shiftrightunsigned(
        xxhash64(lit(config.seed), "whole_epochs", "identity"), 64 - DRAW_BITS
    )
    candidates = sizes.join(broadcast_if_small(plans, leaf_count), "leaf").withColumn(
        "draw", sample_key
    )
    plans = checkpoint(
        plans.join(_find_sampling_cutoffs(candidates, leaf_count), "leaf", "left")
    )

    n_epochs = (
        col("whole_epochs") + when(sample_key <= col("last_draw"), 1).otherwise(0)
    ).cast("int")
    sampled = keyed_docs.join(broadcast_if_small(plans, leaf_count), "leaf").where(
        n_epochs > 0
    )
    return sampled.withColumn("epoch", explode(sequence(lit(0), n_epochs - 1))).select(
        "row.*", *ADDED_COLUMNS
    )


def compute_leaf_quotas(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute `leaf_quota` for each eligible leaf from its path (`leaf`) and available tokens (`supply`)."""
    budget = config.tokens
    if budget is None:
        budget = config.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    depths = range(1, len(config.levels) + 1)
    eligible_leaves = leaves.where("supply > 0")
    for depth in depths:
        eligible_leaves = eligible_leaves.where(config.weight(col("leaf"), depth) > 0)

    quotas = None
    for depth in depths:
        capacity = (F.sum("supply") * float(config.max_epochs)).alias("capacity")
        nodes = eligible_leaves.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(
            capacity
        )
        weight = config.weight(col("node"), depth)
        nodes = nodes.withColumns(
            {"parent": F.slice("node", 1, depth - 1), "weight": weight}
        )
        if quotas is None:
            quotas = _allocate_budget(nodes.withColumn("budget", lit(float(budget))))
        else:
            quotas = _allocate_budget(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    return quotas.select(
        col("node").alias("leaf"), F.round("quota").cast("long").alias("leaf_quota")
    )


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's `budget` by `weight`, capping each node at its `capacity` (weighted water-filling).

    Siblings are sorted by saturation point. Each gives a candidate rate per unit of weight, assuming that all
    preceding siblings are saturated and the rest share the remaining budget. The true rate is the maximum.
    """
    siblings = Window.partitionBy("parent")
    saturation = col("capacity") / col("weight")
    prefix_window = siblings.orderBy(saturation, "node").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = siblings.orderBy(saturation.desc(), desc("node")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = col("budget") - coalesce(
        F.sum("capacity").over(prefix_window), lit(0.0)
    )
    rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(suffix_window)
    )
    return rates.select(
        "node",
        least("capacity", col("weight") * F.max("rate").over(siblings)).alias("quota"),
    )


def _find_sampling_cutoffs(candidates: DataFrame, leaf_count: int) -> DataFrame:
    """For each leaf with a partial epoch, find the inclusive hash cutoff (`last_draw`) that covers its `remainder`."""
    bucketed = candidates.where("remainder > 0").withColumn(
        "slice", expr("draw div slice_width")
    )
    cutoff_buckets = _find_cumulative_cutoff(bucketed, "slice")
    boundary_rows = bucketed.drop("remainder").join(
        broadcast_if_small(cutoff_buckets, leaf_count), ["leaf", "slice"]
    )
    return _find_cumulative_cutoff(boundary_rows, "draw").select(
        "leaf", col("draw").alias("last_draw")
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches its `remainder`.

    The returned `remainder` is the number of tokens still needed after all preceding values.
    """
    totals = df.groupBy("leaf", "remainder", order_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    remainders = totals.withColumn("remainder", col("remainder") - preceding_tokens)
    return remainders.where("0 < remainder AND remainder <= tokens").drop("tokens")
