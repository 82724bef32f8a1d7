"""Salted joins for skewed data.

Placeholder ids and bots can account for a large share of all sessions. These hot keys are detected by
sampling and salted across many tasks. Sampling affects only partitioning, never the result.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.sources.scratch import checkpoint

TASK_ROWS_SETTING = "spark.touchcredit.taskRows"
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Approximate in-memory size of one touch during scoring.
ROW_BYTES_IN_MEMORY = 256
SAMPLED_ROWS_PER_TASK = 100
# Cap the tasks per key, since the other side of the join is replicated for each one.
MAX_TASKS_PER_KEY = 20_000
# Salts are hash-partitioned across tasks, so many small buckets balance better than a few large ones.
SALTS_PER_TASK = 8

MAX_BROADCAST_ROWS = 100_000


def get_max_task_rows(rows: DataFrame) -> int:
    """Return the per-task row limit for one key, derived from Spark's advisory partition size unless configured."""
    conf = rows.sparkSession.conf
    if configured_limit := conf.get(TASK_ROWS_SETTING, None):
        return int(configured_limit)
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", conf.get(TASK_BYTES_SETTING).strip().lower()
    ).groups()
    return max(int(number) * 1024 ** " kmgtp".index(unit) // ROW_BYTES_IN_MEMORY, 1)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the known row `count` is within the limit; otherwise return `rows` unchanged."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


@dataclass(frozen=True)
class HotKeys:
    """Values of `columns` too frequent for one task. `table` holds each hash (`_hot_key`) and salt count (`_salts`)."""

    columns: tuple[str, ...]
    table: DataFrame | None = None

    @classmethod
    def find(cls, rows: DataFrame, *columns: str) -> HotKeys:
        """Detect keys that exceed the per-task row limit. This triggers evaluation of `rows`."""
        max_rows = get_max_task_rows(rows)
        # Distinct rows take at least one byte each, so an input this small cannot contain a hot key.
        if estimated_bytes(rows) <= max_rows:
            return cls(columns)
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / max_rows)
        counts = (
            rows.select(*columns)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*columns).alias("_hot_key"))
            .count()
        )
        num_tasks = col("count") / fraction / max_rows
        return cls(
            columns,
            _materialize_keys(
                counts.where(num_tasks > 1).select(
                    "_hot_key", _salt_count(num_tasks).alias("_salts")
                )
            ),
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `rows` into regular and hot-key rows. The latter is None if there are no hot keys."""
        if not self:
            return rows, None
        return self._look_up(rows, "left_anti"), self._look_up(rows, "left_semi")

    def salt(
        self, skewed: DataFrame, other: DataFrame, by: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt both sides of a join and return them with the salt column, if any, to add to the join key.

        Each row of `skewed` gets one of its key's salts by hashing column `by`, and each row of `other`
        is replicated once per salt. Keys that aren't hot have a single salt.
        """
        if not self:
            return skewed, other, []
        salt_col = f"_{by}_salt"
        num_salts = coalesce("_salts", lit(1))
        salted = self._look_up(skewed, "left").withColumn(
            salt_col, pmod(xxhash64(by), num_salts).cast("int")
        )
        replicated = self._look_up(other, "left").withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return (
            salted.drop("_hot_key", "_salts"),
            replicated.drop("_hot_key", "_salts"),
            [salt_col],
        )

    def _look_up(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.table, xxhash64(*self.columns) == col("_hot_key"), how)


@dataclass(frozen=True)
class HotPairs:
    """Keys whose join output exceeds the per-task row limit, with salt counts for each side.

    Each key's cross product is partitioned into a grid of near-square tiles to minimize row replication.
    """

    left: HotKeys
    right: HotKeys

    @classmethod
    def none(cls, *columns: str) -> HotPairs:
        return cls(HotKeys(columns), HotKeys(columns))

    @classmethod
    def find(cls, left: DataFrame, right: DataFrame, *columns: str) -> HotPairs:
        """Detect hot join keys by counting all of `right` and a sample of `left`, which should be the larger table."""
        max_rows = get_max_task_rows(left)
        key_hash = xxhash64(*columns).alias("_hot_key")
        fraction = min(1.0, 16 / math.sqrt(max_rows))
        left_sample = (
            left.select(*columns)
            .sample(fraction, seed=0)
            .select(key_hash, lit(True).alias("is_left"))
        )
        # Overestimate the left count, since a few rows missed by the sample can match many rows on the right.
        counts = (
            left_sample.union(right.select(key_hash, lit(False)))
            .groupBy("_hot_key")
            .agg(
                expr(
                    f"greatest((count_if(is_left) + {2 * (1 - fraction)}D) / {fraction}D, 1D) AS lefts"
                ),
                expr("greatest(count_if(NOT is_left), 1D) AS rights"),
            )
        )
        num_tasks = expr("lefts * rights") / max_rows
        salt_grids = _materialize_keys(
            counts.where(num_tasks > 1)
            .withColumn("tiles", _salt_count(num_tasks))
            .withColumn(
                "across",
                expr("CAST(least(ceil(sqrt(tiles * lefts / rights)), tiles) AS INT)"),
            )
            .selectExpr(
                "_hot_key", "across", "CAST(ceil(tiles / across) AS INT) AS down"
            )
        )
        if salt_grids is None:
            return cls.none(*columns)
        left_salts, right_salts = (
            salt_grids.selectExpr("_hot_key", f"{axis} AS _salts")
            for axis in ("across", "down")
        )
        return cls(HotKeys(columns, left_salts), HotKeys(columns, right_salts))

    def join(
        self, left: DataFrame, right: DataFrame, left_by: str, right_by: str
    ) -> DataFrame:
        """Inner join with both sides salted. `left_by` and `right_by` should distinguish each side's rows."""
        left, right, left_salt = self.left.salt(left, right, left_by)
        right, left, right_salt = self.right.salt(right, left, right_by)
        return right.join(left, [*self.left.columns, *left_salt, *right_salt]).drop(
            *left_salt, *right_salt
        )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: str,
    how: str = "inner",
    *,
    by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on a key that may be hot in `skewed`, salting on column `by`, which should distinguish a key's rows.

    `how` must be an inner join or any type of left join. Pass `hot` when `skewed` is expensive to
    compute and its hot keys can be detected from a stored table instead.
    """
    hot = HotKeys.find(skewed, on) if hot is None else hot
    skewed, other, salt_cols = hot.salt(skewed, other, by)
    return skewed.join(other, [on, *salt_cols], how).drop(*salt_cols)


def _salt_count(num_tasks: Column) -> Column:
    return (ceil(least(num_tasks, lit(MAX_TASKS_PER_KEY))) * SALTS_PER_TASK).cast("int")


def _materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Materialize `keys` so all consumers see the same set, and broadcast it if small. Return None if empty."""
    # An ordered take scans all partitions in one job, whereas a plain take scans a few at a time.
    collected = keys.orderBy("_hot_key").take(MAX_BROADCAST_ROWS + 1)
    if len(collected) > MAX_BROADCAST_ROWS:
        return checkpoint(keys)
    return (
        broadcast(
            create_small_dataframe(keys.sparkSession, collected, keys.schema.toDDL())
        )
        if collected
        else None
    )
