"""Skew-aware hash partitioning into task-sized bins: small groups share a bin, large ones are salted across several."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, lit, pmod, sequence

from touchcredit.operators.skew import broadcast_if_small
from touchcredit.sources.scratch import checkpoint


@dataclass(frozen=True)
class HashBins:
    """Partitions rows into `count` bins by hash column `key`. `split` holds the number of `parts` per skewed key."""

    key: str
    count: int
    split: DataFrame

    @classmethod
    def plan(cls, df: DataFrame, key: str, weight: Column, capacity: int) -> HashBins:
        """Choose the bin count and split skewed keys so that each bin's total `weight` is about `capacity`."""
        key_weights = checkpoint(df.groupBy(key).agg(F.sum(weight).alias("weight")))
        is_skewed = col("weight") > capacity
        total_weight, skewed_count = key_weights.agg(
            F.sum("weight"), count_if(is_skewed)
        ).first()
        skewed_keys = key_weights.where(is_skewed).select(
            key, ceil(col("weight") / capacity).alias("parts")
        )
        return cls(
            key,
            (total_weight or 0) // capacity + 1,
            broadcast_if_small(skewed_keys, skewed_count),
        )

    def deal(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add the key's `parts` and the row's `bin`. Rows with the same key and `salt` get the same bin."""
        with_parts = df.join(self.split, self.key, "left").fillna({"parts": 1})
        return with_parts.withColumn("bin", self._bin(pmod(salt, col("parts"))))

    def to_all_parts(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every `bin` of its key. `df` must have the key and `parts` columns."""
        replicated = df.withColumn("bin", explode(sequence(lit(0), col("parts") - 1)))
        return replicated.withColumn("bin", self._bin(col("bin")))

    def _bin(self, part_index: Column) -> Column:
        return (pmod(self.key, lit(self.count)) + part_index) % self.count
