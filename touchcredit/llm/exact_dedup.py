"""Skew-resistant exact deduplication.

Misra-Gries summaries find candidate heavy hitters among the text digests, and a second pass computes
their exact counts and the row to keep. That small result is broadcast, so duplicates of frequent texts
are resolved map-side. Every other digest accounts for at most `1 / (counters + 1)` of the rows and goes
through a regular shuffle.

Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. The row
with the largest `doc_id` is kept. Null ids rank last, and exactly one row is kept on a tie. Texts are
hashed without truncation, and empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from touchcredit.llm.columns import ascii_lower, text_or_empty, row_as_struct
from touchcredit.sources.scratch import checkpoint

# Misra-Gries summary size, which also caps the broadcast row count. Keep it above the number of shuffle partitions.
DEFAULT_COUNTERS = 4096


def find_duplicate_groups(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Assign each (`doc_id`, `text`) row to its group of exact duplicates.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the binary `digest` for every input row.
    """
    digests = _materialise_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.where(isnull("group_size")).withColumns(
        {
            "winner": F.max("entry").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved = joined.where(isnotnull("group_size")).unionByName(infrequent)
    return resolved.select(
        "entry.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("entry.serial") == col("winner.serial")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns. Heavy-hitter duplicates are dropped before the shuffle."""
    heavy_hitters = find_heavy_hitters(_materialise_digests(docs), counters)
    joined = docs.select(_hash_text(), "doc_id", row_as_struct(docs).alias("row")).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    candidates = joined.where(
        isnull("group_size") | col("doc_id").eqNullSafe(col("winner.doc_id"))
    )
    dedup_window = Window.partitionBy("digest").orderBy(
        desc("doc_id"), xxhash64(col("row").cast("string"))
    )
    return (
        candidates.withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Find the digests that account for more than `1 / (counters + 1)` of the rows.

    Returns at most `counters` rows of `digest`, `winner` and exact `group_size`.
    """
    summaries = digests.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest binary, n long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    candidates = merged.orderBy(desc("n"), "digest").limit(counters).select("digest")
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("entry").alias("winner"), count("*").alias("group_size"))
    )
    return checkpoint(
        exact_counts.where(
            col("group_size") > max(digests.count() // (counters + 1), 1)
        )
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of at most `counters` digests.

    Each count is underestimated by at most `1 / (counters + 1)` of the input rows.
    """
    summary = None
    for batch in batches:
        batch_counts = pa.table(
            {"digest": batch["digest"], "n": np.ones(len(batch), np.int64)}
        )
        combined = (
            batch_counts
            if summary is None
            else pa.concat_tables([summary, batch_counts])
        )
        totals = combined.group_by("digest", use_threads=False).aggregate(
            [("n", "sum")]
        )
        counts = totals["n_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": totals["digest"], "n": counts}).filter(counts > 0)
    if summary is not None:
        yield from summary.to_batches()


def _hash_text() -> Column:
    return unhex(sha2(ascii_lower(text_or_empty()), 256)).alias("digest")


def _materialise_digests(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint digests so the generated ids that distinguish duplicate rows are stable across retries."""
    entry = struct("doc_id", monotonically_increasing_id().alias("serial"))
    return checkpoint(docs.select(_hash_text(), entry.alias("entry")))
