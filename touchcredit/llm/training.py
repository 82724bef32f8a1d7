"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, lit, struct, xxhash64

from touchcredit.llm.columns import text_or_empty
from touchcredit.sources.scratch import checkpoint

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set. Rows with null ids are not held out, but have no label either."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class SampleBounds:
    """Limits a training sample to `rows` labelled documents and `characters` in total, selected by a hash of their ids."""

    rows: int = 8000
    characters: int = 32_000_000


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds,
    feature_cols: Sequence[Column] = (),
) -> pa.Table:
    """Return a deterministically ordered sample with the full `text`, any `feature_cols` and a binary `label`.

    Null ids and labels other than 0 or 1 are dropped. An id with both labels gets 1, and identical texts are deduplicated.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = broadcast(
        labels_by_id.orderBy(xxhash64("doc_id")).limit(bounds.rows)
    )
    labelled_docs = (
        docs.select("doc_id", text_or_empty().alias("text"), *feature_cols)
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
    )
    by_text = labelled_docs.where(length("text") <= bounds.characters).groupBy("text")
    deduplicated = by_text.agg(
        F.min(struct(*labelled_docs.drop("text").columns)).alias("row")
    )
    sample = checkpoint(
        deduplicated.select("text", "row.*", xxhash64("text").alias("draw"))
    )

    sizes = (
        sample.select("draw", length("text").alias("size"))
        .orderBy("draw")
        .take(bounds.rows)
    )
    cumulative_sizes = accumulate(row.size for row in sizes)
    hashes_within_budget = [
        row.draw
        for row, total in zip(sizes, cumulative_sizes)
        if total <= bounds.characters
    ]
    return (
        sample.where(
            col("draw") <= hashes_within_budget[-1]
            if hashes_within_budget
            else lit(False)
        )
        .toArrow()
        .sort_by("draw")
    )
