"""Word shingle sets, sorted by ascending corpus-wide document frequency for prefix filtering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from touchcredit.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    distinct,
    lengths_to_offsets,
    split_text_batches,
    hash_windows,
)

DEFAULT_COUNTERS = 1 << 20
COUNTER_SLICES = 256
# Long texts share some shingles by chance, so one extra prefix match may be required per this many shingles.
SHINGLES_PER_MATCH = 50
SIGNATURE_SCHEMA = "digest binary, size long, prefix array<long>, crowd array<long>"


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A text shorter than `width` words is one shingle."""
    tokens = TokenizedTexts.of(pc.ascii_lower(texts))
    token_hashes = tokens.hashes()
    shingle_hashes = hash_windows(token_hashes, width).view(np.int64)
    offsets = lengths_to_offsets(tokens.per_text).tolist()
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            yield distinct(shingle_hashes[start : end - width + 1])
        else:
            yield hash_windows(token_hashes[start:end], width)[:1].view(np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    `max_matches` caps the number of shared prefix shingles required of a short text. It only affects performance.
    """

    width: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and max_matches must be positive, and percent from 1 to 100"
            )

    def prefix_length(
        self, size: np.ndarray, matches: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the prefix length within which similar sets must share `matches` shingles (default: the maximum)."""
        if matches is None:
            matches = self.max_matches + size // SHINGLES_PER_MATCH
        return np.minimum(size * (100 - self.percent) // 100 + matches, size)


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by a fixed-size hash table of document frequencies. The order doesn't affect which pairs match."""

    similarity: SimilarityConfig
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        similarity: SimilarityConfig,
        counters: int = DEFAULT_COUNTERS,
    ) -> ShingleOrder:
        """Count the shingles in the `text` column. Partial counts are merged by slice, so only totals reach the driver."""
        schema = "slice int, counts binary"
        partial_counts = texts.select("text").mapInArrow(
            partial(_count_shingles, width=similarity.width, counters=counters), schema
        )
        slices = sorted(
            partial_counts.repartition("slice")
            .mapInArrow(_merge_counts, schema)
            .collect()
        )
        counts = (
            np.concatenate([_unpack_counts(row.counts) for row in slices])
            if slices
            else np.zeros(counters, np.uint8)
        )
        return cls(similarity, counts)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for shingles in hash_shingles(texts, self.similarity.width):
            yield shingles[
                np.argsort(self.counts[shingles % len(self.counts)], kind="stable")
            ]

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with the `digest`, `size` and longest `prefix` of its shingle set.

        `crowd` is the estimated document frequency of each prefix shingle whose count is well above the
        hash collision noise floor. The remaining shingles are rare and get 0.
        """
        similarity = self.similarity
        noise_floor = int(self.counts.mean())
        for batch in split_text_batches(batches):
            shingle_sets = list(self.sets(batch["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            prefix_lengths = similarity.prefix_length(sizes)
            prefixes = np.concatenate(
                [
                    shingles[:length]
                    for shingles, length in zip(shingle_sets, prefix_lengths)
                ]
            )
            doc_freqs = (
                self.counts[prefixes % len(self.counts)].astype(np.int64) - noise_floor
            )
            signatures = {
                "digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "size": sizes,
                "prefix": to_list_array(prefixes, prefix_lengths),
                "crowd": to_list_array(
                    np.where(doc_freqs > noise_floor + 64, doc_freqs, 0), prefix_lengths
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | signatures
            )


def _count_shingles(
    batches: Iterable[pa.RecordBatch], width: int, counters: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(counters, np.int64)
    for batch in split_text_batches(batches):
        np.add.at(
            counts,
            np.concatenate(list(hash_shingles(batch["text"], width))) % counters,
            1,
        )
    if counts.any():
        yield _pack_counts(dict(enumerate(np.array_split(counts, COUNTER_SLICES))))


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, packed in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = totals.get(slice_id, 0) + _unpack_counts(
                packed.as_py()
            ).astype(np.int64)
    if totals:
        yield _pack_counts(totals)


def _pack_counts(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each slice in the smallest dtype that fits, prefixed with one byte holding the item size."""
    downcast = (
        counts.astype(np.min_scalar_type(counts.max(initial=0)))
        for counts in slices.values()
    )
    packed = [bytes([counts.itemsize]) + counts.tobytes() for counts in downcast]
    return pa.record_batch({"slice": pa.array(slices, pa.int32()), "counts": packed})


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1)
