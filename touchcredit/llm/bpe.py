"""Byte-level byte-pair encoding (BPE), vectorized over batches of documents.

Each task pre-tokenizes its partition into words, concatenates the distinct words into a linked list
of bytes, and indexes every adjacent pair by merge rank. Merges are then applied in rank order,
each at all its positions in one step, and only the pairs adjacent to a merge are reindexed.
Words are encoded independently, so no shuffle is needed and partitioning doesn't affect the result.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from touchcredit.llm.arrays import (
    to_list_array,
    slice_by_size,
    mark_run_starts,
    list_lengths,
    lengths_to_offsets,
    release_memory,
    sum_segments,
    split_text_batches,
)
from touchcredit.llm.columns import text_or_empty

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 16 << 20
ITEMS_PER_BATCH = 1 << 18
NONE = -1


class BytePairCodec:
    """Encodes and decodes text using the merge ranks of a trained vocabulary, without special tokens.

    Each input row produces one output row, including duplicates and rows with null ids. Null text is
    treated as empty and produces no tokens. Texts are never truncated.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = pattern
        self._size = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self._size)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_pos]] * self._size + ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        # Append a sentinel greater than every pair key so that binary search always returns a valid index.
        self._pairs, self._merged = np.array(
            [*merges, (self._size**2, NONE)], np.int64
        ).T.copy()

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode rows of `doc_id` and `text` into `doc_id` and `token_ids`."""
        return _texts(docs).mapInArrow(self._encode, _build_token_schema(docs))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `doc_id`, `token_ids` and the `decoded` bytes, which are null if any token id is null or unknown."""
        ids = (
            coalesce(col("token_ids"), array())
            .try_cast("array<int>")
            .alias("token_ids")
        )
        return encoded.select("doc_id", ids).mapInArrow(
            self._decode, _build_token_schema(encoded) + ", decoded binary"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
        schema = _build_token_schema(docs) + ", decoded binary"
        return _texts(docs).mapInArrow(
            lambda batches: self._decode(self._encode(batches)), schema
        )

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, REPLAY_BYTES):
            yield from self._encode_share(batch)

    def _encode_share(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, word_ids_by_doc = self._split(batch["text"])
        release_memory()
        word_tokens = self._replay(words)
        release_memory()
        word_counts = np.array([len(word_ids) for word_ids in word_ids_by_doc])
        for row_slice in slice_by_size(word_counts, ITEMS_PER_BATCH):
            tokens = word_tokens.take(np.concatenate(word_ids_by_doc[row_slice]))
            ids = to_list_array(
                tokens.flatten(),
                sum_segments(list_lengths(tokens), word_counts[row_slice]),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "token_ids": ids}
            )

    def _split(self, texts: pa.Array) -> tuple[pa.BinaryArray, list[np.ndarray]]:
        """Pre-tokenize texts, returning the distinct words and each text's indices into them."""
        pretokenize = regex.compile(self._pattern).findall
        word_to_id = defaultdict(count().__next__)
        word_ids_by_doc = [
            np.fromiter(
                map(word_to_id.__getitem__, pretokenize(text.as_py())), np.int32
            )
            for text in texts
        ]
        return (
            pa.array(list(word_to_id), pa.string()).cast(pa.binary()),
            word_ids_by_doc,
        )

    def _decode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = list_lengths(batch["token_ids"])
            for row_slice in slice_by_size(lengths, ITEMS_PER_BATCH):
                ids = batch["token_ids"][row_slice].flatten().fill_null(NONE).to_numpy()
                tokens = self._tokens.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= self._size))
                )
                yield batch[row_slice].append_column(
                    "decoded",
                    pc.binary_join(to_list_array(tokens, lengths[row_slice]), b""),
                )

    def _replay(self, words: pa.BinaryArray) -> pa.ListArray:
        """Apply the merges in rank order and return each word's token ids."""
        symbols, lengths = self._lay_out(words)
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        index = _PairIndex(len(symbols))
        for start in range(0, len(symbols) - 1, ITEMS_PER_BATCH):
            positions = np.arange(
                start, min(start + ITEMS_PER_BATCH, len(symbols) - 1), dtype=np.int32
            )
            index.update(
                positions, self._merge_ranks(symbols[positions], symbols[positions + 1])
            )

        for rank, candidates in index.in_rank_order():
            left = _select_non_overlapping(candidates, next_pos)
            right = next_pos[left]
            symbols[left], symbols[right] = rank, NONE
            index.remove(right)
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            affected = np.concatenate([prev_pos[left], left])
            index.update(
                affected,
                self._merge_ranks(symbols[affected], symbols[next_pos[affected]]),
            )

        is_token = symbols != NONE
        return to_list_array(
            symbols[is_token], sum_segments(is_token[1:].astype(np.int32), lengths)
        )

    def _lay_out(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words as a flat array of `NONE`-delimited byte tokens, and their lengths including one separator.

        A word that is already in the vocabulary maps directly to its token, even if no merges would produce it.
        """
        vocab_ids = pc.index_in(words, value_set=self._tokens)
        masked_words = pc.if_else(vocab_ids.is_valid(), b"?", words)
        lengths = pc.binary_length(masked_words).to_numpy() + 1
        separator_pos = lengths_to_offsets(lengths)
        joined = pc.binary_join(
            to_list_array(masked_words, np.array([len(masked_words)])), b" "
        )[0].as_py()
        symbols = self._byte_ids[
            np.frombuffer(b" " + joined + b" ", np.uint8)[: separator_pos[-1] + 1]
        ]
        symbols[separator_pos] = NONE
        symbols[
            separator_pos[:-1][vocab_ids.is_valid().to_numpy(zero_copy_only=False)] + 1
        ] = vocab_ids.drop_null().to_numpy()
        return symbols, lengths

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._size + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            (self._pairs[indices] == pair_keys) & (right != NONE),
            self._merged[indices],
            NONE,
        )


class _PairIndex:
    """Inverted index from merge rank to the start positions of the matching token pairs."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        mergeable = np.flatnonzero(ranks != NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._waiting, rank)
            self._postings[rank].append(positions[start:end])

    def remove(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each rank with its sorted positions, skipping stale entries whose pair changed after indexing."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.sort(np.concatenate(self._postings.pop(rank)))
            valid_positions = positions[
                mark_run_starts(positions) & (self._rank_at[positions] == rank)
            ]
            if len(valid_positions):
                yield rank, valid_positions


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.concatenate([[False], overlaps]), 0, indices)
    )
    return positions[(indices - run_start) % 2 == 0]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_or_empty().alias("text"))


def _build_token_schema(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, token_ids array<int>"
