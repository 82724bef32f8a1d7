"""Executor-side verification for the Jaccard join: compare one bin's sets with the sets that probe it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from touchcredit.llm.arrays import (
    distinct,
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_text_batches,
)
from touchcredit.llm.shingles import ShingleOrder

LINKS_SCHEMA = "node long, anchor long, links long"
PROBES_PER_STEP = 256
CELLS_PER_STEP = 1 << 22


def link_tile(tile: pa.Table, order: ShingleOrder) -> pa.Table:
    """Return each matched `node` with its component root (`anchor`) and matching document count (`links`) in this tile.

    Probes query an inverted index of the prefixes of the bin's local sets. Only pairs that pass the length
    filter and have the probe's required prefix overlap (`matches`) are verified. Links are counted and
    merged into components as they are found, so the task never emits individual pairs.
    """
    tile = tile.sort_by("node")
    nodes, doc_counts, required_matches, families, is_local, is_probe = (
        tile[name].to_numpy()
        for name in ("node", "copies", "matches", "family", "is_resident", "is_probe")
    )
    ranks = (
        tile["heft"].to_numpy() * len(nodes)
        + np.unique(tile["tie"].to_numpy(), return_inverse=True)[1]
    )
    similarity = order.similarity
    sets = _PackedSets(tile, order)
    sizes = sets.sizes
    threshold_percent = similarity.percent
    probe_prefix_lengths = similarity.prefix_length(sizes, required_matches)
    index_prefix_lengths = similarity.prefix_length(sizes)

    local_indices = np.flatnonzero(is_local)
    segment_ids, shingles = sets.heads(local_indices, index_prefix_lengths)
    postings = local_indices[segment_ids[np.argsort(shingles)]]
    posting_starts = lengths_to_offsets(
        np.bincount(shingles, minlength=sets.vocabulary_size)
    )

    link_counts = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for probes in _batch_by_family(np.flatnonzero(is_probe), families):
        probe_shingles = distinct(sets.heads(probes, probe_prefix_lengths)[1])
        candidates = distinct(
            postings[
                concat_ranges(
                    posting_starts[probe_shingles],
                    posting_starts[probe_shingles + 1] - posting_starts[probe_shingles],
                )
            ]
        )
        probe_sizes = sizes[probes, None]
        candidate_sizes = sizes[candidates]
        pair_mask = (
            np.where(
                is_local[probes, None],
                probes[:, None] < candidates,
                ranks[probes, None] < ranks[candidates],
            )
            & (
                100 * np.minimum(probe_sizes, candidate_sizes)
                >= threshold_percent * np.maximum(probe_sizes, candidate_sizes)
            )
            & (
                sets.overlaps(
                    probes, probe_prefix_lengths, candidates, index_prefix_lengths
                )
                >= required_matches[probes, None]
            )
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        if not row_mask.any():
            continue
        probes = probes[row_mask]
        candidates = candidates[column_mask]
        overlap = sets.overlaps(probes, sizes, candidates, sizes)
        is_match = pair_mask[row_mask][:, column_mask] & (
            100 * overlap
            >= threshold_percent * (sizes[probes, None] + sizes[candidates] - overlap)
        )
        link_counts[probes] += is_match @ doc_counts[candidates]
        link_counts[candidates] += doc_counts[probes] @ is_match
        left, right = np.nonzero(is_match)
        labels = _merge_components(labels, probes[left], candidates[right])
    return pa.table(
        {"node": nodes, "anchor": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)


class _PackedSets:
    """A tile's ordered shingle sets, dictionary-encoded and packed into one flat array."""

    def __init__(self, tile: pa.Table, order: ShingleOrder):
        sets = [
            shingles
            for batch in split_text_batches(tile.to_batches())
            for shingles in order.sets(batch["text"])
        ]
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.vocabulary_size = len(encoded.dictionary)
        self._shingles, self._starts = encoded.indices.to_numpy(), lengths_to_offsets(
            self.sizes
        )
        self._column = np.full(self.vocabulary_size, -1, np.int32)

    def heads(
        self, set_indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected sets' prefixes as parallel arrays of positions in `set_indices` and shingle ids."""
        return (
            lengths_to_segment_ids(lengths[set_indices]),
            self._shingles[
                concat_ranges(self._starts[set_indices], lengths[set_indices])
            ],
        )

    def overlaps(
        self,
        left: np.ndarray,
        left_lengths: np.ndarray,
        right: np.ndarray,
        right_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the matrix of intersection sizes between the prefixes of the left and right sets."""
        sides = [
            (len(left), *self.heads(left, left_lengths)),
            (len(right), *self.heads(right, right_lengths)),
        ]
        vocabulary = distinct(sides[0][2])
        overlap = np.zeros((len(left), len(right)), np.int64)
        chunk_size = max(CELLS_PER_STEP // (len(left) + len(right)), 1)
        for start in range(0, len(vocabulary), chunk_size):
            chunk = vocabulary[start : start + chunk_size]
            self._column[chunk] = np.arange(len(chunk))
            indicators = []
            for set_count, segment_ids, shingles in sides:
                # Shingles outside this chunk map to an extra last column, which is then dropped.
                indicator = np.zeros((set_count, len(chunk) + 1), np.float32)
                indicator[segment_ids, self._column[shingles]] = 1
                indicators.append(indicator[:, :-1])
            self._column[chunk] = -1
            overlap += (indicators[0] @ indicators[1].T).astype(np.int64)
        return overlap


def _batch_by_family(probes: np.ndarray, families: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of probes from the same family, which are likely to share candidates."""
    probes = probes[np.argsort(families[probes], kind="stable")]
    for family_probes in np.split(
        probes, np.flatnonzero(mark_run_starts(families[probes]))
    ):
        for start in range(0, len(family_probes), PROBES_PER_STEP):
            yield family_probes[start : start + PROBES_PER_STEP]


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by new edges, labelling each node with the smallest member of its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
