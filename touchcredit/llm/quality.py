"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a weight and a low-dimensional latent vector, and pairwise interactions are the inner
products of those vectors (Rendle, "Factorization Machines", 2010). The sum over all pairs equals half the
difference between the squared sum and the sum of squares, so scoring is linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, pmod

from touchcredit.llm.arrays import (
    TokenizedTexts,
    distinct,
    mark_run_starts,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    sigmoid,
    slice_by_text_bytes,
    hash_windows,
)
from touchcredit.llm.columns import text_or_empty
from touchcredit.llm.training import SampleBounds, sample_labelled_docs

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10
# Word shapes whose frequencies are used as features: all caps, capitalised, no letters, contains digits,
# contains symbols, sentence-final, and non-ASCII.
WORD_SHAPE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"^\p{Lu}",
    r"^\PL+$",
    r"\pN",
    r"[^\pL\pN.,'-]",
    r"[.?!]$",
    r"[^\x00-\x7F]",
)
NUM_STATISTICS = len(WORD_SHAPE_PATTERNS) + 8
NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + NUM_STATISTICS


class SparseRows(NamedTuple):
    """A sparse matrix stored as row lengths and flat arrays of feature indices and values."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def side_by_side(cls, *parts: SparseRows) -> SparseRows:
        lengths, features, values = zip(*parts)
        order = np.argsort(
            np.concatenate([lengths_to_segment_ids(part) for part in lengths]),
            kind="stable",
        )
        return cls(
            sum(lengths),
            np.concatenate(features)[order],
            np.concatenate(values, dtype=np.float32)[order],
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.features[entry_indices],
            self.values[entry_indices],
        )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        steps: int = 600,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise the logistic loss with mini-batch AdaGrad, L2-regularising the features active in each batch."""
        batch_size = 64
        learning_rate = 0.1
        l2_penalty = 1e-4
        rng = np.random.default_rng(seed)
        parameters = rng.normal(0, 0.01, (rank + 1, n_features)).astype(np.float32)
        squared_grad_sums = np.full_like(parameters, 1e-2)
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            parameters[0],
            parameters[1:],
        )
        if not len(labels):
            parameters[:] = 0
            return model
        for _ in range(steps):
            batch_idx = rng.integers(len(labels), size=batch_size)
            batch = rows.take(batch_idx)
            logits, factor_sums = model.forward(batch)
            errors = (sigmoid(logits) - labels[batch_idx]) / batch_size
            row_ids = lengths_to_segment_ids(batch.lengths)
            linear_grad = errors[row_ids] * batch.values
            pairwise_grad = linear_grad * (
                factor_sums[:, row_ids]
                - model.factors[:, batch.features] * batch.values
            )
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            gradient = np.array(
                [np.bincount(inverse, row) for row in (linear_grad, *pairwise_grad)]
            )
            gradient += l2_penalty * parameters[:, active_features]
            squared_grad_sums[:, active_features] += gradient**2
            parameters[:, active_features] -= (
                learning_rate
                * gradient
                / np.sqrt(squared_grad_sums[:, active_features])
            )
            model.bias -= learning_rate * float(errors.sum())
        return model

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and per-factor sums."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = sum_segments(terms, rows.lengths)
        unary = self.weights[rows.features] * rows.values - 0.5 * (terms**2).sum(axis=0)
        return (
            self.bias
            + sum_segments(unary.astype(float), rows.lengths)
            + 0.5 * sum(sums.astype(float) ** 2),
            sums,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each row's text without truncation. Null text is treated as empty, and null metadata as a category."""

    machine: FactorisationMachine
    centres: np.ndarray
    scales: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        bounds: SampleBounds = SampleBounds(),
    ) -> QualityClassifier:
        """Train on `labels.quality` using a sample limited by `bounds`. With no labels, every score is 0.5.

        `metadata` lists SQL expressions whose values are used as categorical features.
        """
        sample = sample_labelled_docs(
            docs, labels, "quality", bounds, [_hash_metadata(metadata)]
        )
        texts = sample["text"].combine_chunks()
        buckets = sample["metadata"].combine_chunks()
        word_features, stats = zip(
            *(
                extract_text_features(texts[batch])
                for batch in [slice(0, 0), *slice_by_text_bytes(texts)]
            )
        )
        word_features = SparseRows(*map(np.concatenate, zip(*word_features)))
        stats = np.concatenate(stats)
        fit_stats = stats if len(stats) else np.zeros((1, NUM_STATISTICS))
        means = fit_stats.mean(axis=0)
        scales = fit_stats.std(axis=0) + 0.02
        features = _assemble_features(word_features, (stats - means) / scales, buckets)
        model = FactorisationMachine.fit(
            features, sample["label"].to_numpy(), NUM_FEATURES
        )
        return cls(model, means, scales, tuple(metadata))

    def score(self) -> Column:
        """Return a column with the predicted probability that `text` is high quality."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for batch in slice_by_text_bytes(texts):
                word_features, stats = extract_text_features(texts[batch])
                features = _assemble_features(
                    word_features, (stats - self.centres) / self.scales, buckets[batch]
                )
                scores[batch] = sigmoid(self.machine.forward(features)[0])
            return pa.array(scores)

        return predict_quality(text_or_empty(), _hash_metadata(self.metadata))


def extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's L2-normalised hashed bag-of-words vector and its structural statistics."""
    words = TokenizedTexts.of(texts)
    text_ids = lengths_to_segment_ids(words.per_text)
    hashes = words.hashes()
    n_words = np.maximum(words.per_text, 1)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return sum_segments(word_values.astype(np.int32), words.per_text) / n_words

    def count_distinct(segment_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            distinct(segment_ids << 32 | values.astype(np.uint32)) >> 32,
            minlength=len(texts),
        )

    keys, counts = np.unique(
        text_ids * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64),
        return_counts=True,
    )
    key_text_ids = keys // WORD_BUCKETS
    row_lengths = np.bincount(key_text_ids, minlength=len(texts))
    term_freqs = counts / n_words[key_text_ids]

    lines = pc.split_pattern(texts, "\n")
    line_counts = list_lengths(lines)
    trigram_counts = np.maximum(words.per_text - 2, 0)
    trigram_starts = concat_ranges(
        lengths_to_offsets(words.per_text)[:-1], trigram_counts
    )
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in WORD_SHAPE_PATTERNS
    )
    stats = [
        *(mean_per_text(mask[words.codes]) for mask in shape_masks),
        np.log1p(words.per_text),
        np.log1p(words.per_text / line_counts),
        np.log1p(
            mean_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
        ),
        row_lengths / n_words,
        np.sqrt(sum_segments(term_freqs**2, row_lengths)),
        mean_per_text(~mark_run_starts(words.codes) & ~mark_run_starts(text_ids)),
        (
            trigram_counts
            - count_distinct(
                text_ids[trigram_starts], hash_windows(hashes, 3)[trigram_starts]
            )
        )
        / n_words,
        1
        - count_distinct(
            lengths_to_segment_ids(line_counts),
            lines.flatten().dictionary_encode().indices.to_numpy(),
        )
        / line_counts,
    ]
    features = SparseRows(
        row_lengths,
        (keys % WORD_BUCKETS).astype(np.int32),
        np.sqrt(term_freqs, dtype=np.float32),
    )
    return features, np.column_stack(stats)


def _assemble_features(
    word_features: SparseRows, stats: np.ndarray, buckets: pa.Array
) -> SparseRows:
    n_rows = len(stats)
    categories = buckets.flatten().to_numpy()
    stat_indices = np.tile(
        np.arange(NUM_FEATURES - NUM_STATISTICS, NUM_FEATURES, dtype=np.int32), n_rows
    )
    stat_features = SparseRows(
        np.full(n_rows, NUM_STATISTICS), stat_indices, np.clip(stats, -4, 4).ravel()
    )
    metadata_features = SparseRows(
        list_lengths(buckets), WORD_BUCKETS + categories, np.ones(len(categories))
    )
    return SparseRows.side_by_side(word_features, stat_features, metadata_features)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (
        F.hash(lit(index), F.expr(expr).cast("string"))
        for index, expr in enumerate(metadata)
    )
    return (
        array(*(pmod(value, lit(METADATA_BUCKETS)) for value in hashes))
        .cast("array<int>")
        .alias("metadata")
    )
