"""A toxicity classifier: a bidirectional GRU with attention over all overlapping windows of a text.

Each word is represented by its own embedding and the mean embedding of its character n-grams, which generalise
to unseen spellings. Both are paired with an evidence score from the labelled documents containing that word or
n-gram, so a few dozen toxic examples are enough. A text's score is the maximum over its windows, so one passage
can flag a long document. Labels are per document, and training likewise uses each one's highest-scoring window.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from touchcredit.llm.arrays import (
    TokenizedTexts,
    distinct,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    release_memory,
    sum_segments,
    sigmoid,
    slice_by_text_bytes,
    hash_windows,
)
from touchcredit.llm.columns import text_or_empty
from touchcredit.llm.recurrent import Adam, AttentiveGru
from touchcredit.llm.training import SampleBounds, sample_labelled_docs

WINDOW_WORDS, WINDOW_STRIDE = 96, 72
WINDOWS_PER_STEP, SPELLED_BYTES = 512, 1 << 16
# Length of the n-grams starting at each byte of a word, and lengths of the additional prefix n-grams (stems).
GRAM_BYTES, STEM_BYTES = 5, (4, 6, 7, 8)
EVIDENCE_BUCKETS = 1 << 21
EMBEDDING_BUCKETS = 1 << 16
EMBEDDING_SIZE = 4
# Two embeddings, two evidence scores, and a constant input that provides the gate biases.
INPUT_SIZE = 2 * EMBEDDING_SIZE + 3
# Log-likelihood ratio at which a bucket's elevated toxic rate is considered significant.
SIGNIFICANCE_THRESHOLD = 8.0
# A document adds one vote to a bucket for each distinct word that maps to it, up to this cap.
MAX_VOTES = 3
# Assumed fraction of clean texts mislabelled as toxic, and standard deviation of the noise added to embeddings
# in training. Without either, the network memorises mislabelled texts and produces false positives on others.
LABEL_NOISE, INPUT_NOISE = 0.05, 0.1


class SubwordBuckets(NamedTuple):
    """Hash bucket ids for words and their byte n-grams."""

    words: np.ndarray
    grams: np.ndarray
    grams_per_word: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> SubwordBuckets:
        """Hash words, ignoring case and surrounding punctuation. N-grams include a word's boundary spaces but never cross them."""
        parts = [
            cls._of_few(vocabulary[chunk])
            for chunk in slice_by_text_bytes(vocabulary, SPELLED_BYTES)
        ]
        return (
            cls(*map(np.concatenate, zip(*parts))) if parts else cls._of_few(vocabulary)
        )

    @classmethod
    def _of_few(cls, vocabulary: pa.Array) -> SubwordBuckets:
        normalised = pc.ascii_trim(pc.utf8_lower(vocabulary), punctuation)
        widths = pc.binary_length(normalised).to_numpy() + 1
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(normalised)], normalised),
            pa.scalar(" ", normalised.type),
        )
        padded_bytes = np.frombuffer(
            b" " + joined[0].as_buffer().to_pybytes() + b" " * 8, np.uint8
        )
        byte_windows = np.ndarray(len(padded_bytes) - 7, ">u8", padded_bytes, strides=1)

        counts = widths + len(STEM_BYTES)
        word_starts = np.repeat(lengths_to_offsets(widths)[:-1], counts)
        # Negative offsets select the prefix n-gram lengths in STEM_BYTES.
        offsets = concat_ranges(np.full(len(counts), -len(STEM_BYTES)), counts)
        target_lengths = np.array([GRAM_BYTES, *STEM_BYTES])[np.minimum(offsets, 0)]
        offsets = np.maximum(offsets, 0)
        lengths = np.minimum(target_lengths, np.repeat(widths + 1, counts) - offsets)
        grams = byte_windows[word_starts + offsets] >> (64 - 8 * lengths).astype(
            np.uint64
        )
        return cls(
            _hash_to_bucket(hash_strings(normalised)),
            _hash_to_bucket(
                combine_hashes(grams, target_lengths.astype(np.uint64) << 60)
            ),
            counts,
        )

    def take(self, indices: np.ndarray, gram_starts: np.ndarray) -> SubwordBuckets:
        counts = self.grams_per_word[indices]
        return SubwordBuckets(
            self.words[indices],
            self.grams[concat_ranges(gram_starts[indices], counts)],
            counts,
        )


class SlidingWindows(NamedTuple):
    """Overlapping windows that cover every word in a batch of texts."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def over(cls, words_per_text: np.ndarray) -> SlidingWindows:
        last_starts = np.maximum(words_per_text - WINDOW_WORDS, 0)
        counts = np.where(words_per_text > 0, -(-last_starts // WINDOW_STRIDE) + 1, 0)
        text_ids = lengths_to_segment_ids(counts)
        offsets = lengths_to_offsets(words_per_text)
        starts = offsets[text_ids] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
            last_starts[text_ids],
        )
        return cls(starts, offsets[text_ids + 1], counts)

    def read(self, indices: slice | np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return the selected windows' token ids with shape (step, window), padding short texts with -1."""
        positions = self.starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self.ends[indices], token_ids.take(positions, mode="clip"), -1
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores each text independently, without truncation. A text that is null or has no words scores 0."""

    network: AttentiveGru
    embeddings: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        bounds: SampleBounds = SampleBounds(4000, 16_000_000),
        **options: int,
    ) -> ToxicityClassifier:
        """Fit to `labels.toxic` on a sample limited by `bounds`. `options` are passed to `train`."""
        sample = sample_labelled_docs(docs, labels, "toxic", bounds)
        return cls.train(
            sample["text"].combine_chunks(), sample["label"].to_numpy(), **options
        )

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        hidden_size: int = 8,
        steps: int = 200,
        seed: int = 0,
    ) -> ToxicityClassifier:
        """Train a model. If a class is missing, it always predicts clean, or toxic if all examples were toxic."""
        rng = np.random.default_rng(seed)
        tokens = TokenizedTexts.of(texts)
        network = AttentiveGru.initial(INPUT_SIZE, hidden_size, rng)
        embeddings = rng.normal(0, 0.01, (EMBEDDING_SIZE, EMBEDDING_BUCKETS)).astype(
            np.float32
        )
        example_ids = _deduplicate_examples(tokens, labels)
        clean_ids, toxic_ids = (
            example_ids[labels[example_ids] == label] for label in (0, 1)
        )
        if not len(clean_ids) or not len(toxic_ids):
            network.output[:], network.bias[:] = 0, 4 if len(toxic_ids) else -4
            return cls(network, embeddings, np.zeros(EVIDENCE_BUCKETS, np.uint8))

        subwords = SubwordBuckets.of(tokens.vocabulary)
        word_starts = lengths_to_offsets(tokens.per_text)
        gram_starts = lengths_to_offsets(subwords.grams_per_word)
        vote_counts = _count_votes(tokens, subwords, labels, example_ids)
        base_rate = len(toxic_ids) / (len(toxic_ids) + len(clean_ids))
        model = cls(network, embeddings, _compute_evidence(*vote_counts, base_rate))
        # Leave-one-out evidence: subtract one of the training text's own votes, since unseen texts contribute none.
        loo_evidence = [
            _compute_evidence(*np.maximum(vote_counts - own_vote, 0), base_rate)
            for own_vote in np.eye(2, dtype=np.int32)[..., None]
        ]

        # Initialise one unit per direction to track the evidence, so the first top-scoring windows aren't arbitrary.
        network.from_input[:, 2 * hidden_size, -3:-1] = network.attention[
            ::hidden_size
        ] = network.output[::hidden_size] = 2
        optimiser = Adam(network)
        squared_grad_sums = np.full(EMBEDDING_BUCKETS, 1e-2, np.float32)
        for step in range(steps):
            batch = np.concatenate(
                [rng.choice(clean_ids, 18), rng.choice(toxic_ids, 6)]
            )
            lengths = tokens.per_text[batch]
            token_label_keys = 2 * tokens.codes[
                concat_ranges(word_starts[batch], lengths)
            ] + np.repeat(labels[batch], lengths)
            unique_keys, token_ids = np.unique(token_label_keys, return_inverse=True)
            batch_subwords = subwords.take(unique_keys // 2, gram_starts)
            evidence = np.where(
                unique_keys % 2,
                _lookup_evidence(batch_subwords, loo_evidence[1]),
                _lookup_evidence(batch_subwords, loo_evidence[0]),
            )
            inputs = model._inputs(batch_subwords, evidence)
            windows = SlidingWindows.over(lengths)
            order = np.lexsort(
                (
                    -model._window_logits(inputs, token_ids, windows),
                    lengths_to_segment_ids(windows.per_text),
                )
            )
            top_windows = windows.read(
                order[lengths_to_offsets(windows.per_text)[:-1]], token_ids
            )
            noisy_inputs = inputs[top_windows]
            noisy_inputs[..., : 2 * EMBEDDING_SIZE] += rng.normal(
                0, INPUT_NOISE, (*top_windows.shape, 2 * EMBEDDING_SIZE)
            )
            weight_grads, input_grads = network.gradients(
                noisy_inputs.mT, top_windows >= 0, labels[batch], LABEL_NOISE
            )
            optimiser.step(weight_grads, rate=0.03 * (1 - step / steps))
            window_subwords = batch_subwords.take(
                top_windows[top_windows >= 0],
                lengths_to_offsets(batch_subwords.grams_per_word),
            )
            model._update_embeddings(
                window_subwords, input_grads.mT[top_windows >= 0], squared_grad_sums
            )
        return model

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = pa.array(self.score_texts(texts))
            release_memory()
            return scores

        return toxicity(text_or_empty())

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        logits = np.full(len(texts), -np.inf)
        for chunk in slice_by_text_bytes(texts):
            tokens = TokenizedTexts.of(texts[chunk])
            subwords = SubwordBuckets.of(tokens.vocabulary)
            windows = SlidingWindows.over(tokens.per_text)
            inputs = self._inputs(subwords, _lookup_evidence(subwords, self.evidence))
            np.maximum.at(
                logits[chunk],
                lengths_to_segment_ids(windows.per_text),
                self._window_logits(inputs, tokens.codes, windows),
            )
        return sigmoid(logits)

    def _inputs(self, subwords: SubwordBuckets, evidence: np.ndarray) -> np.ndarray:
        """Build the feature matrix: one row per word, plus a final row of zeros for padding."""
        counts = subwords.grams_per_word
        word_embeddings = self.embeddings.take(
            subwords.words & (EMBEDDING_BUCKETS - 1), axis=1
        )
        mean_gram_embeddings = (
            sum_segments(
                self.embeddings.take(subwords.grams & (EMBEDDING_BUCKETS - 1), axis=1),
                counts,
            )
            / counts
        )
        inputs = np.zeros((len(counts) + 1, INPUT_SIZE), np.float32)
        inputs[:-1] = np.vstack(
            [word_embeddings, mean_gram_embeddings, evidence, np.ones(len(counts))],
            dtype=np.float32,
        ).T
        return inputs

    def _window_logits(
        self, inputs: np.ndarray, token_ids: np.ndarray, windows: SlidingWindows
    ) -> np.ndarray:
        logits = np.zeros(len(windows.starts))
        for start in range(0, len(logits), WINDOWS_PER_STEP):
            batch = slice(start, start + WINDOWS_PER_STEP)
            window_tokens = windows.read(batch, token_ids)
            logits[batch] = self.network.logits(
                np.ascontiguousarray(inputs.take(window_tokens, axis=0).mT),
                window_tokens >= 0,
            )
        return logits

    def _update_embeddings(
        self,
        subwords: SubwordBuckets,
        input_grads: np.ndarray,
        squared_grad_sums: np.ndarray,
    ) -> None:
        """Apply an AdaGrad step. `squared_grad_sums` starts above zero, which keeps updates to rare words small."""
        word_grads = input_grads[:, :EMBEDDING_SIZE]
        mean_gram_grads = input_grads[:, EMBEDDING_SIZE : 2 * EMBEDDING_SIZE]
        gram_grads = np.repeat(
            mean_gram_grads / subwords.grams_per_word[:, None],
            subwords.grams_per_word,
            axis=0,
        )
        buckets, inverse = np.unique(
            np.concatenate([subwords.words, subwords.grams]) % EMBEDDING_BUCKETS,
            return_inverse=True,
        )
        gradient = np.array(
            [
                np.bincount(inverse, column)
                for column in np.concatenate([word_grads, gram_grads]).T
            ]
        )
        squared_grad_sums[buckets] += (gradient**2).mean(axis=0)
        self.embeddings[:, buckets] -= (
            0.1 * gradient / np.sqrt(squared_grad_sums[buckets])
        )


def _deduplicate_examples(tokens: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return the indices of non-empty texts, dropping near-duplicates within each label.

    Copies of a toxic text would otherwise make all its rare words look toxic.
    """
    starts = lengths_to_offsets(tokens.per_text)
    seen_by_label = (set(), set())
    example_ids = []
    for text_id in np.flatnonzero(tokens.per_text):
        shingles = hash_windows(tokens.codes[starts[text_id] : starts[text_id + 1]], 3)
        sketch = set(distinct(shingles)[:16].tolist())
        if len(sketch & seen_by_label[labels[text_id]]) < 0.6 * len(sketch):
            example_ids.append(text_id)
        seen_by_label[labels[text_id]].update(sketch)
    return np.array(example_ids, np.int64)


def _count_votes(
    tokens: TokenizedTexts,
    subwords: SubwordBuckets,
    labels: np.ndarray,
    example_ids: np.ndarray,
) -> np.ndarray:
    """Count votes by label and bucket, with each example adding at most `MAX_VOTES` per bucket."""
    word_starts = lengths_to_offsets(tokens.per_text)
    gram_starts = lengths_to_offsets(subwords.grams_per_word)
    _, first_indices, inverse = np.unique(
        subwords.words, return_index=True, return_inverse=True
    )
    vote_counts = np.zeros((2, EVIDENCE_BUCKETS), np.int32)
    for text_id in example_ids:
        token_ids = tokens.codes[word_starts[text_id] : word_starts[text_id + 1]]
        text_subwords = subwords.take(
            first_indices[distinct(inverse[token_ids])], gram_starts
        )
        buckets, votes = np.unique(
            np.concatenate([text_subwords.words, text_subwords.grams]),
            return_counts=True,
        )
        vote_counts[labels[text_id], buckets] += np.minimum(votes, MAX_VOTES)
    return vote_counts


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(33)).astype(np.int32) & (EVIDENCE_BUCKETS - 1)


def _compute_evidence(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each bucket from 0 to 255 by how far its toxic rate exceeds the base rate, weighted by significance."""
    evidence = np.zeros(len(toxic_counts), np.uint8)
    elevated_buckets = np.flatnonzero(
        toxic_counts > base_rate * (clean_counts + toxic_counts)
    )
    clean_counts = clean_counts[elevated_buckets]
    toxic_counts = toxic_counts[elevated_buckets]
    toxic_rate = toxic_counts / (clean_counts + toxic_counts)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log(np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate))
    evidence[elevated_buckets] = (
        255
        * sigmoid(log_likelihood_ratio - SIGNIFICANCE_THRESHOLD)
        * (toxic_rate - base_rate)
        / (1 - base_rate)
    )
    return evidence


def _lookup_evidence(subwords: SubwordBuckets, evidence: np.ndarray) -> np.ndarray:
    """Return each word's evidence score and the maximum over its n-grams, scaled to [0, 1]."""
    max_gram_evidence = np.maximum.reduceat(
        evidence[subwords.grams], lengths_to_offsets(subwords.grams_per_word)[:-1]
    )
    return np.stack([evidence[subwords.words], max_gram_evidence]) / np.float32(255)
