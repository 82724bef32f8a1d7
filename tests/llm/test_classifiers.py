"""Tests for the quality and toxicity classifiers. The toxic terms are made-up words."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    generate_text,
    make_documents_df,
)
from touchcredit.llm import queries
from touchcredit.llm.arrays import sigmoid
from touchcredit.llm.quality import FactorisationMachine, QualityClassifier, SparseRows
from touchcredit.llm.recurrent import AttentiveGru
from touchcredit.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    ToxicityClassifier,
    SlidingWindows,
)
from touchcredit.llm.training import SampleBounds, is_held_out, sample_labelled_docs
from touchcredit.sources.inputs import create_small_dataframe

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_factorisation_machine_forward_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    features = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    pairs = combinations(zip(model.factors.T[features], values), 2)
    expected = (
        0.3
        + model.weights[features] @ values
        + sum(a @ b * x * y for (a, x), (b, y) in pairs)
    )
    assert model.forward(SparseRows(np.array([0, 4]), features, values))[
        0
    ] == pytest.approx([0.3, expected])


def test_factorisation_machine_learns_nonlinear_interaction():
    rows = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    labels = np.array([1, 0, 0, 1])
    assert sigmoid(
        FactorisationMachine.fit(rows, labels, 4).forward(rows)[0]
    ) == pytest.approx(labels, abs=0.1)


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(
        *(3 * array.astype(float) for array in AttentiveGru.initial(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    labels = np.array([1, 0])

    def compute_loss():
        probabilities = 0.1 + 0.9 * sigmoid(network.logits(inputs, mask))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    weight_grads, input_grads = network.gradients(inputs, mask, labels, noise=0.1)
    for array, gradient in zip([*network, inputs], [*weight_grads, input_grads]):
        for index in np.ndindex(array.shape):
            baseline_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            array[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    lengths = np.array([0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
    windows = SlidingWindows.over(lengths)
    assert (
        windows.per_text[:4].tolist() == [0, 1, 1, 2]
        and np.diff(windows.starts[4:]).max() == WINDOW_STRIDE
    )
    assert set(windows.read(slice(None), np.arange(lengths.sum())).ravel()) == set(
        range(-1, lengths.sum())
    )


def test_detects_toxic_passage_at_any_position_with_unseen_spellings():
    def generate_toxic_text(seed):
        rng = random.Random(seed)
        words = generate_text(seed, 60).split()
        for index in rng.sample(range(60), 3):
            words[index] = "grubwax" + rng.choice(["er", "ing", "ish", "oid"])
        return " ".join(words)

    labels = np.arange(300) % 6 == 0
    examples = [
        generate_toxic_text(seed) if is_toxic else generate_text(seed, 60)
        for seed, is_toxic in enumerate(labels)
    ]
    model = ToxicityClassifier.train(pa.array(examples), labels.astype(int), steps=80)
    long_text = generate_text(999, 50_000)
    toxic_passage = "GRUBWAXES! teriso grubwaxed"
    scores = model.score_texts(
        pa.array(
            [
                long_text,
                f"{long_text} {toxic_passage}",
                f"{toxic_passage} {long_text}",
                "",
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [False, True, True, False]


def test_sample_respects_bounds_keeps_full_texts_and_ignores_invalid_labels(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 10)) for n in range(50)] * 2 + [(None, "no id")]
    )
    edge_case_labels = [(None, 1, 1), (41, 7, 7), (0, 1, None)]
    labels = create_small_dataframe(
        spark, [(n, n % 2, None) for n in range(40)] + edge_case_labels, LABELS_SCHEMA
    )
    full_sample = sample_labelled_docs(docs, labels, "quality", SampleBounds())
    assert dict(zip(*full_sample.select(["text", "label"]).to_pydict().values())) == {
        generate_text(n, 10): int(n % 2 or not n) for n in range(40)
    }
    assert len(sample_labelled_docs(docs, labels, "quality", SampleBounds(rows=7))) == 7
    assert (
        len(
            sample_labelled_docs(
                docs,
                labels,
                "quality",
                SampleBounds(characters=5 * len(generate_text(0, 10))),
            )
        )
        == 5
    )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
@pytest.mark.parametrize(
    "labels", [[], [(9001, 0, 1), (9004, 1, 0), (9007, 0, 1), (9002, None, None)]]
)
def test_scores_all_edge_case_rows(spark, classifier, labels):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    score = classifier.fit(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    ).score()
    assert docs.where(score.between(0, 1)).count() == len(EDGE_CASE_TEXTS)
    assert docs.where("text IS NULL").where(score.between(0, 1)).count() == 2
    assert make_documents_df(spark, []).select(score).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy(spark, large, query, label, accuracy):
    scored = (
        query(spark, large)
        .join(queries.read(spark, large, "labels"), "doc_id")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= accuracy


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small, tmp_path, query
):
    flipped_labels = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    docs = queries.read(spark, small, "documents").withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    labels = queries.read(spark, small, "labels").withColumns(flipped_labels)
    modified_dir = write_corpus_tables(
        tmp_path, documents=docs.repartition(3), labels=labels
    )
    assert_same_rows(query(spark, modified_dir), query(spark, small), tolerance=1e-4)
