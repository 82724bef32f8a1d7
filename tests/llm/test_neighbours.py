import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from touchcredit.llm import queries
from touchcredit.llm.neighbours import Codebooks, MultiIndex
from touchcredit.sources.inputs import create_small_dataframe


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_knn(rows, query_stride, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    for query_id, query in zip(
        ids[ids % query_stride == 0].tolist(), matrix[ids % query_stride == 0]
    ):
        scores = sum(matrix[:, dim] * query[dim] for dim in range(len(query)))
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        )


def recall(results, ground_truth):
    true_pairs = {(row[0], row[2], row[3]) for row in ground_truth}
    return len(true_pairs & {(row[0], row[2], row[3]) for row in results}) / len(
        true_pairs
    )


def test_traverse_visits_each_cell_once_in_descending_similarity():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(5, 4)), rng.normal(size=(7, 3)))
    query = rng.normal(size=7)
    similarity = (codebooks.first @ query[:4])[:, None] + codebooks.second @ query[4:]
    assert list(codebooks.traverse(query)) == np.argsort(-similarity.ravel()).tolist()


def test_recall_holds_beyond_calibration_queries_with_skewed_cell(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 9))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.4, (3000, 9)
    )
    points *= rng.uniform(1, 2, (3000, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = MultiIndex.build(
        make_vectors_df(spark, rows), fit_rows=1000, shard_rows=250
    )
    assert index.entries.groupBy("shard").count().agg(
        F.sum("count"), F.max("count") < 320
    ).first() == (3000, True)

    query_df = make_vectors_df(spark, rows[::10])
    ground_truth = list(brute_force_knn(rows, 10, 5))
    assert (
        sorted(row[:4] for row in index.search_exactly(query_df, 5).collect())
        == ground_truth
    )
    assert 0.9 <= recall(
        index.search(query_df, 5, measured_queries=60).collect(), ground_truth
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
    ]
    results = MultiIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows[:9]), 20
    )
    assert sorted(row[:4] for row in results.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_search_returns_empty_without_vectors_candidates_or_queries(spark, rows):
    assert (
        MultiIndex.build(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, rows).where("vec_id = 0"), 20)
        .isEmpty()
    )


def test_nearest_neighbours_query_meets_recall_target(spark, large):
    ground_truth = list(
        brute_force_knn(queries.read(spark, large, "embeddings").collect(), 20, 20)
    )
    results = queries.nearest_neighbours(spark, large).collect()
    assert len(results) == len(ground_truth) and recall(results, ground_truth) >= 0.95
