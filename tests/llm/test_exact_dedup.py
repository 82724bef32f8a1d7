import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_documents_df,
)
from touchcredit.llm import queries
from touchcredit.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_heavy_hitters,
    misra_gries,
)

ROWS = [
    (n, ["Hot text", "hot TEXT"][n % 2] if n % 3 == 0 else f"text {n % 70}")
    for n in range(300)
]
ROWS += (
    [(None, "frequent without any id")] * 60
    + [(7, "a frequent repeated row")] * 60
    + EDGE_CASE_TEXTS
)


def test_misra_gries_counts_are_within_error_bound():
    rng = random.Random(0)
    stream = [str(int(rng.paretovariate(0.5))).encode() for _ in range(5000)]
    (summary,) = misra_gries(
        (
            pa.record_batch({"digest": stream[offset : offset + 100]})
            for offset in range(0, 5000, 100)
        ),
        9,
    )
    counts = dict(zip(*summary.to_pydict().values()))
    assert 0 < len(counts) <= 9
    assert all(
        0 <= true_count - counts.get(digest, 0) <= 500
        for digest, true_count in Counter(stream).items()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = spark.range(3000).selectExpr(
        "binary(string(IF(id % 3 = 0, -1, id DIV 2))) AS digest", "id AS entry"
    )
    assert find_heavy_hitters(digests_df, counters=8).collect() == [(b"-1", 2997, 1000)]


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_threshold(spark, counters):
    docs = make_documents_df(spark, ROWS)
    groups_df = (
        find_duplicate_groups(docs, counters)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )
    assert_matches_statement(groups_df, docs, queries.EXACT_DUPLICATES_SQL)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"), groups_df.where("kept").select("doc_id")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(make_documents_df(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, small):
    assert_matches_statement(
        queries.exact_duplicates(spark, small), small, queries.EXACT_DUPLICATES_SQL
    )
