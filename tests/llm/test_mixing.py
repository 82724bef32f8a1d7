from collections import Counter

import pytest
from pyspark.sql.functions import array, expr

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_documents_df
from touchcredit.llm import queries
from touchcredit.llm.mixing import MixtureConfig, compute_leaf_quotas, sample_mixture
from touchcredit.sources.inputs import create_small_dataframe

LEVELS = ("lang", "source")


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ({"web en a": 9000, "web en b": 9000, "web de a": 9000}, [300, 300, 200, 400]),
        ({"web en a": 100, "web en b": 9000, "web de a": 9000}, [100, 500, 200, 400]),
        ({"web en a": 100, "web en b": 200, "web de a": 9000}, [100, 200, 500, 400]),
        ({"web en a": 100, "web en b": 200, "web de a": 250}, [100, 200, 250, 650]),
    ],
)
def test_quota_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, supplies, expected
):
    supplies = supplies | {"books en c": 9000, "spam en d": 9000}
    leaves = create_small_dataframe(
        spark,
        [(path.split(), n) for path, n in supplies.items()],
        "leaf array<string>, supply long",
    )
    config = MixtureConfig(
        {("web",): 2, ("spam",): 0, ("*", "en"): 7, ("web", "en"): 3}, tokens=1200
    )
    quotas = {
        " ".join(leaf): quota
        for leaf, quota in compute_leaf_quotas(leaves, config).collect()
    }
    assert quotas == dict(zip(supplies, expected))


def test_each_leaf_samples_in_seeded_order_until_quota_is_met(spark):
    sources = ["hot"] * 900 + ["scarce"] * 100 + ["tiny"] * 5
    rows = [
        (n, generate_text(n, n % 23), "en", source) for n, source in enumerate(sources)
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    config = MixtureConfig(levels=LEVELS, tokens=5000, max_epochs=3, seed=4)
    sampled_rows = sample_mixture(docs, config).collect()

    sort_keys = (
        expr(f"shiftrightunsigned(xxhash64(4, {epoch}L, xxhash64(doc_id, text)), 2)")
        for epoch in range(3)
    )
    keyed_rows = docs.withColumn("draws", array(*sort_keys)).collect()
    expected = []
    quotas = {row.source: row.leaf_quota for row in sampled_rows}
    for source, quota in quotas.items():
        for epoch, _, row in sorted(
            (n, row.draws[n], row)
            for n in range(3)
            for row in keyed_rows
            if row.source == source
        ):
            expected += [(row.doc_id, epoch)] * (quota > 0)
            quota -= len(row.text.split())
    assert_same_rows([(row.doc_id, row.epoch) for row in sampled_rows], expected)
    assert (
        sum(quotas.values()) == pytest.approx(5000, abs=2)
        and quotas["hot"] == quotas["scarce"] > quotas["tiny"]
    )
    assert_same_rows(sample_mixture(docs.repartition(5), config), sampled_rows)


def test_oversized_budget_samples_all_edge_case_rows_in_every_epoch(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "string(NULL) AS lang", "'a' AS source", "'old' AS epoch"
    )
    sampled_df = sample_mixture(
        docs, MixtureConfig(levels=LEVELS, share=9, max_epochs=2)
    )
    assert sampled_df.columns == [*docs.columns, "n_tokens", "leaf_quota"]
    assert_same_rows(
        sampled_df.select("doc_id", "text", "epoch"),
        [(*row, epoch) for row in EDGE_CASE_TEXTS for epoch in (0, 1)],
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"max_epochs": 0}, {"share": -1}],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


def test_source_mixture_matches_target_weights(spark, large):
    tokens = Counter(
        dict(
            queries.source_mixture(spark, large)
            .groupBy("domain")
            .sum("n_tokens")
            .collect()
        )
    )
    shares = {domain: count / tokens.total() for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"web": 0.5, "reference": 0.3, "news": 0.2}, abs=0.015
    )
