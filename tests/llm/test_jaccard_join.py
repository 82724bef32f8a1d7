import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    apply_random_edits,
    generate_text,
    make_documents_df,
)
from touchcredit.llm import jaccard_join, queries
from touchcredit.llm.components import connected_components
from touchcredit.llm.jaccard_join import (
    choose_prefix_matches,
    drop_near_duplicates,
    find_similarity_groups,
)
from touchcredit.llm.shingles import SimilarityConfig
from touchcredit.sources.inputs import create_small_dataframe


def make_corpus():
    """Build a corpus of one-third near-duplicates around the threshold, plus an edit chain, a shared passage and an exact tie."""
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 150)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    near_duplicates = [
        apply_random_edits(base_text, seed, seed % 4) for seed in range(70)
    ]
    shared_passage_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 150)
    ]
    boundary_texts = [
        " ".join(f"w{n}" for n in range(length)) for length in (23, 20, 19)
    ]
    rng = random.Random(4)
    short_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(50)
    ]
    all_texts = (
        near_duplicates
        + edit_chain
        + shared_passage_texts
        + boundary_texts
        + short_texts
    )
    long_near_duplicate = (9010, apply_random_edits(EDGE_CASE_TEXTS[-1][1], 0, 99))
    return [
        *zip(rng.sample(range(1000), len(all_texts)), all_texts),
        *EDGE_CASE_TEXTS,
        long_near_duplicate,
    ]


def brute_force_similarity_groups(rows, config):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - config.width + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + config.width]) for start in starts}
        )

    def is_similar(a, b):
        overlap = len(a & b)
        return a and 100 * overlap >= config.percent * (len(a) + len(b) - overlap)

    neighbours = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[j] for j in frontier)) - visited
        yield doc_id, len(shingle_sets[i]), min(
            {rows[j][0] for j in visited} - {None}, default=None
        ), len(neighbours[i])


@pytest.mark.usefixtures("tiny_tasks")
def test_groups_match_brute_force_when_clusters_span_many_tiles(spark):
    rows = make_corpus()
    config = SimilarityConfig(4, 85)
    groups_df = find_similarity_groups(
        make_documents_df(spark, rows), config, bin_shingles=3000
    )
    assert_same_rows(groups_df, brute_force_similarity_groups(rows, config))


def test_groups_match_brute_force_without_link_counts(spark):
    rows = make_corpus()
    config = SimilarityConfig(4, 85)
    groups_df = find_similarity_groups(
        make_documents_df(spark, rows), config, count_links=False, bin_shingles=1500
    )
    assert_same_rows(
        groups_df, [row[:3] for row in brute_force_similarity_groups(rows, config)]
    )


def test_deduplicates_large_cluster_with_linear_work(spark, monkeypatch):
    tile_member_count = spark.sparkContext.accumulator(0)
    original_link_tile = jaccard_join.link_tile

    def counting_link_tile(members, order):
        tile_member_count.add(len(members))
        return original_link_tile(members, order)

    monkeypatch.setattr(jaccard_join, "link_tile", counting_link_tile)
    docs = make_documents_df(
        spark,
        [
            (doc_id, apply_random_edits(generate_text(1, 200), doc_id, 1))
            for doc_id in range(1500)
        ],
    )
    assert [
        row.doc_id for row in drop_near_duplicates(docs, bin_shingles=10_000).collect()
    ] == [0]
    assert tile_member_count.value < 3 * 1500


def test_groups_match_brute_force_with_low_threshold_and_coarse_frequency_order(spark):
    rows = make_corpus()
    config = SimilarityConfig(2, 50, max_matches=3)
    assert_same_rows(
        find_similarity_groups(make_documents_df(spark, rows), config, counters=256),
        brute_force_similarity_groups(rows, config),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_text(1, 200)
    docs = make_documents_df(
        spark,
        [
            (5, original),
            (3, apply_random_edits(original, 0, 1)),
            (None, original),
            (4, generate_text(2, 200)),
            *EDGE_CASE_TEXTS,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [
        3,
        4,
        None,
        None,
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
        9007,
        9008,
        9009,
    ]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_extends_prefixes_only_when_it_reduces_candidates(spark):
    def make_shared_shingles(*entries):
        return [{"level": level, "others": others} for level, others in entries]

    rows = [
        (
            "many candidates",
            100,
            make_shared_shingles(*[(1, 50)] * 3, (2, 50), (3, 50)),
        ),
        (
            "costly extension",
            100,
            make_shared_shingles(*[(1, 1)] * 3, (2, 9000), (3, 9000)),
        ),
        ("no partner", 100, make_shared_shingles((1, 50))),
    ]
    shingle_sets_df = create_small_dataframe(
        spark,
        rows,
        "name string, size long, shared array<struct<level: int, others: long>>",
    )
    prefix_matches_df = choose_prefix_matches(
        shingle_sets_df, SimilarityConfig(max_matches=3)
    ).select("name", "matches")
    assert dict(prefix_matches_df.collect()) == {
        "many candidates": 4,
        "costly extension": 1,
    }


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(300, 340)),
        (7, 7),
        (8, None),
        (2, 1),
        (1, 2),
    ]
    expected = (
        [(n, 100) for n in range(101, 200)]
        + [(n, 300) for n in [*range(301, 340), 500]]
        + [(2, 1)]
    )
    assert_same_rows(
        connected_components(create_small_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small):
    assert_matches_statement(
        queries.near_duplicates(spark, small), small, queries.NEAR_DUPLICATES_SQL
    )
