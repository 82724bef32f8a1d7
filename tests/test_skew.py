"""Tests that hot keys are detected and split across tasks without changing results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import frame, order, session
from tests.comparison import assert_same_rows
from touchcredit.operators import skew
from touchcredit.operators.journeys import group_journey_touches, touches
from touchcredit.operators.ordered import (
    SLICE,
    OrderedGroups,
    Span,
    next_non_null,
    greatest,
    least,
    number_rows,
    previous_non_null,
    total,
)
from touchcredit.operators.phases import PhaseModel
from touchcredit.operators.skew import HotKeys, broadcast_if_small, salted_join
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.tables import CONVERSIONS, SESSIONS

pytestmark = pytest.mark.usefixtures("tiny_tasks")

SCHEMA = "key string, place int, value bigint"


def make_skewed_rows():
    """Return rows with three hot keys (one null, one with mostly null values) and many low-frequency keys."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 120
        + [None] * 40
        + ["sparse"] * 150
        + [f"k{rng.randrange(30)}" for _ in range(90)]
    )
    rng.shuffle(keys)
    non_null_rates = {"sparse": 0.02}
    return [
        (
            key,
            position,
            rng.randint(-9, 9) if rng.random() < non_null_rates.get(key, 0.7) else None,
        )
        for position, key in enumerate(keys)
    ]


def get_task_counts(hot_keys):
    return sorted(row._salts // skew.SALTS_PER_TASK for row in hot_keys.table.collect())


def test_hot_key_task_count_scales_with_row_count(spark):
    df = create_small_dataframe(spark, make_skewed_rows(), SCHEMA)
    hot_keys = HotKeys.find(df, "key")
    assert get_task_counts(hot_keys) == [3, 8, 10]
    assert {row.key for row in hot_keys.split(df)[1].collect()} == {
        "hot",
        "sparse",
        None,
    }
    salted_df, _, salt_columns = hot_keys.salt(df, df, by="place")
    assert (
        salted_df.groupBy("key", *salt_columns).count().agg(F.max("count")).first()[0]
        <= 30
    )


def test_sampling_detects_key_with_one_third_of_rows(spark, configure):
    configure({skew.TASK_ROWS_SETTING: "50000"})
    df = spark.range(1_500_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    (task_count,) = get_task_counts(HotKeys.find(df, "key"))
    assert 9 <= task_count <= 12


@pytest.mark.parametrize(
    ("size", "rows"), [(None, 262_144), ("1m", 4096), ("2GB", 8_388_608), ("512", 2)]
)
def test_max_task_rows_follows_advisory_partition_size(spark, size, rows):
    new_spark = spark.newSession()
    if size:
        new_spark.conf.set(skew.TASK_BYTES_SETTING, size)
    assert skew.get_max_task_rows(new_spark.range(1)) == rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = create_small_dataframe(spark, make_skewed_rows(), SCHEMA)
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("k3", 3), ("other", 4), (None, 5)],
        "key string, tag int",
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", how, by="place"),
        skewed_df.join(lookup_df, "key", how),
    )


def test_window_aggregates_over_sliced_groups_match_brute_force(spark):
    aggregators = {total: sum, least: min, greatest: max}
    measures = {
        f"{factory.__name__}_{window.name}": factory("value", window)
        for factory in aggregators
        for window in Span
    }
    groups = OrderedGroups.of(
        create_small_dataframe(spark, make_skewed_rows(), SCHEMA), ["key"], ["place"]
    )
    actual = groups.measure(
        **measures, before=previous_non_null("value"), after=next_non_null("value")
    )

    values_by_key = defaultdict(dict)
    for key, position, value in make_skewed_rows():
        if value is not None:
            values_by_key[key][position] = value
    expected = []
    for key, position, value in make_skewed_rows():
        preceding = [x for i, x in values_by_key[key].items() if i < position]
        following = [x for i, x in values_by_key[key].items() if i > position]
        cumulative = preceding + ([] if value is None else [value])
        windows = {
            Span.ALL: cumulative + following,
            Span.SO_FAR: cumulative,
            Span.EARLIER: preceding,
            Span.LATER: following,
        }
        results = [
            agg(windows[window]) if windows[window] else None
            for agg in aggregators.values()
            for window in Span
        ]
        expected.append(
            (
                key,
                position,
                value,
                *results,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )
    assert groups.sliced.where("key = 'sparse'").select(SLICE).distinct().count() >= 3
    assert_same_rows(actual.rows(), expected)


def test_journey_with_identical_timestamps_is_sliced(spark):
    sessions = frame(spark, SESSIONS, [session(f"s{i}") for i in range(500)])
    groups = group_journey_touches(sessions, frame(spark, CONVERSIONS, [order("c1")]))
    assert groups.whole.isEmpty()
    assert (
        max(row["count"] for row in groups.sliced.groupBy(SLICE).count().collect())
        <= 150
    )


def test_rows_are_numbered_across_partitions(spark):
    names = [f"c{i}" for i in range(300)]
    numbered_df = number_rows(
        create_small_dataframe(spark, [(name,) for name in names], "name string"),
        ["name"],
        "number",
    )
    assert_same_rows(
        numbered_df,
        [(name, row_number) for row_number, name in enumerate(sorted(names), 1)],
    )


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    df = spark.range(4)
    assert broadcast_if_small(df, 4) is df
    assert broadcast_if_small(df, 3) is not df


@pytest.mark.parametrize("broadcast_rows", [100, 100_000])
def test_hot_keys_are_split_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(30_100).selectExpr("id", "IF(id < 30000, id % 1500, id) AS key")
    hot_keys = HotKeys.find(df, "key")
    assert [split_df.count() for split_df in hot_keys.split(df)] == [100, 30_000]
    assert (
        salted_join(
            df, df.select("key").distinct(), "key", by="id", hot=hot_keys
        ).count()
        == 30_100
    )


def test_user_with_high_join_fanout_is_split_across_tasks(spark):
    """20,000 sessions and 200 orders are each below the default skew threshold, but their four million touches exceed it."""
    new_spark = spark.newSession()
    sessions = frame(new_spark, SESSIONS, [session(f"s{i}") for i in range(20_000)])
    orders = frame(new_spark, CONVERSIONS, [order(f"c{i}") for i in range(200)])
    partition_sizes = [
        count
        for _, count in touches(sessions, orders)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) <= 1_000_000

    groups = group_journey_touches(sessions, orders)
    assert (
        groups.whole.isEmpty()
        and groups.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0]
        <= 800_000
    )
    position_sums = (
        groups.measure(position=total("1", Span.SO_FAR))
        .rows()
        .groupBy("conv_id")
        .agg(F.sum("position"))
    )
    assert {row[1] for row in position_sums.collect()} == {20_000 * 20_001 // 2}


def test_window_passes_over_sliced_journeys_avoid_shuffle_and_sort(spark, capsys):
    sessions = frame(spark, SESSIONS, [session(f"s{i}") for i in range(100)])
    PhaseModel().score(
        sessions, frame(spark, CONVERSIONS, [order("c1")])
    ).sliced.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and " Exchange" not in plan and " Sort " not in plan
