import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import SAMPLE_TABLES, populate_store, frame, write_tables
from tests.comparison import assert_same_rows
from touchcredit.plans.setup import SetupError, describe_tables, load_files, set_up
from touchcredit.sources import store as layering
from touchcredit.sources.files import FileSystem
from touchcredit.sources.inputs import create_small_dataframe
from touchcredit.sources.scratch import (
    CHECKPOINT_SETTING,
    new_folder,
    scratch_tables,
    shared_folder,
)
from touchcredit.sources.store import PARTITION_BYTES_SETTING, Store
from touchcredit.tables import COSTS, CREDIT, SESSIONS, STORED_TABLES, SchemaError


def test_all_layer_types_merge_to_same_rows_before_and_after_compaction(spark, store):
    populate_store(
        store,
        {
            CREDIT: [
                ("a", "s1", 0.1),
                ("a", "s2", 0.2),
                ("b", "s1", 0.3),
                ("c", "s1", 0.4),
                ("d", "s1", 0.5),
            ]
        },
    )
    with store.commit() as commit:
        commit.upsert(
            CREDIT, frame(spark, CREDIT, [("a", "s1", 1.1), ("b", "s1", 1.3)])
        )
        commit.replace_groups(
            CREDIT, frame(spark, CREDIT, [("a", "s3", 2.0)]), by="conv_id"
        )
        commit.retract(
            CREDIT, create_small_dataframe(spark, [("c",), ("d",)], "conv_id string")
        )
    with store.commit() as commit:
        inserts_df = frame(
            spark, CREDIT, [("b", "s1", 9.9), ("d", "s1", 3.5)]
        ).selectExpr("*", "7 AS response_id")
        commit.insert_new(CREDIT, inserts_df)

    expected = [("a", "s3", 2.0, None), ("b", "s1", 1.3, None), ("d", "s1", 3.5, 7)]
    expected = [(*row, None, None, None, None) for row in expected]
    uncompacted_df = store.read(CREDIT, provenance=True)
    assert store.unused_folders() == []
    store.compact()
    assert (
        len(store.snapshot().layers[CREDIT.name]) == 1
        and len(store.unused_folders()) == 6
    )
    assert_same_rows(uncompacted_df, expected)
    assert_same_rows(store.read(CREDIT, provenance=True), expected)


@pytest.mark.parametrize("partition_bytes", [500, 10**9])
def test_auto_compaction_limits_layer_count_and_preserves_rows(
    spark, store, configure, monkeypatch, partition_bytes
):
    configure({PARTITION_BYTES_SETTING: str(partition_bytes)})
    monkeypatch.setattr(layering, "MAX_LAYERS", 6)
    rng = random.Random(3)
    expected = {(f"c{i % 6}", f"s{i}"): rng.random() for i in range(2000)}
    populate_store(store, {CREDIT: [(*key, ihc) for key, ihc in expected.items()]})
    for step in range(12):
        conv_id = f"c{rng.randrange(3)}"
        changes = {(conv_id, f"s{rng.randrange(12)}"): float(step) for _ in range(4)}
        changes_df = frame(
            spark, CREDIT, [(*key, ihc) for key, ihc in changes.items()]
        ).coalesce(1)
        with store.commit() as commit:
            if step % 4 == 1:
                commit.replace_groups(CREDIT, changes_df, by="conv_id")
            elif step % 4 == 3:
                commit.retract(CREDIT, changes_df.select("conv_id"))
                changes = {}
            else:
                commit.upsert(CREDIT, changes_df)
        expected = {
            key: ihc
            for key, ihc in expected.items()
            if step % 2 == 0 or key[0] != conv_id
        } | changes
        assert len(store.snapshot().layers[CREDIT.name]) <= 6
    assert_same_rows(store.read(CREDIT), [(*key, ihc) for key, ihc in expected.items()])


@pytest.mark.parametrize(("column", "value"), [("conv_id", "c3"), ("session_id", "s3")])
def test_small_lookup_prunes_partitions(spark, store, configure, capsys, column, value):
    configure(
        {PARTITION_BYTES_SETTING: "1000", "spark.sql.maxMetadataStringLength": "1000"}
    )
    rows = [(f"c{i % 50}", f"s{i}", 0.5) for i in range(2000)]
    with populate_store(store, {CREDIT: rows}).commit() as commit:
        commit.arrange_for_lookups(CREDIT)
        commit.upsert(CREDIT, frame(spark, CREDIT, [("c3", "s3", 1.0)]))
    rows[3] = ("c3", "s3", 1.0)
    result_df = store.snapshot().read(
        CREDIT, among=create_small_dataframe(spark, [(value,)], f"{column} string")
    )
    result_df.explain()
    assert re.search(
        rf"PartitionFilters: \[[^]]*\({column}_bucket#\d+ = \d+\)",
        capsys.readouterr().out,
    )
    assert_same_rows(result_df, [row for row in rows if value in row])


def test_failed_commit_leaves_tables_unchanged(spark, store):
    populate_store(store, {COSTS: [("s1", 1.0)], CREDIT: []})
    with pytest.raises(
        SparkRuntimeException, match="allows no null in ihc"
    ), store.commit() as commit:
        commit.upsert(COSTS, frame(spark, COSTS, [("s1", None)]))
        commit.append(CREDIT, frame(spark, CREDIT, [("c1", "s1", None)]))
    assert store.read(COSTS).collect() == [("s1", 1.0)] and store.read(CREDIT).isEmpty()


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.overwrite(COSTS, frame(spark, COSTS, [("slow", 1.0)]))
        populate_store(store, {COSTS: [("fast", 2.0)]})
    assert store.read(COSTS).collect() == [("fast", 2.0)]


def test_missing_table_or_column_raises_schema_error(spark, store):
    with pytest.raises(SchemaError, match=COSTS.name):
        store.read(COSTS)
    with pytest.raises(SchemaError, match="cost"), store.commit() as commit:
        commit.append(COSTS, frame(spark, COSTS, []).drop("cost"))


def test_attached_files_are_not_modified(spark, store, tmp_path):
    input_dir = write_tables(tmp_path / "given", SAMPLE_TABLES)
    original_contents = {path: path.read_bytes() for path in Path(input_dir).iterdir()}
    load_files(store, input_dir, COSTS)
    with store.commit() as commit:
        commit.upsert(COSTS, frame(spark, COSTS, [("s1", 99.0)]))
    store.compact()
    assert_same_rows(store.read(COSTS), [("s1", 99.0), *SAMPLE_TABLES[COSTS][1:]])
    assert {
        path: path.read_bytes() for path in Path(input_dir).iterdir()
    } == original_contents


def test_setup_creates_only_missing_tables_and_persists_across_sessions(spark, store):
    populate_store(store, {SESSIONS: SAMPLE_TABLES[SESSIONS]})
    assert [
        row.table_name
        for row in describe_tables(store.snapshot()).where("present").collect()
    ] == [SESSIONS.name]
    expected = [
        (table.name, table is not SESSIONS, 3 * (table is SESSIONS), table.columns)
        for table in STORED_TABLES
    ]
    assert_same_rows(set_up(store), expected)

    version = store.snapshot().number
    assert not any(
        row.created for row in set_up(Store(spark.newSession(), store.root)).collect()
    )
    assert store.snapshot().number == version


def test_failed_setup_raises_setup_error(spark, tmp_path):
    (tmp_path / "occupied").write_text("a file, not a folder")
    with pytest.raises(SetupError, match="occupied"):
        set_up(Store(spark, str(tmp_path / "occupied")))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        df = materialize(frame(spark, COSTS, SAMPLE_TABLES[COSTS]))
        assert_same_rows(df, SAMPLE_TABLES[COSTS])
    fs = FileSystem(spark, shared_folder(spark))
    assert fs.exists(shared_folder(spark)) and not any(map(fs.exists, df.inputFiles()))


def test_cluster_requires_checkpoint_directory():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_folder(
        make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_folder(make_cluster_session({}), "job")


@pytest.mark.usefixtures("tiny_tasks")
def test_large_lookup_prefilters_rows_at_scan(spark, store):
    rows = [(f"s{i}", 0.5) for i in range(2000)]
    ids_df = frame(spark, COSTS, rows[::10]).select("session_id")
    actual = (
        populate_store(store, {COSTS: rows})
        .snapshot()
        .read(COSTS, near=ids_df)
        .collect()
    )
    assert set(rows[::10]) <= set(actual) and len(actual) < 220


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("words", [1, 16])
def test_lookup_is_exact_regardless_of_filter_saturation(
    spark, store, monkeypatch, words
):
    monkeypatch.setattr("touchcredit.operators.narrowing.FILTER_WORDS", words)
    rows = [(f"s{i}", 0.5) for i in range(2000)]
    with populate_store(store, {COSTS: rows}).commit() as commit:
        commit.upsert(COSTS, frame(spark, COSTS, [("s0", 7.0), ("s1", 7.0)]))
    ids_df = frame(
        spark, COSTS, [*rows[::10], rows[0], (None, 0.0), ("unknown", 0.0)]
    ).select("session_id")
    assert_same_rows(
        store.snapshot().read(COSTS, among=ids_df), [("s0", 7.0), *rows[10::10]]
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_lookup_prefilters_upsert_keys_before_anti_join(spark, store, monkeypatch):
    def filter_by_spy(left_df, right_df, columns, how, condition):
        row_counts[how] = right_df.count()
        return original_filter_by(left_df, right_df, columns, how, condition)

    keys = [(f"c{i}", f"s{i}") for i in range(2000)]
    with populate_store(
        store, {CREDIT: [(*key, 0.5) for key in keys]}
    ).commit() as commit:
        commit.upsert(CREDIT, frame(spark, CREDIT, [(*key, 1.0) for key in keys]))
    row_counts = {}
    original_filter_by = layering._filter_by
    monkeypatch.setattr(layering, "_filter_by", filter_by_spy)

    expected = [(*key, 1.0) for key in keys[::10]]
    assert_same_rows(
        store.snapshot().read(
            CREDIT, among=frame(spark, CREDIT, expected).select("session_id")
        ),
        expected,
    )
    assert row_counts["left_anti"] < 220
