"""Read/write round-trip tests for every supported file format."""

import csv
import json
import math
import sqlite3
from contextlib import closing
from datetime import date, datetime

import pytest

from tests.builders import SAMPLE_TABLES, answer, frame, order, make_response, session
from tests.comparison import assert_same_rows
from touchcredit.plans.setup import load_databases, load_files
from touchcredit.plans.typed_inputs import load_typed_inputs
from touchcredit.sources import sqlite
from touchcredit.sources.archive import read_response_arrays, write_response_arrays
from touchcredit.sources.inputs import CSV_DIALECT, read_files, read_table
from touchcredit.sources.report_csv import read_report_csv, write_report_csv
from touchcredit.tables import (
    CONVERSIONS,
    COSTS,
    INPUT_TABLES,
    REPORT,
    RESPONSES,
    SESSIONS,
    SchemaError,
)


def make_database(path, *statements):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(";".join(statements))
    return str(path)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_columns_are_resolved_by_name_in_every_format(
    spark, store, awkward, tmp_path, file_format
):
    for table in (SESSIONS, COSTS):
        reordered_df = read_table(spark, awkward, table).selectExpr(
            "'x' AS extra", *reversed(table.columns)
        )
        reordered_df.write.options(**CSV_DIALECT).save(
            f"{tmp_path}/{table.name}.{file_format}", file_format
        )
    load_files(store, str(tmp_path), SESSIONS, COSTS, file_format=file_format)
    for table in (SESSIONS, COSTS):
        assert_same_rows(store.read(table), read_table(spark, awkward, table))
    with pytest.raises(SchemaError, match="conv_id, conv_date"):
        read_files(
            spark, f"{tmp_path}/{SESSIONS.name}.{file_format}", CONVERSIONS, file_format
        )


def test_export_overwrites_with_single_sorted_standard_csv(spark, tmp_path):
    labels = [
        "",
        " padded ",
        '"quoted", \\',
        "#1",
        "Z",
        "a",
        "cr\r\nlf",
        "null",
        "é",
        "￮",
        "🎁",
    ]
    rows = [(label, "2024-01-02", 0.1 + 0.2, 0.0, 1e-9) for label in labels] + [
        ("z", "2024-01-01", 100.0, 0.5, 500.0)
    ]
    path = tmp_path / "report.csv"
    path.write_text("an earlier export")
    write_report_csv(frame(spark, REPORT, rows[::-1]).repartition(3), str(path))

    with path.open(newline="", encoding="utf-8") as file:
        header, first_row, *remaining_rows = csv.reader(file)
    assert header == [
        "channel_name",
        "date",
        "cost",
        "ihc",
        "ihc_revenue",
        "CPO",
        "ROAS",
    ]
    assert first_row == ["z", "2024-01-01", "100.0", "0.5", "500.0", "200.0", "5.0"]
    assert [(row[0], float(row[2]), row[5]) for row in remaining_rows] == [
        (label, 0.1 + 0.2, "inf") for label in labels
    ]
    assert [
        entry.name for entry in tmp_path.iterdir() if not entry.name.startswith(".")
    ] == ["report.csv"]
    reloaded_df = (
        read_report_csv(spark, str(path))
        .where("position > 1")
        .select("position", "channel_name", "cpo")
    )
    assert reloaded_df.collect() == [
        (position, label, math.inf) for position, label in enumerate(labels, 2)
    ]


def test_export_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_report_csv(frame(spark, REPORT, []), str(tmp_path))


def test_tables_round_trip_through_multiple_sqlite_files(
    spark, store, awkward, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    db_dir = tmp_path / "with space %41"
    file_counts = [
        sqlite.write_databases(
            read_table(spark, awkward, table), table, str(db_dir), 150
        )
        for table in INPUT_TABLES
    ]
    assert file_counts == [3, 1, 3]
    original_contents = {path: path.read_bytes() for path in db_dir.iterdir()}

    load_databases(store, str(db_dir))
    for table in INPUT_TABLES:
        assert_same_rows(store.read(table), read_table(spark, awkward, table))
    assert {path: path.read_bytes() for path in db_dir.iterdir()} == original_contents
    with pytest.raises(FileExistsError):
        sqlite.write_databases(store.read(COSTS), COSTS, str(db_dir))


def test_large_sqlite_file_is_read_in_multiple_partitions(spark, tmp_path):
    rows = [(f"s{i}", i / 4) for i in range(-40, 60)]
    values = ", ".join(
        f"({cost * 28}, '{session_id}', {cost})" for session_id, cost in rows
    )
    path = make_database(
        tmp_path / "shop.db",
        "CREATE TABLE session_costs (note, COST real, session_id text)",
        f"INSERT INTO session_costs (rowid, session_id, cost) VALUES {values}",
    )
    (costs,) = sqlite.read_databases(spark, path, COSTS, bytes_per_task=3000)
    assert costs.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(costs, rows)


def test_sqlite_table_without_rowid_is_read_in_full(spark, tmp_path):
    ddl = "CREATE TABLE session_costs (session_id text PRIMARY KEY, cost real) WITHOUT ROWID"
    path = make_database(
        tmp_path / "shop.db",
        ddl,
        "INSERT INTO session_costs VALUES ('s1', 2), ('s2', NULL)",
    )
    assert_same_rows(
        sqlite.read_databases(spark, path, COSTS, bytes_per_task=100)[0],
        [("s1", 2.0), ("s2", None)],
    )


def test_sqlite_files_can_be_fetched_instead_of_read_in_place(spark, tmp_path):
    for table in (SESSIONS, COSTS):
        sqlite.write_databases(
            frame(spark, table, SAMPLE_TABLES[table]).coalesce(1), table, str(tmp_path)
        )
    with closing(sqlite3.connect(tmp_path / "session_costs-00000.db")) as connection:
        assert connection.execute("PRAGMA integrity_check").fetchall() == [("ok",)]
    assert_same_rows(
        sqlite.read_databases(spark, str(tmp_path), COSTS, in_place=False)[0],
        SAMPLE_TABLES[COSTS],
    )


def test_remote_sqlite_read_fetches_once_and_reports_oversized_files(
    spark, tmp_path, configure
):
    sqlite.write_databases(
        frame(spark, COSTS, SAMPLE_TABLES[COSTS]).coalesce(1), COSTS, str(tmp_path)
    )
    (costs,) = sqlite.read_databases(spark, str(tmp_path), COSTS, in_place=False)
    configure({sqlite.MAX_FETCH_SETTING: "100"})
    assert_same_rows(costs, SAMPLE_TABLES[COSTS])
    with pytest.raises(ValueError, match=r"session_costs-00000.db has \d+ bytes"):
        sqlite.read_databases(spark, str(tmp_path), COSTS, in_place=False)


def test_column_dropped_between_reads_raises_schema_error(spark, tmp_path):
    costs = frame(spark, COSTS, SAMPLE_TABLES[COSTS])
    path = str(tmp_path / "costs")
    costs.write.parquet(path)
    assert read_files(spark, path, COSTS).count() == 3
    costs.drop("cost").write.parquet(path, mode="overwrite")
    with pytest.raises(SchemaError, match="cost"):
        read_files(spark, path, COSTS)


def test_missing_sqlite_table_or_column_raises_schema_error(spark, tmp_path):
    path = make_database(
        tmp_path / "shop.db", "CREATE TABLE session_costs (session_id text)"
    )
    with pytest.raises(SchemaError, match="has table conversions"):
        sqlite.read_databases(spark, path, CONVERSIONS)
    with pytest.raises(SchemaError, match=r"shop.db lacks required column\(s\): cost"):
        sqlite.read_databases(spark, path, COSTS)


def test_each_archive_file_is_one_json_array_of_bounded_size(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    days = [1, 1, 1, 1, 1, 3]
    responses = [
        make_response(
            i, answer((f"c{i}", "s\né", 0.5)), received_at=datetime(2024, 3, day)
        )
        for i, day in enumerate(days)
    ]
    write_response_arrays(
        frame(spark, RESPONSES, responses).coalesce(1), str(tmp_path / "archive")
    )

    files = sorted((tmp_path / "archive").glob("day=*/part-*"))
    sizes = [
        (path.parent.name[-2:], len(json.loads(path.read_text()))) for path in files
    ]
    assert sizes == [("01", 2), ("01", 2), ("01", 1), ("03", 1)]
    assert all(path.read_text().startswith("[\n  {") for path in files)
    expected = [
        (date(2024, 3, day), f"c{i}", "s\né", 0.5) for i, day in enumerate(days)
    ]
    assert_same_rows(read_response_arrays(spark, str(tmp_path / "archive")), expected)


def test_reads_standalone_json_array_file(spark, tmp_path):
    bodies = [answer(("c1", "s1", 1)), answer(("c2", "s2", 1), status=500)]
    (tmp_path / "results.json").write_text(
        json.dumps(list(map(json.loads, bodies)), indent=2)
    )
    assert read_response_arrays(spark, str(tmp_path / "results.json")).collect() == [
        (None, "c1", "s1", 1.0)
    ]


def test_typed_tables_are_partitioned_by_day(spark, tmp_path):
    session_rows = [
        session("s1"),
        session("s2", day="2024-01-02"),
        session("s3", day="someday"),
    ]
    inputs = [
        frame(spark, SESSIONS, session_rows),
        frame(spark, CONVERSIONS, [order("c1")]),
        frame(spark, COSTS, SAMPLE_TABLES[COSTS]),
    ]
    sessions, _ = load_typed_inputs(*inputs, str(tmp_path))
    partition_df = spark.read.parquet(f"{tmp_path}/sessions/day=2024-01-02")
    assert partition_df.select("session_id", "cost").collect() == [("s2", 20.0)]
    assert sessions.where("day IS NULL").select(
        "session_id", "event_date"
    ).collect() == [("s3", "someday")]
