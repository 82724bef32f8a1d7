"""Tests for the journey export as read by an external consumer."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.builders import DEFAULT_DATE, SAMPLE_TABLES, frame, order, session
from touchcredit.operators.journeys import JOURNEY_COLUMNS, build_journeys
from touchcredit.plans.journeys import export_journeys
from touchcredit.sources.journey_files import read_journey_files, write_journey_files
from touchcredit.tables import CONVERSIONS, COSTS, INPUT_TABLES, SESSIONS


def make_input_dfs(spark, tables):
    return [frame(spark, table, tables[table]) for table in INPUT_TABLES]


def read_part_files(export_dir: Path) -> list[list[dict]]:
    version_dir = export_dir / (export_dir / "CURRENT").read_text()
    return [
        pq.read_table(path).to_pylist() for path in sorted(version_dir.glob("part-*"))
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_touches_are_sorted_within_and_across_files(spark, configure, tmp_path):
    configure({"spark.sql.files.maxRecordsPerFile": "3"})
    sessions = [
        session(f"s{i}", time=f"10:{i % 7:02d}:00", channel=' "é", ') for i in range(60)
    ]
    tables = {
        SESSIONS: sessions,
        CONVERSIONS: [order("ord-200"), order("ord-1000")],
        COSTS: [("s1", 0.1 + 0.2)],
    }
    result = export_journeys(*make_input_dfs(spark, tables), str(tmp_path))

    files = read_part_files(tmp_path)
    records = [record for file in files for record in file]
    sort_keys = [
        (record["conv_id"], record["event_time"], record["session_id"])
        for record in records
    ]
    assert sort_keys == sorted(
        (conv_id, row[3], row[0])
        for conv_id in ("ord-1000", "ord-200")
        for row in sessions
    )
    assert max(map(len, files)) < len(sessions) and tuple(records[0]) == JOURNEY_COLUMNS
    expected = [
        {"file_position": position, **record}
        for position, record in enumerate(records, 1)
    ]
    assert [
        row.asDict() for row in result.orderBy("file_position").collect()
    ] == expected


def test_export_replaces_previous_export(spark, tmp_path):
    input_dfs = make_input_dfs(
        spark,
        {
            **SAMPLE_TABLES,
            CONVERSIONS: [
                *SAMPLE_TABLES[CONVERSIONS],
                order("later", day="2024-02-01"),
            ],
        },
    )
    for dates, expected_count in (
        ((), 5),
        ((DEFAULT_DATE, DEFAULT_DATE), 3),
        (("2020-01-01", "2020-01-02"), 0),
    ):
        assert (
            export_journeys(*input_dfs, str(tmp_path), *dates).count() == expected_count
        )
        assert sum(map(len, read_part_files(tmp_path))) == expected_count


def test_failed_export_preserves_previous_export(spark, tmp_path):
    journeys = build_journeys(*make_input_dfs(spark, SAMPLE_TABLES))
    write_journey_files(journeys, str(tmp_path))
    with pytest.raises(Exception, match="the disk is full"):
        failing_df = journeys.withColumn(
            "cost", raise_error("the disk is full").cast("double")
        )
        write_journey_files(failing_df, str(tmp_path))
    assert read_journey_files(spark, str(tmp_path)).count() == 3
