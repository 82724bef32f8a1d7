"""Tests that run each CLI command against a small store."""

import json
import sqlite3
from contextlib import closing

import pytest

from tests.builders import (
    DEFAULT_DATE,
    SAMPLE_TABLES,
    answer,
    make_delivery,
    make_response,
    session,
    write_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from touchcredit.cli import main
from touchcredit.sources.journey_files import current_folder
from touchcredit.sources.store import Store
from touchcredit.streaming.traffic import CLEAN_DELIVERIES
from touchcredit.tables import COST_FEED, COSTS, CREDIT, RESPONSES, SESSION_FEED


@pytest.fixture
def source(tmp_path):
    logs = {
        COST_FEED: [make_delivery(1, ("s3", 50.0))],
        RESPONSES: [make_response(1, answer(("c2", "s3", 0.5)))],
    }
    return write_tables(tmp_path / "source", SAMPLE_TABLES | logs)


@pytest.fixture
def command(store, source):
    """Return a function that runs a CLI command against a store preloaded with the sample tables."""

    def run(*args):
        main([*map(str, args), "--store", store.root])

    run("load", "--source", source)
    return run


def test_run_with_config_files_and_phase_weights(command, store, tmp_path):
    rule = {
        "direction": "later_sessions_only",
        "receive_threshold": 0,
        "redistribution_channel_labels": ["Organic"],
    }
    (tmp_path / "rules.json").write_text(json.dumps({"initializer": rule}))
    (tmp_path / "options").write_text(
        f"--rules={tmp_path}/rules.json\n--start-date={DEFAULT_DATE}\n--end-date={DEFAULT_DATE}"
    )
    command(
        "run",
        f"@{tmp_path}/options",
        "--phase-weights",
        1,
        0,
        0,
        "--output",
        tmp_path / "report.csv",
    )
    assert (tmp_path / "report.csv").read_text().splitlines()[:3] == [
        "channel_name,date,cost,ihc,ihc_revenue,CPO,ROAS",
        f"Organic,{DEFAULT_DATE},10.0,0.0,0.0,inf,0.0",
        f"Paid,{DEFAULT_DATE},20.0,1.0,100.0,20.0,5.0",
    ]


def test_store_maintenance_and_sqlite_round_trip(
    spark, command, store, source, tmp_path
):
    command("setup")
    command("merge", "cost_feed", "--source", f"{source}/cost_feed.parquet")
    command("responses", "--source", f"{source}/scorer_responses.parquet")
    command("backfill", "--scorer", "last-touch")
    command("compact")
    command("report", "--output", tmp_path / "report.csv")
    assert_same_rows(
        store.read(CREDIT), [("c1", "s1", 0.0), ("c1", "s2", 1.0), ("c2", "s3", 0.5)]
    )
    assert (
        f"Social,{DEFAULT_DATE},50.0,0.5,100.0,100.0,2.0"
        in (tmp_path / "report.csv").read_text()
    )

    command("dump", "--output", tmp_path / "dump")
    with closing(
        sqlite3.connect(next((tmp_path / "dump").glob("channel_reporting-*.db")))
    ) as conn:
        assert conn.execute("SELECT sum(cost) FROM channel_reporting").fetchall() == [
            (80.0,)
        ]
    main(
        [
            "load",
            "--format",
            "sqlite",
            "--source",
            f"{tmp_path}/dump",
            "--store",
            f"{tmp_path}/copy",
        ]
    )
    assert_same_rows(Store(spark, f"{tmp_path}/copy").read(COSTS), store.read(COSTS))


def test_stages_run_as_standalone_commands(spark, command, store, tmp_path):
    command("journeys", "--output", tmp_path / "journeys")
    command(
        "score",
        "--scorer",
        "last-touch",
        "--batch-size",
        2,
        "--output",
        tmp_path / "answers",
    )
    command(
        "daily",
        "monday",
        "--scorer",
        "last-touch",
        "--until",
        "setup",
        "--output",
        tmp_path / "report.csv",
    )
    exported = spark.read.parquet(current_folder(spark, f"{tmp_path}/journeys"))
    assert [row.session_id for row in exported.collect()] == ["s1", "s2", "s3"]
    assert spark.read.json(f"{tmp_path}/answers").count() == 2
    assert store.snapshot().notes == {"daily.setup": "monday"}

    (tmp_path / "results.json").write_text(
        f"[{answer(('c2', 's3', 0.25), ('c2', 's3', 0.5), ('c1', 's1', 9))}]"
    )
    command("restore", "--source", tmp_path / "answers")
    command("restore", "--source", tmp_path / "results.json", "--layout", "arrays")
    assert_same_rows(
        store.read(CREDIT), [("c1", "s1", 0.0), ("c1", "s2", 1.0), ("c2", "s3", 0.5)]
    )


def test_rescore_then_erase_users(command, store, capsys):
    command("rescore", "--scorer", "last-touch")
    assert store.read(CREDIT).count() == 3
    command("erase", "--cutoff", "2025-01-01")
    assert store.read(CREDIT).isEmpty() and store.read(COSTS).isEmpty()
    assert f"{store.root}/answers/run-1" in capsys.readouterr().out.splitlines()


def test_invalid_options_exit_with_error_message(command, tmp_path):
    with pytest.raises(SystemExit, match="error: 'soon' is not a real day"):
        command("run", "--start-date", "soon", "--output", tmp_path / "report.csv")


def test_stream_processes_all_available_files(command, store, tmp_path):
    for delivery_id in (1, 2):
        write_rows(
            tmp_path / f"inbox/session_feed/{delivery_id}.parquet",
            SESSION_FEED,
            [make_delivery(delivery_id, session("s9"))],
        )
    command(
        "stream", "session_ingest", "--source", tmp_path / "inbox", "--max-files", 1
    )
    assert (
        store.read(CLEAN_DELIVERIES).count()
        == len(store.snapshot().layers[CLEAN_DELIVERIES.name])
        == 2
    )


def test_stream_replays_recorded_logs(command, store, tmp_path):
    replay_dir = write_tables(
        tmp_path / "recorded", {SESSION_FEED: [make_delivery(1, session("s9"))] * 2}
    )
    command(
        "stream",
        "session_ingest",
        "--source",
        tmp_path / "inbox",
        "--replay",
        replay_dir,
    )
    assert store.read(CLEAN_DELIVERIES).count() == 1


@pytest.mark.usefixtures("spark")
def test_query_prints_results(source, capsys):
    main(["query", "shapley_channel_credit", "--source", source])
    assert "Organic|       1|   0.5|   50.0" in capsys.readouterr().out
