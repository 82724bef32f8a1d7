"""Tests for streaming jobs with out-of-order data, corrections and crashes."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DEFAULT_DATE,
    SAMPLE_TABLES,
    answer,
    make_edge_case_tables,
    make_delivery,
    populate_store,
    order,
    make_response,
    session,
    write_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from touchcredit.operators.report import CostMode, channel_report
from touchcredit.operators.skew import TASK_ROWS_SETTING
from touchcredit.plans.setup import load_files
from touchcredit.queries.catalog import sql_statement
from touchcredit.queries.streams import stream_incremental_attribution
from touchcredit.sources.store import PARTITION_BYTES_SETTING
from touchcredit.streaming.attribution import (
    IncrementalAttribution,
    ReportRefresh,
    move_report,
)
from touchcredit.streaming.audiences import OpenJourneys, RecentTouches
from touchcredit.streaming.totals import spend_entries
from touchcredit.streaming.traffic import ChannelSpend, HourlyTraffic, SessionIngest
from touchcredit.tables import (
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    CREDIT,
    INPUT_TABLES,
    QUARANTINE,
    REPORT,
    RESPONSES,
    SESSION_FEED,
    SESSIONS,
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def land():
    """Return a function that writes one Parquet file per input log to a job's inbox."""
    file_counter = count()

    def write_input_files(job, rows_by_log):
        for log in job.logs:
            write_rows(
                Path(job.inbox, log.name, f"{next(file_counter)}.parquet"),
                log,
                rows_by_log.get(log, []),
            )
        return job

    return write_input_files


def merge_feeds_with_sql(source_dir, target_dir):
    """Merge the feeds in `source_dir` into its input tables with plain SQL and write the result to `target_dir`."""
    views = zip(INPUT_TABLES, ("merged_sessions", "merged_conversions", "merged_costs"))
    rows_by_table = {
        table: fetch_sql_rows(
            source_dir,
            f"-- uses: {view}\nSELECT {', '.join(table.columns)} FROM {view}",
        )
        for table, view in views
    }
    return write_tables(target_dir, rows_by_table)


def run_out_of_order(job, land):
    """Run the job on the shuffled edge-case logs in two halves that mix old and new versions and share duplicates."""
    for offset in (0, 1):
        land(
            job,
            {
                log: rows[offset::2]
                for log, rows in make_edge_case_tables(seed=7).items()
            },
        ).catch_up()
    return job.result()


@pytest.mark.parametrize(
    "job", [SessionIngest, ChannelSpend, HourlyTraffic, OpenJourneys, RecentTouches]
)
def test_result_is_independent_of_arrival_order(store, inbox, land, awkward, job):
    assert_matches_sql(
        run_out_of_order(job(store, inbox), land),
        awkward,
        sql_statement(f"stream_{job.name}"),
    )


def test_report_refresh_handles_out_of_order_responses(store, inbox, land, awkward):
    load_files(store, awkward, *INPUT_TABLES)
    report = run_out_of_order(
        ReportRefresh(store, inbox, cost_mode=CostMode.PER_CREDIT), land
    )
    assert_matches_sql(report, awkward, sql_statement("stream_report_refresh"))


@pytest.mark.parametrize("cost_mode", CostMode)
def test_report_refresh_initialises_from_stored_credit(
    store, inbox, land, awkward, cost_mode
):
    load_files(store, awkward, *INPUT_TABLES, CREDIT)
    job = land(
        ReportRefresh(store, inbox, cost_mode=cost_mode), make_edge_case_tables(seed=7)
    )
    job.catch_up()
    assert_same_rows(
        job.result(),
        channel_report(*map(store.read, (*INPUT_TABLES, CREDIT)), cost_mode),
    )


def test_tables_are_partitioned_only_when_batch_benefits(store, inbox, land, configure):
    job = ReportRefresh(populate_store(store, SAMPLE_TABLES), inbox)
    configure({PARTITION_BYTES_SETTING: str(store.snapshot().size(SESSIONS) // 5)})
    initial_layers = store.snapshot().layers[SESSIONS.name]
    land(
        job, {RESPONSES: [make_response(i, answer(("c1", "s1", i))) for i in range(50)]}
    ).catch_up()
    assert store.snapshot().layers[SESSIONS.name] == initial_layers

    for i in (50, 51):
        land(job, {RESPONSES: [make_response(i, answer(("c2", "s3", i)))]}).catch_up()
        assert store.snapshot().layers[SESSIONS.name][0].buckets
    assert_same_rows(
        job.result(), channel_report(*map(store.read, (*INPUT_TABLES, CREDIT)))
    )


def test_batch_emits_deltas_only_for_changed_credit(store, inbox, land, monkeypatch):
    def move_report_spy(commit, deltas):
        recorded_rows.extend(
            row
            for delta in deltas
            for row in delta.select("cost", "ihc", "is_removed").collect()
        )
        move_report(commit, deltas)

    recorded_rows = []
    stored_credit = [(f"c{i}", "s1", 0.5) for i in range(50)]
    job = ReportRefresh(
        populate_store(store, {**SAMPLE_TABLES, CREDIT: stored_credit}),
        inbox,
        cost_mode=CostMode.PER_CREDIT,
    )
    land(
        job,
        {
            RESPONSES: [
                make_response(
                    1, answer(("c1", "s1", 0.1), ("c50", "s1", 0.2), ("c2", "s3", 0.3))
                )
            ]
        },
    ).writer()
    monkeypatch.setattr(
        "touchcredit.streaming.attribution.move_report", move_report_spy
    )
    job.catch_up()

    expected_upserts = [(0.0, 0.1, False), (0.0, 0.2, False), (0.0, 0.3, False)]
    assert sorted(recorded_rows) == [
        *expected_upserts,
        (0.0, 0.5, True),
        (10.0, 0.0, False),
    ]
    assert_same_rows(
        job.result(),
        channel_report(*map(store.read, (*INPUT_TABLES, CREDIT)), CostMode.PER_CREDIT),
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_initial_spend_entries_are_partitioned_by_table_size(store, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    session_ids = [f"s{i}" for i in range(5000)]
    populate_store(
        store,
        {
            SESSIONS: list(map(session, session_ids)),
            COSTS: [(session_id, 1.0) for session_id in session_ids[::2]],
        },
    )
    entries = (
        spend_entries(store.snapshot())
        .selectExpr("spark_partition_id() AS task", "cost")
        .collect()
    )
    assert Counter(entry.cost for entry in entries) == {0.0: 2500, 1.0: 2500}
    assert max(Counter(entry.task for entry in entries).values()) < 750


def test_two_jobs_cannot_write_to_the_same_report(store, inbox, land):
    land(ReportRefresh(store, inbox), {}).writer()
    with pytest.raises(RuntimeError, match="another streaming job"):
        land(IncrementalAttribution(store, inbox), {}).writer()


@pytest.mark.usefixtures("tiny_tasks")
def test_incremental_attribution_matches_full_run_on_out_of_order_data(
    store, inbox, land, awkward, tmp_path
):
    load_files(store, awkward, *INPUT_TABLES)
    report = run_out_of_order(IncrementalAttribution(store, inbox), land)
    merged_dir = merge_feeds_with_sql(awkward, tmp_path / "merged")
    assert_matches_sql(
        store.read(CREDIT), merged_dir, sql_statement("attribution_credit")
    )
    assert_matches_sql(
        report,
        merged_dir,
        f"SELECT * EXCLUDE (cpo, roas) FROM ({sql_statement('attribution_report')})",
    )


def test_incremental_attribution_matches_full_run_on_shop_data(spark, small, tmp_path):
    full_run_sql = (
        f"SELECT * EXCLUDE (cpo, roas) FROM ({sql_statement('attribution_report')})"
    )
    assert_matches_sql(
        stream_incremental_attribution(spark, small),
        merge_feeds_with_sql(small, tmp_path),
        full_run_sql,
    )


def test_rescores_only_affected_journeys_and_deletes_emptied_report_rows(
    spark, store, inbox, land
):
    historical_row = ("Retired", "2023-12-31", 1.0, 2.0, 3.0)
    job = IncrementalAttribution(
        populate_store(store, {**SAMPLE_TABLES, REPORT: [historical_row]}), inbox
    )
    corrections = {
        SESSION_FEED: [
            make_delivery(1, session("s3", "u2", "12:00:00", "Video")),
            make_delivery(2, session("after_the_order", "u1", "12:00:01", "Late")),
            make_delivery(3, SAMPLE_TABLES[SESSIONS][0]),
        ],
        CONVERSION_FEED: [make_delivery(1, order("c1", revenue=150.0))],
    }
    land(job, corrections).catch_up()

    latest_credit_dir = store.snapshot().layers[CREDIT.name][-1].folder
    assert spark.read.parquet(f"{store.root}/{latest_credit_dir}").select(
        "conv_id"
    ).collect() == [("c2",)]
    updated_rows = [
        ("Organic", DEFAULT_DATE, 10.0, 8 / 15, 80.0),
        ("Paid", DEFAULT_DATE, 20.0, 7 / 15, 70.0),
        ("Video", DEFAULT_DATE, 15.0, 1.0, 200.0),
    ]
    assert_same_rows(
        job.result(),
        [historical_row, *updated_rows, ("Late", DEFAULT_DATE, 0.0, 0.0, 0.0)],
    )


def test_stored_tables_are_scanned_once_per_lookup(
    store, inbox, land, configure, count_reads
):
    configure({TASK_ROWS_SETTING: "15"})
    num_rows = 2000
    tables = {
        SESSIONS: [session(f"s{i}", f"u{i}") for i in range(num_rows)],
        CONVERSIONS: [order(f"c{i}", f"u{i}") for i in range(num_rows)],
        COSTS: [(f"s{i}", 1.0) for i in range(num_rows)],
    }
    job = IncrementalAttribution(populate_store(store, tables), inbox)
    (session_read_counter,) = count_reads(SESSIONS)
    land(
        job, {SESSION_FEED: [make_delivery(1, session("s1", channel="Video"))]}
    ).writer()
    assert session_read_counter.value == 2 * num_rows

    read_counters = count_reads(SESSIONS, COSTS, CREDIT)
    job.catch_up()
    # Sessions and costs are scanned for newer versions and for replaced rows. Sessions are also looked up by user.
    assert [counter.value // num_rows for counter in read_counters] == [3, 2, 1]
    assert_same_rows(
        job.result(),
        [
            ("Paid", DEFAULT_DATE, 1999.0, 1999.0, 199900.0),
            ("Video", DEFAULT_DATE, 1.0, 1.0, 100.0),
        ],
    )


def test_corrections_retract_duplicate_and_incomplete_stored_rows(
    store, inbox, land, tmp_path
):
    tables = {
        SESSIONS: [
            session("s1"),
            *[session("twice", "u2"), session("nobody", None)] * 2,
            session(None, "u2"),
        ],
        CONVERSIONS: [order("c1"), order("c2", None)],
        COSTS: [
            ("s1", None),
            ("twice", 1.0),
            ("twice", 1.0),
            ("nobody", 2.0),
            ("early", 4.0),
            (None, 64.0),
        ],
    }
    load_files(store, write_tables(tmp_path / "given", tables), *INPUT_TABLES)
    corrections = {
        SESSION_FEED: [
            make_delivery(1, session("twice", "u2", channel="Video")),
            make_delivery(2, session("early", "u3", channel="Late")),
        ],
        COST_FEED: [
            make_delivery(1, ("nobody", 8.0)),
            make_delivery(2, ("s1", 0.5)),
            make_delivery(3, ("unknown", 32.0)),
        ],
    }
    job = land(IncrementalAttribution(store, inbox), corrections)
    job.catch_up()
    expected = [
        ("Paid", DEFAULT_DATE, 16.5, 1.0, 100.0),
        ("Video", DEFAULT_DATE, 2.0, 0.0, 0.0),
        ("Late", DEFAULT_DATE, 4.0, 0.0, 0.0),
    ]
    assert_same_rows(job.result(), expected)


@pytest.mark.parametrize("step", ["apply", "commit_batch"])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    store, inbox, land, monkeypatch, step
):
    job = land(
        ChannelSpend(store, inbox),
        {
            SESSION_FEED: [make_delivery(1, session("s1"))],
            COST_FEED: [make_delivery(1, ("s1", 0.1))],
        },
    )
    original_step = getattr(job, step)

    def run_step_then_crash(*args):
        original_step(*args)
        raise OSError("the application is lost")

    monkeypatch.setattr(job, step, run_step_then_crash)
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert job.result().count() == (step == "commit_batch")

    ChannelSpend(store, inbox).catch_up()
    assert job.result().collect() == [("Paid", DEFAULT_DATE, 1, 1, 0.1)]


def test_extreme_cost_is_processed_and_retracted_without_precision_loss(
    store, inbox, land
):
    sessions = [make_delivery(1, session("s1")), make_delivery(2, session("s2"))]
    costs = [make_delivery(1, ("s1", 0.1)), make_delivery(2, ("s2", 1e300))]
    job = land(ChannelSpend(store, inbox), {SESSION_FEED: sessions, COST_FEED: costs})
    job.catch_up()
    assert job.result().first().cost == 1e300
    land(job, {COST_FEED: [make_delivery(3, ("s2", 0.2))]}).catch_up()
    assert job.result().first().cost == 0.3


def test_retracting_extreme_or_non_finite_amounts_restores_totals(store, inbox, land):
    extreme_amounts = [1e300, math.inf, -math.inf, math.nan, 5e-324, -1.7e308]
    sessions = [
        make_delivery(i, session(f"s{i}", channel=f"channel{i // 2}"))
        for i in range(2 * len(extreme_amounts))
    ]
    costs = [
        make_delivery(i, (f"s{i}", extreme_amounts[i // 2] if i % 2 else 2e12))
        for i in range(len(sessions))
    ]
    job = land(ChannelSpend(store, inbox), {SESSION_FEED: sessions, COST_FEED: costs})
    job.catch_up()
    totals = [row.cost for row in job.result().orderBy("channel_name").collect()]
    assert totals == pytest.approx(
        [2e12 + amount for amount in extreme_amounts], rel=1e-15, nan_ok=True
    )
    land(
        job,
        {
            COST_FEED: [
                make_delivery(100 + i, (f"s{i}", 0.2))
                for i in range(1, len(sessions), 2)
            ]
        },
    ).catch_up()
    assert [row.cost for row in job.result().collect()] == [2e12 + 0.2] * len(
        extreme_amounts
    )


@pytest.mark.parametrize(
    ("job", "log", "absurd", "correction"),
    [
        (
            IncrementalAttribution,
            COST_FEED,
            make_delivery(1, ("s1", math.inf)),
            make_delivery(2, ("s1", 1.0)),
        ),
        (
            ReportRefresh,
            RESPONSES,
            make_response(1, answer(("c1", "s1", 7)).replace("7", "1e400")),
            make_response(2, answer(("c1", "s1", 0.5))),
        ),
    ],
)
def test_report_recovers_from_infinite_amount(
    store, inbox, land, job, log, absurd, correction
):
    job = job(populate_store(store, SAMPLE_TABLES), inbox)
    for row in (absurd, correction):
        land(job, {log: [row]}).catch_up()
        assert_same_rows(
            job.result(), channel_report(*map(store.read, (*INPUT_TABLES, CREDIT)))
        )


def test_late_and_future_dated_deliveries_are_quarantined_with_reason(
    store, inbox, land
):
    arrival_times = [
        datetime(2024, 1, 2, 10),
        datetime(2024, 1, 2, 10, 0, 0, 1),
        datetime(2024, 1, 1, 9, 59, 59),
    ]
    deliveries = [
        make_delivery(i, session(f"s{i}"), arrived_at)
        for i, arrived_at in enumerate(arrival_times)
    ]
    job = land(HourlyTraffic(store, inbox), {SESSION_FEED: deliveries})
    job.catch_up()
    assert job.result().collect() == [(datetime(2024, 1, 1, 10), "Paid", 1, 0, 0, 0)]
    assert_same_rows(
        store.read(QUARANTINE).select("delivery_id", "reason"),
        [(1, "late"), (2, "future_dated")],
    )


def test_recent_touches_include_session_file_arriving_a_month_late(store, inbox, land):
    job = RecentTouches(store, inbox)
    next_month = datetime(2024, 2, 1, 13)
    first_batch = {
        SESSION_FEED: [
            make_delivery(8, session("s2", "u2", day="2024-02-01"), next_month)
        ],
        CONVERSION_FEED: [
            make_delivery(1, order("c1")),
            make_delivery(2, order("c2", "u3", day="2024-02-01"), next_month),
        ],
    }
    second_batch = {
        SESSION_FEED: [make_delivery(7, session("s1"))],
        CONVERSION_FEED: [make_delivery(1, order("c1"))],
    }
    for batch in (first_batch, second_batch):
        land(job, batch).catch_up()
    assert job.result().collect() == [(1, 7, "c1", "s1", "Paid", 2.0)]


def test_recent_touches_match_sql_on_shuffled_data_with_one_file_per_batch(
    store, inbox, land, small
):
    job = RecentTouches(store, inbox, max_files_per_batch=1)
    rows_by_log = {
        log: fetch_sql_rows(small, f"SELECT {', '.join(log.columns)} FROM {log.name}")
        for log in job.logs
    }
    for rows in rows_by_log.values():
        random.Random(1).shuffle(rows)
    for offset in range(3):
        land(job, {log: rows[offset::3] for log, rows in rows_by_log.items()})
    job.catch_up()
    assert_matches_sql(job.result(), small, sql_statement("stream_recent_touches"))
