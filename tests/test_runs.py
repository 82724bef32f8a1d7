"""Test end-to-end runs against a store: outputs, idempotency and failure recovery."""

import math
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    DEFAULT_DATE,
    SAMPLE_TABLES,
    populate_store,
    frame,
    make_long_journey,
    order,
    session,
)
from tests.comparison import assert_same_rows
from touchcredit.operators.phases import PhaseModel
from touchcredit.operators.report import CostMode, channel_report
from touchcredit.operators.scorers import ScoringService, last_touch_scorer
from touchcredit.plans import daily, scoring
from touchcredit.plans.attribution import backfill_credit, run_attribution
from touchcredit.plans.daily import DailyRun
from touchcredit.plans.reporting import update_report
from touchcredit.plans.setup import load_files
from touchcredit.sources.store import Store
from touchcredit.tables import (
    CONVERSIONS,
    COSTS,
    CREDIT,
    FAILED_BATCHES,
    INPUT_TABLES,
    REPORT,
    SESSIONS,
)

LAST_TOUCH_CREDIT = [("c1", "s1", 0.0), ("c1", "s2", 1.0), ("c2", "s3", 1.0)]
LAST_TOUCH_REPORT = [
    ("Organic", DEFAULT_DATE, 10.0, 0.0, 0.0, math.inf, 0.0),
    ("Paid", DEFAULT_DATE, 20.0, 1.0, 100.0, 20.0, 5.0),
    ("Social", DEFAULT_DATE, 15.0, 1.0, 200.0, 15.0, 200 / 15),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out" / "report.csv")


@pytest.fixture
def metered(spark):
    """Return a last-touch scoring service and an accumulator counting the records sent to it."""
    records_sent = spark.sparkContext.accumulator(0)

    def scorer(request):
        records_sent.add(request.body.count('"session_id"'))
        return last_touch_scorer(request)

    return ScoringService(scorer), records_sent


@pytest.mark.parametrize(
    ("cost_mode", "cost"), [(CostMode.ONCE, 10.0), (CostMode.PER_CREDIT, 20.0)]
)
def test_shared_session_cost_is_counted_according_to_cost_mode(spark, cost_mode, cost):
    tables = {
        SESSIONS: [session("s1")],
        CONVERSIONS: [order("c1")],
        COSTS: [("s1", 10.0), ("unknown", 5.0)],
        CREDIT: [("c1", "s1", 1.0), ("unknown", "s1", 1.0), ("c1", "unknown", 1.0)],
    }
    report = channel_report(
        *(frame(spark, table, tables[table]) for table in (*INPUT_TABLES, CREDIT)),
        cost_mode,
    )
    assert report.collect() == [("Paid", DEFAULT_DATE, cost, 2.0, 100.0)]


def test_report_update_preserves_unmatched_rows_and_is_idempotent(store):
    unmatched = [
        ("Retired", DEFAULT_DATE, 1.0, 2.0, 3.0),
        ("Paid", "2023-12-31", 4.0, 5.0, 6.0),
    ]
    populate_store(
        store,
        {
            **SAMPLE_TABLES,
            CREDIT: LAST_TOUCH_CREDIT,
            REPORT: [*unmatched, ("Paid", DEFAULT_DATE, 9.0, 9.0, 9.0)],
        },
    )
    for _ in range(2):
        with store.commit() as commit:
            update_report(commit)
        assert_same_rows(
            store.read(REPORT), unmatched + [row[:5] for row in LAST_TOUCH_REPORT]
        )


@pytest.mark.parametrize(
    "scorer",
    [PhaseModel(weights=(0, 0, 1)), ScoringService(last_touch_scorer, batch_size=1)],
)
def test_run_replaces_entire_journeys_and_deletes_stale_credit(store, output, scorer):
    stale_credit = [("c1", "s1", 0.3), ("c1", "moved_away", 0.7), ("c3", "s1", 1.0)]
    populate_store(
        store,
        {
            **SAMPLE_TABLES,
            CONVERSIONS: [*SAMPLE_TABLES[CONVERSIONS], order("c3", "stranger")],
            CREDIT: stale_credit,
        },
    )
    assert run_attribution(store, scorer, output).collect() == LAST_TOUCH_REPORT
    assert_same_rows(store.read(CREDIT), LAST_TOUCH_CREDIT)


def test_run_preserves_credit_outside_date_range_or_in_failed_batches(store, output):
    def scorer(request):
        if request.batch_id == 1:
            raise ConnectionError("refused")
        return last_touch_scorer(request)

    stored_credit = [("c1", "s1", 0.5), ("c1", "s2", 0.5), ("later", "s1", 1.0)]
    populate_store(
        store,
        {
            **SAMPLE_TABLES,
            CONVERSIONS: [
                *SAMPLE_TABLES[CONVERSIONS],
                order("later", day="2024-02-01"),
            ],
            CREDIT: stored_credit,
        },
    )
    run_attribution(
        store,
        ScoringService(scorer, batch_size=2, retry_delay=0),
        output,
        DEFAULT_DATE,
        DEFAULT_DATE,
    )
    assert_same_rows(store.read(CREDIT), [*stored_credit, ("c2", "s3", 1.0)])
    assert store.read(FAILED_BATCHES).collect() == [
        (1, 2, 3, "no_answer", None, "ConnectionError: refused", None)
    ]


@pytest.mark.parametrize("job", ["run", "daily", "backfill", "restore"])
def test_partially_scored_journey_keeps_all_stored_credit(store, output, tmp_path, job):
    def scorer(request):
        return (
            '{"statusCode": 500}'
            if request.batch_id == 2
            else last_touch_scorer(request)
        )

    service = ScoringService(scorer, batch_size=1)
    stored_credit = [("c1", "s2", 0.5), ("c1", "gone", 0.5)]
    populate_store(store, {**SAMPLE_TABLES, CREDIT: stored_credit})
    if job == "run":
        run_attribution(store, service, output)
    elif job == "daily":
        DailyRun(store, service, output, "monday", retry_delay=0).run(until="credit")
    elif job == "backfill":
        backfill_credit(store, service)
    else:
        scoring.score_journeys(
            store.read(SESSIONS),
            store.read(CONVERSIONS),
            service,
            f"{tmp_path}/answers",
        )
        with store.commit() as commit:
            scoring.restore_answer_lines(commit, f"{tmp_path}/answers")
    assert_same_rows(store.read(CREDIT), [*stored_credit, ("c2", "s3", 1.0)])
    if job != "restore":
        failed_batch = (
            2,
            1,
            1,
            "bad_status",
            200,
            "bad_status 500",
            '{"statusCode": 500}',
        )
        assert store.read(FAILED_BATCHES).collect() == [failed_batch]


def test_rerun_loses_no_data_when_every_fourth_batch_fails(store, small, output):
    def scorer(request):
        return last_touch_scorer(request) if request.batch_id % 4 else None

    load_files(store, small, *INPUT_TABLES)
    report = run_attribution(store, ScoringService(last_touch_scorer), output).collect()
    credit = store.read(CREDIT)
    assert_same_rows(
        run_attribution(store, ScoringService(scorer, max_attempts=1), output), report
    )
    assert_same_rows(store.read(CREDIT), credit)
    assert (
        store.read(FAILED_BATCHES).count() > 10
        and len(store.snapshot().layers[CREDIT.name]) == 1
    )


def test_repeated_full_runs_leave_single_credit_layer(store, output):
    populate_store(store, {**SAMPLE_TABLES, CREDIT: [("retired_order", "s1", 2.0)]})
    for _ in range(5):
        report = run_attribution(store, PhaseModel(weights=(0, 0, 1)), output).collect()
        assert len(store.snapshot().layers[CREDIT.name]) == 1
    assert_same_rows(
        store.read(CREDIT), [*LAST_TOUCH_CREDIT, ("retired_order", "s1", 2.0)]
    )
    assert report == [
        ("Organic", DEFAULT_DATE, 10.0, 2.0, 0.0, 5.0, 0.0),
        *LAST_TOUCH_REPORT[1:],
    ]


def test_resumed_run_sends_only_batches_without_archived_responses(
    store, output, metered, monkeypatch
):
    def save_and_crash(responses, folder):
        save(responses, folder)
        raise OSError("the application is lost")

    service, records_sent = metered
    service = replace(service, batch_size=1, batches_per_save=1, max_parallel=1)
    save = scoring.append_answer_lines
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(scoring, "append_answer_lines", save_and_crash)
        run_attribution(populate_store(store, SAMPLE_TABLES), service, output)
    assert records_sent.value == 1
    assert run_attribution(store, service, output).collect() == LAST_TOUCH_REPORT
    assert records_sent.value == 3


def test_rejects_invalid_date_range_before_writing(store, output, tmp_path):
    with pytest.raises(ValueError, match="after its end"):
        run_attribution(store, PhaseModel(), output, "2024-02-02", "2024-02-01")
    assert list(tmp_path.iterdir()) == []


def test_backfill_fully_rescores_incomplete_journeys_and_is_idempotent(store, metered):
    service, records_sent = metered
    populate_store(
        store,
        {
            **SAMPLE_TABLES,
            CREDIT: [("c1", "s1", 0.4), ("c1", "stray", 0.6), ("c2", "s3", 7.0)],
        },
    )
    assert backfill_credit(store, service).collect() == [("c1",)]
    assert_same_rows(store.read(CREDIT), [*LAST_TOUCH_CREDIT[:2], ("c2", "s3", 7.0)])

    snapshot_number = store.snapshot().number
    assert backfill_credit(store, service).isEmpty()
    assert (records_sent.value, store.snapshot().number) == (2, snapshot_number)


def test_backfill_limits_requests_held_in_memory(store, frugal_service):
    tables, credit = make_long_journey()
    backfill_credit(
        populate_store(store, {**tables, CREDIT: credit[:1]}), frugal_service
    )
    assert_same_rows(store.read(CREDIT), credit)


def test_daily_run_resumes_after_each_stage_without_rescoring(
    spark, store, output, metered
):
    service, records_sent = metered
    populate_store(store, SAMPLE_TABLES)
    for stage in daily.STAGES:
        assert not Path(output).exists()
        assert DailyRun(Store(spark, store.root), service, output, "monday").run(
            until=stage
        ) == [stage]
    assert DailyRun(store, service, output, "monday").run() == []

    assert records_sent.value == 3
    assert_same_rows(store.read(CREDIT), LAST_TOUCH_CREDIT)
    assert_same_rows(store.read(REPORT), [row[:5] for row in LAST_TOUCH_REPORT])
    assert len(list(Path(store.root).glob("answers/monday-*"))) == 1

    exported_csv = Path(output).read_text()
    assert DailyRun(store, service, output, "tuesday").run() == list(daily.STAGES)
    assert Path(output).read_text() == exported_csv


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_stage_is_retried_once_and_blocks_downstream_stages(
    store, output, metered, monkeypatch, failures
):
    attempts = []

    def flaky_validate(*inputs):
        attempts.append(inputs)
        if len(attempts) <= failures:
            raise OSError("storage is unavailable")

    service, records_sent = metered
    monkeypatch.setattr(daily, "validate_journeys", flaky_validate)
    run = DailyRun(
        populate_store(store, SAMPLE_TABLES), service, output, "monday", retry_delay=0
    )
    if failures == 1:
        run.run(until="scoring")
    else:
        with pytest.raises(OSError):
            run.run()
    assert (len(attempts), records_sent.value) == (2, 3 if failures == 1 else 0)
