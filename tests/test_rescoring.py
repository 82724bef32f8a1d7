"""Test rescoring with rejected batches and resumed runs. The API key and all responses are fake."""

import json
from pathlib import Path
from urllib.parse import quote

import pytest

from tests.builders import (
    SAMPLE_TABLES,
    answer,
    populate_store,
    frame,
    make_long_journey,
    order,
    session,
)
from tests.comparison import assert_same_rows
from touchcredit.operators.requests import numbered_touches
from touchcredit.operators.scorers import HttpRefusal, ScoringService, last_touch_scorer
from touchcredit.operators.timeline import journey_lengths
from touchcredit.plans import rescoring
from touchcredit.plans.rescoring import rescore_journeys, with_stored_credit
from touchcredit.tables import CONVERSIONS, CREDIT, FAILED_BATCHES, SESSIONS

FAKE_API_KEY = "made/up+for+this+test"
LAST_TOUCH_CREDIT = [("c1", "s1", 0.0), ("c1", "s2", 1.0), ("c2", "s3", 1.0)]


@pytest.mark.parametrize("stored", [[], [("c1", "s1", 0.25), ("c1", "gone", 0.5)]])
def test_replaces_only_fully_scored_journeys(store, stored):
    def scorer(request):
        if request.batch_id == 1:
            raise HttpRefusal(400, "no such session")
        return last_touch_scorer(request)

    populate_store(
        store,
        {
            **SAMPLE_TABLES,
            CREDIT: [*stored, ("c2", "gone", 3.0), ("unknown", "s1", 2.0)],
        },
    )
    chunk_results = rescore_journeys(
        store, ScoringService(scorer, batch_size=1, retry_delay=0)
    )
    assert_same_rows(
        store.read(CREDIT), [*stored, ("c2", "s3", 1.0), ("unknown", "s1", 2.0)]
    )
    retained_totals = (len(stored), 0.75 if stored else 0.0)
    expected = [
        (1, "c1", "http_error", 400, "no such session", False, *retained_totals),
        (2, "c1", "answered", None, None, False, *retained_totals),
        (3, "c2", "answered", None, None, True, 1, 1.0),
    ]
    assert_same_rows(with_stored_credit(chunk_results, store.snapshot()), expected)


def test_response_cannot_modify_unrequested_conversion(store):
    response = answer(("unknown", "s1", 9), *LAST_TOUCH_CREDIT)
    rescore_journeys(
        populate_store(store, {**SAMPLE_TABLES, CREDIT: [("unknown", "s1", 2.0)]}),
        ScoringService(lambda request: response),
    )
    assert_same_rows(store.read(CREDIT), [*LAST_TOUCH_CREDIT, ("unknown", "s1", 2.0)])


def test_echoed_api_key_is_redacted_from_store_and_logs(store, caplog):
    def scorer(request):
        if request.batch_id == 1:
            raise HttpRefusal(401, f"{request.api_key} has expired")
        if request.batch_id == 2:
            raise TimeoutError(f"/score?key={quote(request.api_key, safe='')}")
        return json.dumps({"statusCode": 403, "key": request.api_key}).replace(
            "/", r"\/"
        )

    rescore_journeys(
        populate_store(store, SAMPLE_TABLES),
        ScoringService(scorer, FAKE_API_KEY, batch_size=1, max_attempts=1),
    )
    expected = [
        (
            1,
            1,
            1,
            "http_error",
            401,
            "HttpRefusal: status 401: *** has expired",
            "*** has expired",
        ),
        (2, 1, 1, "no_answer", None, "TimeoutError: /score?key=***", None),
        (
            3,
            1,
            1,
            "bad_status",
            200,
            "bad_status 403",
            '{"statusCode": 403, "key": "***"}',
        ),
    ]
    assert_same_rows(store.read(FAILED_BATCHES), expected)
    archived_responses = "".join(
        path.read_text() for path in Path(store.root).glob("answers/*/*.json")
    )
    assert (
        "403" in archived_responses
        and "this+test" not in archived_responses + caplog.text
    )


@pytest.mark.parametrize(
    ("mishap", "resent"), [("none", 0), ("cut_answer", 1), ("changed_session", 1)]
)
def test_resumed_run_reuses_only_complete_responses_to_unchanged_requests(
    spark, store, monkeypatch, mishap, resent
):
    call_count = spark.sparkContext.accumulator(0)

    def scorer(request):
        call_count.add(1)
        return last_touch_scorer(request)

    def crash(*args):
        raise OSError("the application is lost")

    service = ScoringService(scorer, batch_size=1, max_parallel=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rescoring, "store_failed_batches", crash)
        rescore_journeys(populate_store(store, SAMPLE_TABLES), service)
    if mishap == "cut_answer":
        (archive,) = Path(store.root).glob("answers/*/*.json")
        archive.write_text(archive.read_text()[:-20])
        archive.with_name(f".{archive.name}.crc").unlink()
    elif mishap == "changed_session":
        populate_store(
            store,
            {
                SESSIONS: [
                    *SAMPLE_TABLES[SESSIONS][:2],
                    session("s3", "u2", channel="Video"),
                ]
            },
        )

    rescore_journeys(store, service)
    assert call_count.value == 3 + resent
    assert_same_rows(store.read(CREDIT), LAST_TOUCH_CREDIT)


@pytest.mark.usefixtures("tiny_tasks")
def test_counting_and_numbering_touches_each_scan_sessions_once(store, count_reads):
    tables, credit = make_long_journey()
    tables[SESSIONS] += [session(f"visit{i}", f"visitor{i}") for i in range(1000)]
    populate_store(store, tables)
    (rows_read,) = count_reads(SESSIONS)
    sessions = store.read(SESSIONS)
    conversions = store.read(CONVERSIONS)

    assert journey_lengths(sessions, conversions).collect() == [
        ("c1", "u1", len(credit))
    ]
    assert rows_read.value == len(tables[SESSIONS])
    numbered = numbered_touches(sessions, conversions).select(
        "record_number", "session_id"
    )
    assert_same_rows(
        numbered, list(enumerate((session_id for _, session_id, _ in credit), 1))
    )
    assert rows_read.value == 2 * len(tables[SESSIONS])


@pytest.mark.usefixtures("tiny_tasks")
def test_touches_keep_duplicate_sessions_and_skip_null_user_or_time(spark):
    unrelated_sessions = [session(f"visit{i}", f"visitor{i}") for i in range(100)]
    edge_cases = [
        session("s1"),
        session("s1"),
        session(None, channel=None),
        session("s2", None),
        session("s3", time=None),
    ]
    sessions = frame(spark, SESSIONS, unrelated_sessions + edge_cases)
    conversions = frame(
        spark, CONVERSIONS, [order("c1"), order("c2", None), order("c3", time=None)]
    )

    assert_same_rows(
        journey_lengths(sessions, conversions),
        [("c1", "u1", 3), ("c2", None, 0), ("c3", "u1", 0)],
    )
    numbered = numbered_touches(sessions, conversions).select(
        "record_number", "session_id", "channel_name", "length"
    )
    assert_same_rows(
        numbered, [(1, None, None, 3), (2, "s1", "Paid", 3), (3, "s1", "Paid", 3)]
    )
    for transform in (journey_lengths, numbered_touches):
        assert transform(sessions, conversions.limit(0)).collect() == []


def test_rescoring_limits_requests_held_in_worker_memory(store, frugal_service):
    tables, credit = make_long_journey()
    rescore_journeys(populate_store(store, tables), frugal_service)
    assert_same_rows(store.read(CREDIT), credit)
