"""Tests for external scoring requests, retries and response decoding."""

import io
import json
import threading
import time
import urllib.error
import urllib.request

import pytest

from tests.builders import (
    SAMPLE_TABLES,
    answer,
    frame,
    make_long_journey,
    order,
    make_response,
    session,
)
from tests.comparison import assert_same_rows, fetch_sql_rows
from touchcredit.operators.phases import DEFAULT_RULES, Direction, Rule
from touchcredit.operators.requests import (
    decode_rules,
    encode_requests,
    encode_rules,
    numbered_touches,
)
from touchcredit.operators.responses import decode_responses
from touchcredit.operators.scorers import (
    HttpScorer,
    ScoringResult,
    ScoringRequest,
    ScoringService,
    last_touch_scorer,
)
from touchcredit.plans.scoring import extract_credit, score_touches
from touchcredit.queries.catalog import QUERIES, sql_statement
from touchcredit.sources.archive import read_response_lines
from touchcredit.tables import CONVERSIONS, CREDIT, RESPONSES, SESSIONS

# Dummy API key and URL, used only in these tests.
FAKE_API_KEY = "not-a-real-key"
SCORER_URL = "https://scorer.invalid/score"


@pytest.fixture(scope="module")
def shop_touches(spark):
    return numbered_touches(
        *(
            frame(spark, table, SAMPLE_TABLES[table])
            for table in (SESSIONS, CONVERSIONS)
        )
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_request_bodies_contain_ordered_records_and_rules(spark, awkward):
    ordered_query = f"FROM ({sql_statement('scoring_records')}) ORDER BY conversion_id, timestamp, session_id"
    records = [row._asdict() for row in fetch_sql_rows(awkward, ordered_query)]
    donor_channels = ["Direct", "Email_Newsletter"]
    rules = {
        "initializer": ("earlier_sessions_only", 0, donor_channels),
        "holder": ("any_session", 0, donor_channels),
        "closer": ("later_sessions_only", 0.1, ["SEO - Brand"]),
    }
    fields = ("direction", "receive_threshold", "redistribution_channel_labels")
    expected_rules = {phase: dict(zip(fields, rule)) for phase, rule in rules.items()}
    batches = [records[start : start + 200] for start in range(0, len(records), 200)]

    requests = sorted(QUERIES["encode_requests"](spark, awkward).collect())
    assert len(requests) == len(batches) > 2
    for batch_id, (request, batch) in enumerate(zip(requests, batches), 1):
        assert request[:4] == (
            batch_id,
            len(batch),
            batch[0]["session_id"],
            batch[-1]["session_id"],
        )
        assert json.loads(request.body) == {
            "customer_journeys": batch,
            "redistribution_parameter": expected_rules,
        }


@pytest.mark.parametrize(
    ("whole_journeys", "expected"),
    [(False, ["aAb", "bBc", "ccC", "D"]), (True, ["aAbbB", "c", "ccC", "D"])],
)
def test_batching_optionally_keeps_short_journeys_together(
    spark, whole_journeys, expected
):
    """Each letter in ``expected`` is one record's conversion ID; uppercase marks the converting touch."""
    sessions = frame(
        spark, SESSIONS, [session(f"s{i}", user) for i, user in enumerate("aabbbccccd")]
    )
    touches_df = numbered_touches(
        sessions, frame(spark, CONVERSIONS, [order(user, user) for user in "abcd"])
    )

    def to_letter(record):
        return (
            record["conversion_id"].upper()
            if record["conversion"]
            else record["conversion_id"]
        )

    requests = sorted(
        encode_requests(touches_df, 3, whole_journeys=whole_journeys).collect()
    )
    assert [
        "".join(map(to_letter, json.loads(request.body)["customer_journeys"]))
        for request in requests
    ] == expected


def test_rules_json_round_trip():
    assert decode_rules(encode_rules(DEFAULT_RULES)) == DEFAULT_RULES


@pytest.mark.parametrize(
    ("failures", "attempts", "answered"), [(0, 1, True), (2, 3, True), (3, 3, False)]
)
def test_retries_sleep_only_between_attempts(monkeypatch, failures, attempts, answered):
    def scorer(request):
        if request.attempt <= failures:
            raise TimeoutError("too slow")
        return "{}"

    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    result = ScoringService(scorer).answer(1, "{}")
    assert result == (
        ScoringResult(attempts, 200, "{}")
        if answered
        else ScoringResult(attempts, error="TimeoutError: too slow")
    )
    assert delays == [5] * (attempts - 1)


def test_failed_batch_is_isolated_and_reported_with_api_key_redacted(
    spark, shop_touches, tmp_path, caplog
):
    def scorer(request):
        if request.batch_id == 1:
            raise PermissionError(f"{request.api_key} is not welcome")
        return last_touch_scorer(request)

    service = ScoringService(
        scorer, FAKE_API_KEY, batch_size=2, retry_delay=0, max_parallel=1
    )
    results_df = score_touches(shop_touches, service, str(tmp_path / "answers"))
    body = answer(("c2", "s3", 1))
    expected = [
        (1, 2, 3, None, "PermissionError: *** is not welcome"),
        (2, 1, 1, body, None),
    ]
    assert_same_rows(
        results_df.select("batch_id", "records", "attempts", "body", "error"), expected
    )
    assert [
        row[:3]
        for row in read_response_lines(spark, str(tmp_path / "answers")).collect()
    ] == [(2, 1, body)]
    assert "1 batches were given up" in caplog.text
    assert FAKE_API_KEY not in caplog.text + repr(service) + repr(
        ScoringRequest(1, 1, "", "", FAKE_API_KEY)
    )


def test_archive_is_not_written_without_responses(spark, shop_touches, tmp_path):
    score_touches(
        shop_touches,
        ScoringService(lambda request: None, max_attempts=1),
        str(tmp_path / "answers"),
    )
    assert not (tmp_path / "answers").exists()
    assert read_response_lines(spark, str(tmp_path / "answers")).isEmpty()


def test_each_batch_is_sent_once_with_service_config(spark, shop_touches):
    call_count = spark.sparkContext.accumulator(0)

    def echo_scorer(request):
        call_count.add(1)
        phases = list(json.loads(request.body)["redistribution_parameter"])
        return f"{request.api_key == FAKE_API_KEY} {request.api_key} {request.conv_type_id} {phases}"

    rules = {"holder": Rule(Direction.ANY, 0, ("Paid",))}
    results_df = score_touches(
        shop_touches,
        ScoringService(echo_scorer, FAKE_API_KEY, "orders", batch_size=1, rules=rules),
    )
    assert [row.body for row in results_df.collect()] == [
        "True *** orders ['holder']"
    ] * 3
    assert call_count.value == 3


def test_unusable_responses_are_logged_and_yield_no_credit(shop_touches, caplog):
    def scorer(request):
        return (
            last_touch_scorer(request)
            if request.batch_id == 2
            else answer(("c1", "s1", 1), status=500)
        )

    credit = extract_credit(
        score_touches(shop_touches, ScoringService(scorer, batch_size=2))
    )
    assert credit.select(*CREDIT.columns).collect() == [("c2", "s3", 1.0)]
    assert "1 batches got an answer that cannot be used" in caplog.text


def test_http_scorer_posts_body_and_retries_on_error(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (
                request.get_method(),
                request.full_url,
                request.data,
                request.unredirected_hdrs,
                timeout,
            )
        )
        if len(calls) == 1:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
        return io.BytesIO(b"<html>" if len(calls) == 2 else answer().encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = ScoringService(
        HttpScorer(SCORER_URL), FAKE_API_KEY, "shop orders", retry_delay=0
    )
    assert service.answer(1, '"é"') == ScoringResult(3, 200, answer())
    assert (
        calls
        == [
            (
                "POST",
                f"{SCORER_URL}?conv_type_id=shop+orders",
                '"é"'.encode(),
                {"X-api-key": FAKE_API_KEY},
                30,
            )
        ]
        * 3
    )


def test_http_error_body_is_reported_with_api_key_redacted(monkeypatch):
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url,
            400,
            "Bad Request",
            {},
            io.BytesIO(f"{FAKE_API_KEY} has expired".encode()),
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    result = ScoringService(
        HttpScorer(SCORER_URL), FAKE_API_KEY, max_attempts=1
    ).answer(1, "{}")
    assert result == ScoringResult(
        1,
        400,
        error="HttpRefusal: status 400: *** has expired",
        refusal="*** has expired",
    )


def test_single_task_sends_requests_concurrently(shop_touches):
    barriers = {}

    def scorer(request):
        barriers.setdefault("all_three", threading.Barrier(3)).wait(timeout=20)
        return last_touch_scorer(request)

    service = ScoringService(
        scorer, batch_size=1, max_attempts=1, max_parallel=3, threads=3
    )
    assert [row.outcome for row in score_touches(shop_touches, service).collect()] == [
        "usable"
    ] * 3


def test_scoring_without_archive_limits_requests_in_memory(spark, frugal_service):
    tables, expected_credit = make_long_journey()
    touches_df = numbered_touches(
        *(frame(spark, table, tables[table]) for table in (SESSIONS, CONVERSIONS))
    )
    assert_same_rows(
        extract_credit(score_touches(touches_df, frugal_service)).select(
            *CREDIT.columns
        ),
        expected_credit,
    )


def test_invalid_service_config_is_rejected():
    with pytest.raises(ValueError):
        ScoringService(last_touch_scorer, batch_size=0)
    with pytest.raises(ValueError):
        HttpScorer("file:///etc/hostname")


def test_decode_responses_classifies_each_body(spark):
    def add_duplicate_keys(body):
        return '{"meta": {"a": 1, "a": 2}, ' + body[1:]

    # The malformed bodies are intentional.
    cases = [
        (None, "no_answer", None),
        ("", "not_json", None),
        ("null", "not_json", None),
        ("200", "not_json", None),
        (f"[{answer()}]", "not_json", None),
        (answer()[:-1], "not_json", None),
        (f"{answer()} trailing", "not_json", None),
        (f"{answer()}, {answer()}", "not_json", None),
        (f"{answer()}, 1]", "not_json", None),
        ("{'statusCode': 200, 'value': []}", "not_json", None),
        (answer(("c", "s", float("nan"))), "not_json", None),
        ("[" * 5000, "not_json", None),
        ("{}", "bad_status", None),
        ('{"StatusCode": 200, "value": []}', "bad_status", None),
        (answer(status="200"), "bad_status", None),
        (answer(status=True), "bad_status", None),
        (answer(status=[200]), "bad_status", None),
        (answer(status=200.5), "bad_status", None),
        (answer(status=10**12), "bad_status", None),
        (answer(("c", "s", 1), status=206), "bad_status", 206),
        ('{"statusCode": 200}', "bad_value", 200),
        ('{"statusCode": 200, "value": "[]"}', "bad_value", 200),
        ('{"statusCode": 200, "value": {}}', "bad_value", 200),
        ('{"statusCode": 200, "value": [null]}', "bad_value", 200),
        ('{"statusCode": 200, "value": [7]}', "bad_value", 200),
        (answer(("c", "s", 1), (None, "s", 1)), "bad_value", 200),
        (answer(("c", "s", None)), "bad_value", 200),
        (answer(("c", "s", "0.5")), "bad_value", 200),
        (answer(("c", "s", True)), "bad_value", 200),
        (answer(), "usable", 200),
        (add_duplicate_keys(answer(("c", "s", 1))), "usable", 200),
        (add_duplicate_keys(answer(("c", "s", "1"))), "bad_value", 200),
        (add_duplicate_keys('{"value": 7, "statusCode": 200}'), "bad_value", 200),
        (add_duplicate_keys('{"statusCode": 200, "value": [7]}'), "bad_value", 200),
        (add_duplicate_keys(answer(status="200")), "bad_status", None),
        (add_duplicate_keys(answer()) + " trailing", "not_json", None),
        (add_duplicate_keys("{'statusCode': 200}"), "not_json", None),
        ('{"statusCode": 200, "value": [], "statusCode": 500}', "bad_status", 500),
        (answer(status=200.0), "usable", 200),
        (answer(("", "s", 1), (7, "s", 1e-30)), "usable", 200),
        (
            '\n {"note": {"value": 1}, "value": [],\n "statusCode": 200} \n',
            "usable",
            200,
        ),
    ]
    responses_df = frame(
        spark,
        RESPONSES,
        [make_response(i, body) for i, (body, _, _) in enumerate(cases)] * 2,
    )
    assert (
        decode_responses(responses_df)
        .orderBy("response_id")
        .select("body", "outcome", "status_code")
        .collect()
        == cases
    )
