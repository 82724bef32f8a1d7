"""Tests for merging feeds and scorer responses into stored tables."""

from datetime import datetime

import pytest

from tests.builders import (
    answer,
    make_delivery,
    populate_store,
    frame,
    make_response,
    session,
)
from tests.comparison import assert_same_rows
from touchcredit.operators.feeds import restore_quarantined
from touchcredit.plans.credit import (
    append_new_pairs,
    append_whole_responses,
    replace_journeys,
    upsert_newer_pairs,
)
from touchcredit.plans.merges import merge_sessions, restate_costs
from touchcredit.tables import (
    COST_FEED,
    COSTS,
    CREDIT,
    QUARANTINE,
    REJECTED_CREDIT,
    REJECTED_RESPONSES,
    RESPONSES,
    SESSION_FEED,
    SESSIONS,
)

STORED_CREDIT = [("c1", "s1", 0.5), ("c1", "s2", 0.5)]
# The last response body is intentionally truncated.
RESPONSE_LOG = [
    make_response(1, answer(("c1", "s1", 0.1), ("c1", "s3", 0.9))),
    make_response(2, answer(("c2", "s4", 1.0))),
    make_response(2, answer(("c2", "s4", 1.0))),
    make_response(3, answer(("c2", "s4", 0.2), ("c2", "s4", 0.3))),
    make_response(4, '{"statusCo'),
]


@pytest.mark.parametrize(
    ("policy", "credit", "refused"),
    [
        (
            append_whole_responses,
            [*STORED_CREDIT, ("c2", "s4", 1.0)],
            [(1, 1), (1, 2), (3, 1), (3, 2)],
        ),
        (
            append_new_pairs,
            [*STORED_CREDIT, ("c1", "s3", 0.9), ("c2", "s4", 1.0)],
            [(1, 1), (3, 1), (3, 2)],
        ),
        (
            upsert_newer_pairs,
            [
                ("c1", "s1", 0.1),
                ("c1", "s2", 0.5),
                ("c1", "s3", 0.9),
                ("c2", "s4", 0.3),
            ],
            None,
        ),
        (
            replace_journeys,
            [("c1", "s1", 0.1), ("c1", "s3", 0.9), ("c2", "s4", 0.3)],
            None,
        ),
    ],
)
def test_conflict_policies_record_rejects_and_are_idempotent(
    spark, store, policy, credit, refused
):
    populate_store(store, {CREDIT: STORED_CREDIT})
    for _ in range(2):
        with store.commit() as commit:
            policy(commit, frame(spark, RESPONSES, RESPONSE_LOG))
        assert_same_rows(store.read(CREDIT), credit)
    assert store.read(REJECTED_RESPONSES).collect() == [
        (4, 1, "not_json", '{"statusCo')
    ]
    if refused:
        assert_same_rows(
            store.read(REJECTED_CREDIT).select(*REJECTED_CREDIT.key), refused
        )


def test_merge_quarantines_invalid_rows_intact_and_ignores_stale_versions(spark, store):
    invalid_delivery = make_delivery(
        9, session("s1", channel=None), datetime(2024, 3, 31, 2, 30, 0, 123456)
    )
    deliveries = [
        make_delivery(5, session("s1", channel="paid")),
        make_delivery(6, session("s2", day="soon")),
        invalid_delivery,
        invalid_delivery,
    ]
    populate_store(store, {SESSIONS: [session("s0"), session("s1")]})
    merged = merge_sessions(store, frame(spark, SESSION_FEED, deliveries))
    expected_changes = [
        ("s0", "Paid", "kept"),
        ("s1", "paid", "updated"),
        ("s2", "Paid", "inserted"),
    ]
    assert_same_rows(
        merged.select("session_id", "channel_name", "change"), expected_changes
    )
    assert restore_quarantined(store.read(QUARANTINE), SESSION_FEED).collect() == [
        (*invalid_delivery, "null_field")
    ]

    snapshot_version = store.snapshot().number
    merge_sessions(
        store,
        frame(
            spark,
            SESSION_FEED,
            [*deliveries, make_delivery(4, session("s1", channel="older"))],
        ),
    )
    assert store.snapshot().number == snapshot_version


def test_restate_costs_allows_null_costs_and_late_arriving_sessions(spark, store):
    populate_store(
        store,
        {SESSIONS: [session("s1"), session("s2")], COSTS: [("s1", 3.0), ("s2", 4.0)]},
    )
    deliveries = [
        make_delivery(1, ("s1", None)),
        make_delivery(2, ("not_yet", 8.0)),
        make_delivery(3, (None, 1.0)),
    ]
    assert restate_costs(store, frame(spark, COST_FEED, deliveries)).collect() == [
        ("Paid", "2024-01-01", 1, 7.0, 4.0)
    ]
    assert_same_rows(store.read(COSTS), [("s1", None), ("s2", 4.0), ("not_yet", 8.0)])
    assert store.read(QUARANTINE).select("feed", "delivery_id").collect() == [
        ("cost_feed", 3)
    ]
