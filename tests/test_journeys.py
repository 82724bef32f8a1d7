import logging

import pytest

from tests.builders import SAMPLE_TABLES, frame, order, session
from tests.comparison import assert_same_rows
from touchcredit.operators.journeys import touches
from touchcredit.operators.quality import null_profile, count_table_violations
from touchcredit.plans.journeys import log_journey_stats, build_validated_journeys
from touchcredit.tables import (
    CONVERSIONS,
    COSTS,
    CREDIT,
    INPUT_TABLES,
    SESSIONS,
    SchemaError,
)


@pytest.fixture
def shop(spark):
    return [frame(spark, table, SAMPLE_TABLES[table]) for table in INPUT_TABLES]


def test_touches_include_cost_time_to_conversion_and_position(shop):
    journeys = build_validated_journeys(*shop).select(
        "conv_id", "session_id", "cost", "time_to_conv", "position"
    )
    assert_same_rows(
        journeys,
        [
            ("c1", "s1", 10.0, 2.0, 1),
            ("c1", "s2", 20.0, 1.0, 2),
            ("c2", "s3", 15.0, 1.0, 1),
        ],
    )


def test_statistics_are_returned_and_logged(shop, caplog):
    with caplog.at_level(logging.INFO, "touchcredit"):
        stats = log_journey_stats(*shop[:2]).collect()
    assert stats == [
        (
            2,
            3,
            2,
            1.5,
            ["Organic", "Paid", "Social"],
            "2024-01-01 to 2024-01-01",
            300.0,
            150.0,
        )
    ]
    assert "'total_sessions': 3" in caplog.text


def test_journey_includes_valid_sessions_at_or_before_conversion(spark):
    sessions = [
        session("years_before", day="1999-01-01"),
        session("same_second", time="12:00:00"),
        session("second_after", time="12:00:01"),
        session("bad_time", time="xx"),
        session("other_case", user="U1"),
    ]
    orders = [
        order("first"),
        order("repeat", time="13:00:00"),
        order("no_history", "u9"),
        order("bad", time="25:00:00"),
    ]
    pairs = touches(
        frame(spark, SESSIONS, sessions), frame(spark, CONVERSIONS, orders)
    ).select(*CREDIT.key)
    shared_touches = [
        (conv_id, session_id)
        for conv_id in ("first", "repeat")
        for session_id in ("years_before", "same_second")
    ]
    assert_same_rows(pairs, [*shared_touches, ("repeat", "second_after")])


def test_date_range_without_orders_returns_no_journeys(shop):
    journeys = build_validated_journeys(*shop, "2024-02-01", "2024-02-02")
    assert journeys.isEmpty() and len(journeys.columns) == 17


def test_schema_error_reports_missing_column(shop):
    sessions, conversions, costs = shop
    with pytest.raises(SchemaError, match="channel_name"):
        build_validated_journeys(sessions.drop("channel_name"), conversions, costs)
    with pytest.raises(SchemaError, match="closer_engagement"):
        null_profile(touches(sessions, conversions).drop("closer_engagement"))


def test_nulls_are_logged_without_dropping_rows(spark, caplog):
    inputs = {
        SESSIONS: [session("s1", channel=None), session("s2")],
        CONVERSIONS: [order("c1")],
        COSTS: [],
    }
    assert (
        build_validated_journeys(
            *(frame(spark, table, rows) for table, rows in inputs.items())
        ).count()
        == 2
    )
    assert "channel_name is null in 1 of 2 touches" in caplog.text


def test_counts_null_and_duplicate_key_violations(spark):
    credit = frame(
        spark,
        CREDIT,
        [("c1", "s1", 0.5), ("c1", "s1", None), ("c1", "s2", 0.5), (None, "s2", 0.5)],
    )
    counts = dict(
        count_table_violations(credit, CREDIT).select("rule", "violations").collect()
    )
    assert counts == {
        "null:conv_id": 1,
        "null:session_id": 0,
        "null:ihc": 1,
        "repeated_key": 1,
    }
