"""Tests for reports with no SQL equivalent: estimates (checked against exact counts) and Unicode label matching."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.builders import frame, session
from tests.comparison import assert_same_rows, fetch_sql_rows
from touchcredit.analytics.audits import channel_label_audit
from touchcredit.analytics.sketches import (
    audience_overlap,
    channel_reach,
    daily_audiences,
)
from touchcredit.queries import analytics
from touchcredit.sources.inputs import read_table
from touchcredit.tables import COSTS, SESSIONS


@pytest.fixture(params=["awkward", "large"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_counts(spark, folder):
    visitors = defaultdict(list)
    sessions_sql = "-- uses: timed_sessions\nSELECT channel_name, day, user_id FROM timed_sessions WHERE day IS NOT NULL"
    for channel, day, user in fetch_sql_rows(folder, sessions_sql):
        visitors[channel, day.toordinal()].append(user)
    rows = analytics.approx_channel_reach(spark, folder).collect()
    assert len(rows) == len(visitors)
    for row in rows:
        daily_visitors = [
            visitors[row.channel_name, row.date.toordinal() - days_ago]
            for days_ago in range(28)
        ]
        assert row.sessions == len(daily_visitors[0])
        assert row.users_day == pytest.approx(
            len(set(daily_visitors[0])), rel=0.04, abs=1
        )
        assert row.users_28d == pytest.approx(
            len(set().union(*daily_visitors)), rel=0.04, abs=1
        )


def test_approx_overlap_is_close_to_exact_counts(spark, folder):
    channel_users = fetch_sql_rows(
        folder, "SELECT channel_name, list(user_id) FROM session_sources GROUP BY ALL"
    )
    audiences = {channel: set(users) for channel, users in channel_users}
    rows = sorted(analytics.approx_audience_overlap(spark, folder).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for channel_a, channel_b, approx_union, approx_intersection, jaccard in rows:
        union = len(audiences[channel_a] | audiences[channel_b])
        intersection = len(audiences[channel_a] & audiences[channel_b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=0.04 * union
        )
        assert (
            0 <= approx_intersection <= approx_union
            and jaccard == approx_intersection / approx_union
        )


def test_duplicate_sessions_do_not_change_estimates(spark, large):
    sessions = read_table(spark, large, SESSIONS)
    duplicated = sessions.union(sessions).repartition(7)
    assert_same_rows(audience_overlap(duplicated), audience_overlap(sessions))
    assert_same_rows(
        *(
            channel_reach(daily_audiences(df)).drop("sessions")
            for df in (duplicated, sessions)
        )
    )


def test_approx_quantiles_are_observed_lags_within_rank_tolerance(spark, folder):
    lags = dict(
        fetch_sql_rows(
            folder,
            "-- uses: touches\nSELECT channel_name, list(time_to_conv) FROM touches GROUP BY ALL",
        )
    )
    rows = analytics.approx_time_to_conversion(spark, folder).collect()
    assert len(rows) == len(lags)
    for channel, touch_count, *quantiles, max_lag in rows:
        hours = np.array(lags[channel])
        assert (touch_count, max_lag) == (len(hours), hours.max())
        for fraction, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in hours
            assert (
                np.mean(hours < value) - 0.005
                <= fraction
                <= np.mean(hours <= value) + 0.005
            )


def test_label_variants_map_to_most_frequent_spelling(spark):
    labels = ["direct ", "direct ", "Direct", "Café", "Cafe\u0301", "", "🎁"]
    sessions = frame(
        spark,
        SESSIONS,
        [session(f"s{i}", channel=label) for i, label in enumerate(labels)],
    )
    assert_same_rows(
        channel_label_audit(sessions, frame(spark, COSTS, [("s0", 1.5), ("s1", None)])),
        [
            ("direct ", 2, 1.5, "direct", "direct ", "near"),
            ("Direct", 1, 0.0, "direct", "direct ", "exact"),
            ("Café", 1, 0.0, "café", "Cafe\u0301", "none"),
            ("Cafe\u0301", 1, 0.0, "café", "Cafe\u0301", "none"),
            ("", 1, 0.0, "", "", "none"),
            ("🎁", 1, 0.0, "", "", "none"),
        ],
    )
