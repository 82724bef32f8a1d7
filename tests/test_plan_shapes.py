"""Test the physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from touchcredit.functions.times import DateRange
from touchcredit.operators.journeys import touches
from touchcredit.operators.phases import PhaseModel
from touchcredit.operators.report import add_credit_to_report, spend_report
from touchcredit.queries.catalog import QUERIES
from touchcredit.sources.inputs import read_tables
from touchcredit.tables import CONVERSIONS, INPUT_TABLES, SESSIONS


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a function that captures and checks a DataFrame's physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan
        )
        return plan

    return explain


def test_phase_model_reuses_join_partitioning(spark, small, plan_of):
    plan = plan_of(
        PhaseModel().credit(*read_tables(spark, small, SESSIONS, CONVERSIONS))
    )
    assert plan.count("Exchange") == 2 and plan.count(" Sort ") == 3
    assert "revenue" not in plan


def test_date_filter_is_pushed_down_and_timestamps_are_parsed_once(
    spark, small, plan_of
):
    sessions, conversions = read_tables(spark, small, SESSIONS, CONVERSIONS)
    plan = plan_of(
        touches(sessions, DateRange("2024-02-01", "2024-02-14").select(conversions))
    )
    assert (
        "GreaterThanOrEqual(conv_date,2024-02-01), LessThanOrEqual(conv_date,2024-02-14)"
        in plan
    )
    assert plan.count("RLIKE") == 2


@pytest.mark.parametrize(
    "name",
    [
        "won_and_lost_paths",
        "channel_transitions",
        "rule_model_comparison",
        "engagement_funnel",
    ],
)
def test_timeline_reports_do_not_join_sessions_to_orders(spark, small, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning(user_id") == 1


def test_daily_report_shuffles_each_input_once(spark, small, plan_of):
    plan = plan_of(QUERIES["channel_daily_report"](spark, small))
    assert plan.count("FileScan") == 4 and plan.count("Exchange") == 6
    assert "user_id" not in plan


def test_rollup_does_not_aggregate_per_user_and_grouping_set(spark, small, plan_of):
    plan = plan_of(QUERIES["report_rollup"](spark, small))
    user_aggregates = [
        keys for keys in re.findall(r"Aggregate\(keys?=(.*)", plan) if "user_id" in keys
    ]
    assert user_aggregates and all(
        "grain" not in keys and "functions=[]" in keys for keys in user_aggregates
    )


def test_adding_computed_credit_to_report_does_not_shuffle_touches(
    spark, small, plan_of
):
    sessions, conversions, costs = read_tables(spark, small, *INPUT_TABLES)
    plan = plan_of(
        add_credit_to_report(
            spend_report(sessions, costs),
            PhaseModel().placed_credit(sessions, conversions),
        )
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert (
        sorted(key for key in shuffle_keys if key != "channel_name")
        == ["session_id"] * 2 + ["user_id"] * 2
    )


def test_request_encoding_shuffles_touches_once(spark, small, plan_of):
    plan = plan_of(QUERIES["encode_requests"](spark, small))
    assert sorted(re.findall(r" Exchange \w+\((\w+)", plan)) == [
        "batch_id",
        "user_id",
        "user_id",
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_journey_join_salts_skewed_user_keys(spark, awkward, plan_of):
    plan = plan_of(touches(*read_tables(spark, awkward, SESSIONS, CONVERSIONS)))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(user_id\S+ _session_id_salt\S+ _conv_id_salt",
                plan,
            )
        )
        == 2
    )
