"""Ad spend allocation, payback and anomaly reports. Each session's cost is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile, when

from touchcredit.functions.metrics import (
    safe_divide,
    return_on_ad_spend,
    sum_or_zero,
    sum_columns,
)
from touchcredit.functions.times import try_parse_timestamp
from touchcredit.operators.journeys import with_cost, with_last_order
from touchcredit.operators.ordered import running_sum
from touchcredit.operators.report import (
    filter_valid_dates,
    preceding_days,
    session_amounts,
    sum_by_channel_and_date,
    with_ratios,
    with_session,
)
from touchcredit.operators.timeline import (
    FIRST_SESSION,
    LATER_ORDER_COUNT,
    RUNNING_SESSION_COUNT,
    find_hot_timeline_users,
    build_timeline,
)

SESSION_OUTCOME = """CASE
    WHEN moment IS NULL THEN 'bad_time'
    WHEN last_order >= moment THEN 'in_journey'
    WHEN last_order IS NOT NULL THEN 'after_last_order'
    ELSE 'never_ordered'
END"""


def report_with_repeated_cost(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame, credit: DataFrame
) -> DataFrame:
    """Build the channel report with `repeated_cost`, the overcount from summing cost once per credit row."""
    amounts = session_amounts(sessions, conversions, costs, credit)
    amounts = amounts.withColumn(
        "repeated_cost", expr("IF(credit_rows > 1, cost * (credit_rows - 1), 0)")
    )
    return with_ratios(
        sum_by_channel_and_date(amounts, "cost", "repeated_cost", "ihc", "ihc_revenue")
    )


def conversion_ad_cost(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute each order's full journey cost and its allocated cost, which splits shared touches evenly."""
    return (
        build_timeline(
            with_cost(sessions, costs),
            conversions,
            "cost",
            "revenue",
            hot=find_hot_timeline_users(sessions, conversions),
        )
        .measure(holders=LATER_ORDER_COUNT)
        .where("is_order OR holders > 0")
        .measure(
            touches=RUNNING_SESSION_COUNT,
            journey_cost=running_sum("coalesce(cost, 0)"),
            allocated_cost=running_sum("coalesce(cost / holders, 0)"),
        )
        .rows()
        .where("is_order")
        .selectExpr(
            "id AS conv_id", "revenue", "touches", "journey_cost", "allocated_cost"
        )
        .withColumn("roas", return_on_ad_spend("revenue", "allocated_cost"))
    )


def spend_outside_journeys(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Aggregate spend by channel and outcome: in a journey, after the last order, never ordered or invalid time."""
    outcomes = (
        with_last_order(sessions, conversions)
        .withColumn("moment", try_parse_timestamp("event_date", "event_time"))
        .withColumn("outcome", expr(SESSION_OUTCOME))
    )
    return (
        with_cost(outcomes, costs)
        .groupBy("channel_name", "outcome")
        .agg(
            expr("count(*) AS sessions"),
            expr("count(DISTINCT user_id) AS users"),
            sum_or_zero("cost").alias("cost"),
        )
        .withColumn(
            "cost_share",
            safe_divide("cost", "sum(cost) OVER (PARTITION BY channel_name)"),
        )
    )


def view_through_report(
    sessions: DataFrame, costs: DataFrame, credit: DataFrame
) -> DataFrame:
    """Report each channel's cost and credit for views and clicks, plus its credit under click-only attribution."""
    is_view = "impression_interaction <> 0"
    is_click = "impression_interaction = 0"
    channel_spend = (
        with_cost(sessions, costs)
        .groupBy("channel_name")
        .agg(
            sum_or_zero("cost", is_view).alias("view_cost"),
            sum_or_zero("cost", is_click).alias("click_cost"),
        )
    )
    channel_credit = (
        with_session(credit, sessions)
        .groupBy("conv_id", "channel_name")
        .agg(
            sum_or_zero("ihc", is_view).alias("view_ihc"),
            sum_or_zero("ihc", is_click).alias("click_ihc"),
            sum_or_zero("ihc", f"{is_click} AND ihc > 0").alias("eligible"),
        )
        .withColumn(
            "click_only_ihc",
            safe_divide("eligible", "sum(eligible) OVER (PARTITION BY conv_id)"),
        )
        .groupBy("channel_name")
        .agg(*sum_columns("view_ihc", "click_ihc", "click_only_ihc"))
    )
    return channel_spend.join(channel_credit, "channel_name", "left").fillna(
        0.0, ["view_ihc", "click_ihc", "click_only_ihc"]
    )


def cohort_payback(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute cumulative spend and revenue by cohort age, grouping users by first-session week and channel."""
    hot_users = find_hot_timeline_users(sessions, conversions)
    events = (
        build_timeline(
            with_cost(sessions, costs),
            conversions,
            "channel_name",
            "cost",
            "revenue",
            hot=hot_users,
        )
        .measure(debut=FIRST_SESSION)
        .where("moment >= debut.moment")
        .with_columns(
            cohort_week="trunc(to_date(debut.moment), 'week')",
            channel_name="debut.channel_name",
        )
        .with_columns(
            age_weeks="CAST(datediff(to_date(moment), cohort_week) DIV 7 AS INT)"
        )
        .rows()
    )
    group_cols = ["cohort_week", "channel_name", "age_weeks"]
    weekly_totals = (
        events.groupBy("user_id", *group_cols)
        .agg(
            expr("bool_or(is_order) AS bought"),
            sum_or_zero("cost").alias("cost"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS active_users"),
            expr("count_if(bought) AS buyers"),
            *sum_columns("cost", "revenue"),
        )
    )
    # Every cohort member is active at age 0, so the first `active_users` value is the cohort size.
    cumulative_window = (
        "OVER (PARTITION BY cohort_week, channel_name ORDER BY age_weeks)"
    )
    return weekly_totals.selectExpr(
        *group_cols,
        f"first(active_users) {cumulative_window} AS cohort_users",
        "buyers",
        f"sum(cost) {cumulative_window} AS cumulative_cost",
        f"sum(revenue) {cumulative_window} AS cumulative_revenue",
    ).withColumn("payback", safe_divide("cumulative_revenue", "cumulative_cost"))


def spend_anomalies(
    sessions: DataFrame,
    costs: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    factor: float = 2,
) -> DataFrame:
    """Flag days where the ratio of spend to its trailing median is above `factor` or below `1 / factor`."""
    daily_spend = sum_by_channel_and_date(
        with_cost(sessions, costs), "cost"
    ).withColumn("cost", expr("coalesce(cost, 0)"))
    window = preceding_days(baseline_days, 1)
    ratio = F.round("ratio", 6)
    return (
        filter_valid_dates(daily_spend)
        .withColumn(
            "baseline",
            when(
                count("*").over(window) >= min_days,
                percentile("cost", 0.5).over(window),
            ),
        )
        .withColumn("ratio", safe_divide("cost", "baseline"))
        .withColumn(
            "alert",
            when(ratio > factor, "high")
            .when(ratio < 1 / factor, "low")
            .otherwise("none"),
        )
    )
