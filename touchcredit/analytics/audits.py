"""Data quality audits for stored credit, referential integrity, channel labels and conversions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from touchcredit.functions.columns import filter_parsed_rows
from touchcredit.functions.labels import normalise_label, normal_form_of
from touchcredit.functions.metrics import credited_revenue, sum_or_zero, sum_columns
from touchcredit.functions.times import seconds_between, try_parse_timestamp
from touchcredit.operators.journeys import (
    parse_conversion_times,
    parse_session_times,
    with_cost,
    with_has_journey,
)
from touchcredit.operators.ordered import OrderedGroups, previous_non_null, top_ranked
from touchcredit.operators.phases import DEFAULT_RULES, Rule
from touchcredit.operators.report import with_session, with_session_and_conversion
from touchcredit.operators.skew import HotKeys, broadcast_if_small
from touchcredit.operators.timeline import journey_lengths
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import EVENT_TIME_COLUMNS, FEED_TARGETS, Table

# Scorers round each value, so a journey's credit must sum to 1 within a tolerance of 0.01.
CREDIT_STATUS = """CASE
    WHEN NOT known THEN 'unknown_conversion'
    WHEN credit_rows = 0 THEN IF(touches = 0, 'no_journey', 'unscored')
    WHEN missing > 0 OR stray > 0 THEN 'mismatched'
    WHEN out_of_range OR round(ihc_sum, 6) NOT BETWEEN 0.99 AND 1.01 THEN 'bad_values'
    ELSE 'ok'
END"""


def credit_audit(
    sessions: DataFrame, conversions: DataFrame, credit: DataFrame
) -> DataFrame:
    """Check that each conversion's stored credit matches its journey's touches exactly and sums to 1.

    `missing` counts touches without a credit row, and `stray` counts credit rows without a matching touch.
    Each credit row is validated by joining to its session and conversion, so journeys are counted but never
    materialised.
    """
    parsed_sessions = parse_session_times(sessions).selectExpr(
        "session_id", "user_id AS visitor", "session_datetime"
    )
    credit_stats = (
        with_session_and_conversion(
            credit, parsed_sessions, parse_conversion_times(conversions), "left"
        )
        .groupBy("conv_id")
        .agg(
            expr("count(*) AS credit_rows"),
            expr(
                "count_if(visitor = user_id AND session_datetime <= conv_datetime) AS matched"
            ),
            expr("sum(ihc) AS ihc_sum"),
            expr("bool_or(ihc NOT BETWEEN 0 AND 1) AS out_of_range"),
        )
    )
    return (
        journey_lengths(sessions, conversions)
        .join(credit_stats, "conv_id", "full")
        .withColumn("known", expr("touches IS NOT NULL"))
        .fillna(0, ["touches", "credit_rows", "matched"])
        .selectExpr(
            "*", "touches - matched AS missing", "credit_rows - matched AS stray"
        )
        .selectExpr(
            "conv_id",
            "touches",
            "credit_rows",
            "missing",
            "stray",
            "ihc_sum",
            f"{CREDIT_STATUS} AS status",
        )
    )


def orphan_references(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame, credit: DataFrame
) -> DataFrame:
    """Return orphaned foreign keys with the affected cost, credit or revenue."""

    def find_orphans(
        problem: str,
        child_df: DataFrame,
        join_key: str,
        amount_col: str,
        parent_df: DataFrame,
    ) -> DataFrame:
        references = child_df.groupBy(join_key).agg(
            count("*").alias("row_count"), F.sum(amount_col).alias("amount")
        )
        unmatched = references.join(parent_df, join_key, "left_anti")
        return unmatched.selectExpr(
            f"'{problem}' AS problem",
            f"{join_key} AS missing_id",
            "row_count",
            "amount",
        )

    session_users = sessions.select("user_id").distinct()
    orphan_dfs = [
        find_orphans("cost_without_session", costs, "session_id", "cost", sessions),
        find_orphans("credit_without_session", credit, "session_id", "ihc", sessions),
        find_orphans(
            "credit_without_conversion", credit, "conv_id", "ihc", conversions
        ),
        find_orphans(
            "conversion_without_user", conversions, "user_id", "revenue", session_users
        ),
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)


def revenue_reconciliation(
    sessions: DataFrame, conversions: DataFrame, credit: DataFrame
) -> DataFrame:
    """Reconcile total revenue with the revenue included in the channel report, by conversion date.

    Revenue is classified as `scored`, `unscored` (has a journey but no credit) or `no_journey`. Credit is
    `reported` if its session exists and `lost` otherwise.
    """
    credit_by_conversion = (
        with_session(credit, sessions.selectExpr("session_id", "true AS known"), "left")
        .groupBy("conv_id")
        .agg(
            sum_or_zero("ihc", "known").alias("reported"),
            sum_or_zero("ihc", "known IS NULL").alias("lost"),
        )
    )
    return (
        with_has_journey(conversions, sessions)
        .join(credit_by_conversion, "conv_id", "left")
        .groupBy("conv_date")
        .agg(
            count("*").alias("conversions"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("revenue", "reported IS NOT NULL").alias("scored_revenue"),
            sum_or_zero("revenue", "reported IS NULL AND has_journey").alias(
                "unscored_revenue"
            ),
            sum_or_zero("revenue", "reported IS NULL AND NOT has_journey").alias(
                "no_journey_revenue"
            ),
            sum_or_zero("reported * revenue").alias("reported_revenue"),
            sum_or_zero("lost * revenue").alias("lost_revenue"),
        )
    )


def channel_label_audit(
    sessions: DataFrame, costs: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return each label's most common spelling and whether it matches a rule exactly or only after normalisation."""
    rule_labels = sorted({label for rule in rules.values() for label in rule.labels})
    rule_match = (
        when(col("channel_name").isin(rule_labels), "exact")
        .when(
            col("normal_form").isin([normal_form_of(label) for label in rule_labels]),
            "near",
        )
        .otherwise("none")
    )
    main_label_expr = "first(channel_name) OVER (PARTITION BY normal_form ORDER BY sessions DESC, channel_name)"
    return (
        with_cost(sessions, costs)
        .groupBy("channel_name")
        .agg(count("*").alias("sessions"), sum_or_zero("cost").alias("cost"))
        .withColumn("normal_form", normalise_label("channel_name"))
        .withColumns({"main_label": expr(main_label_expr), "rule_match": rule_match})
    )


def double_fired_conversions(
    conversions: DataFrame, credit: DataFrame, max_gap_seconds: int = 60
) -> DataFrame:
    """Find likely duplicates: conversions within `max_gap_seconds` of the previous one with the same user and revenue."""
    group_cols = ("user_id", "revenue")
    parsed_conversions = parse_conversion_times(conversions).select(
        *group_cols, "conv_datetime", "conv_id"
    )
    duplicates = (
        OrderedGroups.of(
            parsed_conversions,
            group_cols,
            ["conv_datetime", "conv_id"],
            HotKeys.find(conversions, *group_cols),
        )
        .measure(time_before=previous_non_null("conv_datetime"))
        .with_columns(gap_seconds=seconds_between("time_before", "conv_datetime"))
        .with_columns(is_copy=f"gap_seconds <= {max_gap_seconds}")
        .measure(original_conv_id=previous_non_null("IF(is_copy, NULL, conv_id)"))
        .where("is_copy")
        .rows()
    )
    return (
        duplicates.select("conv_id", *group_cols, "gap_seconds", "original_conv_id")
        .join(credit.groupBy("conv_id").agg(*sum_columns("ihc")), "conv_id", "left")
        .withColumn("credited_revenue", credited_revenue())
        .drop("ihc")
    )


def top_users_by_touches(
    sessions: DataFrame, conversions: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the users with the most journey touches, to help detect shared IDs and bots."""
    user_stats = checkpoint(
        journey_lengths(sessions, conversions)
        .groupBy("user_id")
        .agg(
            count("*").alias("conversions"),
            *sum_columns("touches"),
            F.max("touches").alias("longest_journey"),
        )
        .where("touches > 0")
    )
    top_users = top_ranked(user_stats, [desc("touches"), "user_id"], limit)
    top_user_sessions = sessions.select("user_id").join(
        broadcast_if_small(top_users, limit), "user_id"
    )
    return (
        top_user_sessions.groupBy(*top_users.columns)
        .agg(count("*").alias("sessions"))
        .withColumn(
            "touch_share", col("touches") / user_stats.select(F.sum("touches")).scalar()
        )
        .select(
            "rank",
            "user_id",
            "sessions",
            "conversions",
            "touches",
            "longest_journey",
            "touch_share",
        )
    )


def feed_lateness(deliveries_by_feed: Mapping[Table, DataFrame]) -> DataFrame:
    """Count each feed's deliveries by days from event date to arrival date, with the cumulative share."""

    def compute_delays(feed: Table) -> DataFrame:
        parsed_deliveries = filter_parsed_rows(
            deliveries_by_feed[feed],
            "moment",
            try_parse_timestamp(*EVENT_TIME_COLUMNS[FEED_TARGETS[feed]]),
        )
        days_late_expr = "datediff(to_date(arrived_at), to_date(moment)) AS days_late"
        return parsed_deliveries.selectExpr(
            f"'{feed.name}' AS feed", "delivery_id", days_late_expr
        )

    cumulative_share_expr = "sum(deliveries) OVER (PARTITION BY feed ORDER BY days_late) / sum(deliveries) OVER (PARTITION BY feed)"
    return (
        reduce(DataFrame.unionByName, map(compute_delays, deliveries_by_feed))
        .groupBy("feed", "days_late")
        .agg(count_distinct("delivery_id").alias("deliveries"))
        .withColumn("cumulative_share", expr(cumulative_share_expr))
    )
