"""Build request payloads for an external scorer from customer journeys."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, expr, lit, to_json

from touchcredit.operators.journeys import (
    JOURNEY_KEY,
    POSITION_MEASURES,
    find_hot_join_users,
    prefilter_buyer_sessions,
    group_journey_touches,
    touches,
)
from touchcredit.operators.ordered import OrderedGroups, running_sum
from touchcredit.operators.phases import DEFAULT_RULES, Rule
from touchcredit.operators.timeline import journey_lengths
from touchcredit.tables import EVENT_TIME_COLUMNS, CONVERSIONS, ENGAGEMENT_FLAGS

DEFAULT_BATCH_SIZE = 200

# The eight fields sent to the scorer for each touch. User, revenue and cost are excluded.
RECORD_FIELDS = (
    "conv_id AS conversion_id",
    "session_id",
    "CAST(session_datetime AS STRING) AS timestamp",
    "channel_name AS channel_label",
    "holder_engagement",
    "closer_engagement",
    "IF(position = length, 1, 0) AS conversion",
    "impression_interaction",
)


def scoring_records(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one record per touch, marking each journey's last touch as the conversion regardless of its flags."""
    numbered = group_journey_touches(
        sessions, conversions, "channel_name", *ENGAGEMENT_FLAGS
    ).measure(**POSITION_MEASURES)
    return numbered.rows().selectExpr(*RECORD_FIELDS)


def numbered_touches(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return touches with `position`, `length` and a 1-based `record_number` ordered by conversion id and position.

    Only conversions are sorted globally. A touch's record number is its journey's offset plus its position.
    """
    sessions = prefilter_buyer_sessions(
        sessions, conversions, "channel_name", *ENGAGEMENT_FLAGS
    )
    hot_users = find_hot_join_users(sessions, conversions)
    by_journey = touches(sessions, conversions, hot_users).groupBy(
        *JOURNEY_KEY, *EVENT_TIME_COLUMNS[CONVERSIONS]
    )
    offsets = _with_touch_offsets(by_journey.agg(count("*").alias("touches")))
    return (
        group_journey_touches(
            sessions,
            offsets,
            "channel_name",
            *ENGAGEMENT_FLAGS,
            "touches",
            "touches_before",
            busy=hot_users,
        )
        .measure(position=running_sum("1"))
        .with_columns(length="touches", record_number="touches_before + position")
        .rows()
        .drop("user_id", "touches", "touches_before")
    )


def _with_touch_offsets(lengths: DataFrame) -> DataFrame:
    """Drop conversions without `touches` and add `touches_before`, the cumulative touch count of all lower ids."""
    single_group = lengths.where("touches > 0").withColumn("everything", lit(True))
    return (
        OrderedGroups.from_parts(["everything"], ["conv_id"], oversized=single_group)
        .measure(touches_through=running_sum("touches"))
        .with_columns(touches_before="touches_through - touches")
        .rows()
        .drop("everything", "touches_through")
    )


def assign_batches(
    numbered: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    whole_journeys: bool = False,
) -> DataFrame:
    """Add a 1-based `batch_id` to numbered touches. Every batch but the last is full, which can split a journey.

    A scorer may give full conversion credit to each fragment of a split journey. With `whole_journeys`, only
    journeys longer than `batch_size` are split, and a batch can grow to just under twice that size.
    """
    _check_batch_size(batch_size)
    offset_expr = f"IF(length <= {batch_size}, position, 1)" if whole_journeys else "1"
    return numbered.withColumn(
        "batch_id", expr(f"1 + (record_number - {offset_expr}) DIV {batch_size}")
    )


def encode_requests(
    numbered: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    whole_journeys: bool = False,
) -> DataFrame:
    """Return one row per batch, with a JSON `body` containing its ordered records and the redistribution rules.

    `pieces` lists the batch's partial journeys, each with its `records` count in the batch and its full `length`.
    """
    entry_expr = (
        f"struct(record_number, length, struct({', '.join(RECORD_FIELDS)}) AS record)"
    )
    body = concat(
        lit('{"customer_journeys": '),
        to_json("batch.record", {"ignoreNullFields": "false"}),
        lit(f', "redistribution_parameter": {encode_rules(rules)}}}'),
    )
    other_count_expr = (
        "size(array_remove(batch.record.conversion_id, e.record.conversion_id))"
    )
    journey_expr = f"struct(e.record.conversion_id AS conv_id, size(batch) - {other_count_expr} AS records, e.length)"
    boundary_journeys_expr = f"array_distinct(transform(array(element_at(batch, 1), element_at(batch, -1)), e -> {journey_expr}))"
    # A batch's records are spread across partitions, so partial aggregation before the shuffle would not help.
    return (
        assign_batches(numbered, batch_size, whole_journeys)
        .repartition("batch_id")
        .sortWithinPartitions("record_number")
        .groupBy("batch_id")
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS batch"))
        .withColumn("body", body)
        .selectExpr(
            "batch_id",
            "size(batch) AS records",
            "element_at(batch, 1).record.session_id AS first_session_id",
            "element_at(batch, -1).record.session_id AS last_session_id",
            "body",
            f"filter({boundary_journeys_expr}, piece -> piece.records < piece.length) AS pieces",
        )
    )


def encode_rules(rules: Mapping[str, Rule]) -> str:
    """Serialize the rules to JSON using the scoring protocol's field names."""
    return json.dumps(
        {
            phase: {
                "direction": rule.direction,
                "receive_threshold": rule.receive_threshold,
                "redistribution_channel_labels": rule.labels,
            }
            for phase, rule in rules.items()
        }
    )


def decode_rules(text: str) -> dict[str, Rule]:
    """Deserialize the JSON contents of a rules file. Inverse of `encode_rules`."""
    return {
        phase: Rule(
            rule["direction"],
            rule["receive_threshold"],
            rule["redistribution_channel_labels"],
        )
        for phase, rule in json.loads(text).items()
    }


def batch_whole_journeys(
    sessions: DataFrame, conversions: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign each entire journey to the batch in which it starts, making `batch_size` a soft limit.

    `slices` is the number of batches that `assign_batches` would split the journey across.
    """
    _check_batch_size(batch_size)
    return (
        _with_touch_offsets(journey_lengths(sessions, conversions).drop("user_id"))
        .withColumn("batch_id", expr(f"1 + touches_before DIV {batch_size}"))
        .withColumn(
            "slices",
            expr(f"2 + (touches_before + touches - 1) DIV {batch_size} - batch_id"),
        )
    )


def _check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
