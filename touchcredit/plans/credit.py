"""Four strategies for loading a log of scorer responses into the credit table.

They differ in how they handle a (conv_id, session_id) key that already exists. All of them
quarantine invalid responses and write credit idempotently.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from touchcredit.operators.responses import (
    ELEMENT_ORDER,
    USABLE,
    explode_credit_elements,
    decode_responses,
    first_per_pair,
    latest_per_pair,
    rejected_responses,
)
from touchcredit.sources.scratch import checkpoint
from touchcredit.sources.store import Commit
from touchcredit.tables import CREDIT, REJECTED_CREDIT, REJECTED_RESPONSES

log = logging.getLogger(__name__)


def decode_and_quarantine_responses(commit: Commit, responses: DataFrame) -> DataFrame:
    """Decode responses once and quarantine the invalid ones. `body` is set to null for valid responses."""
    decoded = decode_responses(responses).withColumn(
        "body", expr(f"IF({USABLE}, NULL, body)")
    )
    decoded = checkpoint(decoded)
    commit.insert_new(REJECTED_RESPONSES, rejected_responses(decoded))
    return decoded


def append_whole_responses(commit: Commit, responses: DataFrame) -> DataFrame:
    """Append each response atomically, rejecting it if any element would violate the primary key.

    An element conflicts if its key is already stored or occurs earlier in the log. Returns the
    `elements`, `conflicts` and `rows_appended` counts for each valid response.
    """
    decoded = decode_and_quarantine_responses(commit, responses)
    new_credit = checkpoint(
        _exclude_stored_credit(commit, first_per_pair(explode_credit_elements(decoded)))
    )
    response_stats = checkpoint(
        decoded.where(USABLE)
        .selectExpr("response_id", "size(value) AS elements")
        .join(new_credit.groupBy("response_id").count(), "response_id", "left")
        .selectExpr(
            "response_id",
            "elements",
            "CAST(elements - coalesce(count, 0) AS INT) AS conflicts",
        )
        .withColumn("rows_appended", expr("IF(conflicts = 0, elements, 0)"))
    )
    rejected = response_stats.where("conflicts > 0")
    commit.append(CREDIT, new_credit.join(rejected, "response_id", "left_anti"))

    if rejected_count := rejected.count():
        log.warning(
            "key error: %d responses repeat a conversion and session and were refused",
            rejected_count,
        )
        elements = explode_credit_elements(
            decoded.join(rejected, "response_id", "left_semi")
        )
        _record_rejected_elements(commit, elements, "key_error")
    return response_stats


def append_new_pairs(commit: Commit, responses: DataFrame) -> DataFrame:
    """Append the first credit row for each new key and reject duplicates individually."""
    elements = explode_credit_elements(
        decode_and_quarantine_responses(commit, responses)
    )
    appended = commit.insert_new(CREDIT, first_per_pair(elements))
    _record_rejected_elements(commit, elements, "repeated_pair")
    return appended


def replace_journeys(commit: Commit, responses: DataFrame) -> DataFrame:
    """Replace all credit for each conversion in the responses with the latest values."""
    elements = explode_credit_elements(
        decode_and_quarantine_responses(commit, responses)
    )
    return commit.replace_groups(CREDIT, latest_per_pair(elements), by="conv_id")


def upsert_newer_pairs(commit: Commit, responses: DataFrame) -> DataFrame:
    """Upsert credit, keeping the row with the highest `response_id` per key regardless of arrival order."""
    latest_credit = latest_per_pair(
        explode_credit_elements(decode_and_quarantine_responses(commit, responses))
    )
    return commit.upsert_newer(CREDIT, latest_credit, version="response_id")


def _exclude_stored_credit(commit: Commit, credit: DataFrame) -> DataFrame:
    commit.create(CREDIT)
    return credit.join(commit.read(CREDIT), list(CREDIT.key), "left_anti")


def _record_rejected_elements(commit: Commit, elements: DataFrame, reason: str) -> None:
    """Record elements as rejected unless they are the source of a stored credit row."""
    stored_credit = commit.read(CREDIT, provenance=True).where(
        "response_id IS NOT NULL"
    )
    rejected = elements.join(stored_credit, [*CREDIT.key, *ELEMENT_ORDER], "left_anti")
    commit.insert_new(REJECTED_CREDIT, rejected.withColumn("reason", lit(reason)))
