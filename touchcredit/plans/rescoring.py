"""Rescore all journeys with an external service, replacing stored credit only with complete results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every

from touchcredit.operators.requests import assign_batches, numbered_touches
from touchcredit.operators.scorers import ScoringService
from touchcredit.operators.skew import HotKeys, salted_join
from touchcredit.plans.journeys import validate_journeys
from touchcredit.plans.scoring import (
    extract_credit,
    start_scoring_run,
    rewrite_credit,
    score_touches,
    store_failed_batches,
)
from touchcredit.sources.scratch import checkpoint
from touchcredit.sources.store import Snapshot, Store
from touchcredit.tables import CONVERSIONS, CREDIT, FAILED_BATCHES, SESSIONS

ANSWERED = "answered"


def rescore_journeys(store: Store, service: ScoringService) -> DataFrame:
    """Score all journeys and replace credit only for those whose batches all succeeded.

    Failed batches are recorded in `failed_batches` and do not block other batches. Responses are archived as
    they arrive, so a rerun after a crash only sends the outstanding requests.

    Returns one row per (`batch_id`, `conv_id`) with the batch's `outcome`, the `http_status` and `body` of
    any failure, and whether the journey was `rescored`.
    """
    with store.commit() as commit:
        commit.create(CREDIT, FAILED_BATCHES)
        sessions = commit.read(SESSIONS)
        conversions = commit.read(CONVERSIONS)
        validate_journeys(sessions, conversions)
        touches_df = checkpoint(numbered_touches(sessions, conversions))
        responses = score_touches(touches_df, service, start_scoring_run(commit))
        store_failed_batches(commit, responses)

        batched = assign_batches(touches_df, service.batch_size, service.whole_journeys)
        failures = commit.read(FAILED_BATCHES).select(
            "batch_id", "outcome", "http_status", "body"
        )
        chunks = (
            batched.select("batch_id", "conv_id")
            .distinct()
            .join(failures, "batch_id", "left")
        )
        chunks = checkpoint(chunks.fillna({"outcome": ANSWERED}))
        statuses = checkpoint(
            chunks.groupBy("conv_id").agg(
                every(col("outcome") == ANSWERED).alias("rescored")
            )
        )

        fully_scored = statuses.where("rescored")
        hot_keys = HotKeys.find(touches_df, "conv_id")
        new_credit = extract_credit(responses)
        new_credit = salted_join(
            new_credit,
            fully_scored,
            "conv_id",
            "left_semi",
            by="session_id",
            hot=hot_keys,
        )
        rewrite_credit(commit, new_credit, replaced=fully_scored)
    return salted_join(chunks, statuses, "conv_id", by="batch_id").select(
        *chunks.columns, "rescored"
    )


def with_stored_credit(pieces: DataFrame, tables: Snapshot) -> DataFrame:
    """Add each conversion's stored `credit_rows` count and total `ihc` to a rescoring result, defaulting to 0."""
    totals = (
        tables.read(CREDIT)
        .groupBy("conv_id")
        .agg(count("*").alias("credit_rows"), F.sum("ihc").alias("ihc"))
    )
    joined = salted_join(pieces, totals, "conv_id", "left", by="batch_id")
    return joined.select(*pieces.columns, "credit_rows", "ihc").fillna(
        {"credit_rows": 0, "ihc": 0.0}
    )
