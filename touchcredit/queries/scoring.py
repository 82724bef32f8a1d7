"""Queries that build requests for an external scorer and process its responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from touchcredit.operators import requests, responses
from touchcredit.operators.scorers import ScoringService, last_touch_scorer
from touchcredit.plans.credit import decode_and_quarantine_responses
from touchcredit.plans.scoring import extract_credit, score_journeys
from touchcredit.plans.setup import create_scratch_store
from touchcredit.sources.archive import read_response_arrays, write_response_arrays
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.sources.scratch import checkpoint, new_folder
from touchcredit.tables import CONVERSIONS, CREDIT, RESPONSES, SESSIONS


def scoring_records(spark: SparkSession, folder: str) -> DataFrame:
    """Format each touch as a scorer input record, flagging the converting touch."""
    return requests.scoring_records(*read_tables(spark, folder, SESSIONS, CONVERSIONS))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each touch a global record number and a request batch."""
    numbered_touches = requests.numbered_touches(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )
    return requests.assign_batches(numbered_touches).select(
        "conv_id", "session_id", "record_number", "batch_id"
    )


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the JSON request body for each batch."""
    numbered_touches = requests.numbered_touches(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )
    return requests.encode_requests(numbered_touches).drop("pieces")


def batch_whole_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Batch journeys without splitting them, and report how often fixed-size batching would split each."""
    return requests.batch_whole_journeys(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def score_external(spark: SparkSession, folder: str) -> DataFrame:
    """Send all touches to the last-touch scorer and return the resulting credit."""
    scorer_responses = score_journeys(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS),
        ScoringService(last_touch_scorer),
    )
    return extract_credit(scorer_responses).select(*CREDIT.columns)


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation outcome of each raw response. Rejected responses are quarantined with their bodies."""
    with create_scratch_store(spark, folder).commit() as commit:
        decoded = decode_and_quarantine_responses(
            commit, read_table(spark, folder, RESPONSES)
        )
    return decoded.selectExpr(
        "response_id",
        "batch_id",
        "outcome",
        "status_code",
        "array_size(value) AS elements",
    )


def flatten_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten usable responses into a credit history, flagging the latest value per (conversion, session) pair."""
    return responses.credit_history(
        checkpoint(
            responses.explode_credit_elements(_read_decoded_responses(spark, folder))
        )
    )


def scorer_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which batches needed retries and which must be resubmitted."""
    return responses.batch_outcomes(_read_decoded_responses(spark, folder))


def replay_response_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive usable responses by day, then aggregate credit per day and conversion from the archive alone."""
    archive_path = new_folder(spark, "archive")
    write_response_arrays(
        _read_decoded_responses(spark, folder).where(responses.USABLE), archive_path
    )
    return (
        read_response_arrays(spark, archive_path)
        .groupBy("day", "conv_id")
        .agg(
            expr("count(*) AS elements"),
            expr("count(DISTINCT session_id) AS sessions"),
            expr("sum(ihc) AS ihc"),
        )
    )


def _read_decoded_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.decode_responses(read_table(spark, folder, RESPONSES))
