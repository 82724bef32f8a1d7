"""Queries for the three-phase attribution model and credit table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators.phases import (
    DEFAULT_MODEL,
    DEFAULT_RULES,
    PHASES,
    PhaseModel,
    Rule,
    compute_phase_shares,
)
from touchcredit.operators.scorers import ScoringService, last_touch_scorer
from touchcredit.plans import attribution
from touchcredit.plans.credit import (
    append_new_pairs,
    append_whole_responses,
    replace_journeys,
)
from touchcredit.plans.setup import create_scratch_store
from touchcredit.sources.inputs import read_table, read_tables
from touchcredit.tables import CONVERSIONS, CREDIT, RESPONSES, SESSIONS


def phase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each touch's initializer, holder and closer shares within its journey."""
    shares = compute_phase_shares(*read_tables(spark, folder, SESSIONS, CONVERSIONS))
    return shares.rows().select(*CREDIT.key, "position", *PHASES)


def redistribute_initializer(
    spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULES["initializer"]
) -> DataFrame:
    """Return initializer shares before and after redistribution from direct and newsletter to earlier touches."""
    return _redistribute_phase(spark, folder, "initializer", rule)


def redistribute_holder(
    spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULES["holder"]
) -> DataFrame:
    """Return holder shares before and after redistribution from direct and newsletter to the other touches."""
    return _redistribute_phase(spark, folder, "holder", rule)


def redistribute_closer(
    spark: SparkSession, folder: str, rule: Rule = DEFAULT_RULES["closer"]
) -> DataFrame:
    """Return closer shares before and after redistribution from brand search to later high-share touches."""
    return _redistribute_phase(spark, folder, "closer", rule)


def attribution_credit(
    spark: SparkSession, folder: str, model: PhaseModel = DEFAULT_MODEL
) -> DataFrame:
    """Score conversions with the three-phase model and return the credit table."""
    with create_scratch_store(spark, folder, SESSIONS, CONVERSIONS).commit() as commit:
        attribution.score_conversions(commit, commit.read(CONVERSIONS), model)
    return commit.read(CREDIT)


def append_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Append each response's credit and return the outcomes. A duplicate primary key rejects the whole response."""
    with create_scratch_store(spark, folder, CREDIT).commit() as commit:
        return append_whole_responses(commit, read_table(spark, folder, RESPONSES))


def append_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Append the first response value for each new (conversion, session) pair and return the credit table."""
    with create_scratch_store(spark, folder, CREDIT).commit() as commit:
        append_new_pairs(commit, read_table(spark, folder, RESPONSES))
    return commit.read(CREDIT)


def replace_journey_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored rows of rescored journeys and return the credit table."""
    with create_scratch_store(spark, folder, CREDIT).commit() as commit:
        replace_journeys(commit, read_table(spark, folder, RESPONSES))
    return commit.read(CREDIT, provenance=True).select(*CREDIT.columns, "response_id")


def backfill_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore incomplete journeys with the last-touch scorer and return the credit table."""
    store = create_scratch_store(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    attribution.backfill_credit(store, ScoringService(last_touch_scorer))
    return store.read(CREDIT, provenance=True).selectExpr(
        *CREDIT.columns, "response_id IS NOT NULL AS rescored"
    )


def _redistribute_phase(
    spark: SparkSession, folder: str, phase: str, rule: Rule
) -> DataFrame:
    scored = PhaseModel({phase: rule}).score(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )
    return scored.rows().selectExpr(
        *CREDIT.key,
        f"{phase}_donor AS donor",
        f"{phase} AS share_before",
        f"{phase}_after AS share_after",
    )
