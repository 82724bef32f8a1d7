"""Queries for alternative attribution models and models trained on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.models import (
    bootstrap,
    budget,
    calibration,
    costs,
    forecast,
    heuristics,
    logistic,
    markov,
    propensity,
    segments,
    sharing,
    surrogate,
)
from touchcredit.operators.report import channel_report
from touchcredit.sources.inputs import read_tables
from touchcredit.sources.scratch import new_folder
from touchcredit.tables import CONVERSIONS, COSTS, CREDIT, INPUT_TABLES, SESSIONS


def channel_phase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each channel's initializer, holder and closer shares, and how much the rules redistribute."""
    return calibration.channel_phase_report(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def scorer_model_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three-phase model with the external scorer's stored credit, per channel."""
    return calibration.scorer_model_gap(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    )


def fit_phase_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three phase weights that best approximate the stored credit."""
    return calibration.fit_phase_weights(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    )


def rule_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's credit across five rule-based attribution models."""
    return heuristics.rule_model_comparison(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def time_decay_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-decay credit with a one-week half-life."""
    return heuristics.time_decay_credit(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def lookback_window_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare channel credit across lookback windows of 1, 7, 30 and 90 days."""
    return heuristics.lookback_window_comparison(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def markov_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drop in conversion probability when each channel is removed."""
    return markov.markov_removal_effect(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def shapley_channel_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions and revenue to channels by their Shapley values."""
    return sharing.shapley_channel_credit(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def iterated_channel_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's conversions per session over twenty iterations of credit reallocation."""
    return sharing.iterated_channel_weights(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def logistic_channel_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's effect on the odds that a path converts."""
    return logistic.logistic_channel_effects(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS)
    )


def bootstrap_roas_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's ROAS with a confidence interval bootstrapped over users."""
    return bootstrap.bootstrap_roas_intervals(
        *read_tables(spark, folder, *INPUT_TABLES, CREDIT)
    )


def spend_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Model each channel's attributed revenue as a function of its daily spend."""
    return budget.spend_response_curves(
        channel_report(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))
    )


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate the existing budget across channels to maximize the revenue predicted by the response curves."""
    return budget.budget_reallocation(
        channel_report(*read_tables(spark, folder, *INPUT_TABLES, CREDIT))
    )


def learn_scorer_surrogate(
    spark: SparkSession, folder: str, split_date: str = "2024-03-01"
) -> DataFrame:
    """Predict credit for newer conversions with a model trained on the external scorer's earlier responses."""
    inputs = read_tables(spark, folder, SESSIONS, CONVERSIONS, CREDIT)
    return surrogate.learn_scorer_surrogate(
        *inputs, split_date, new_folder(spark, "surrogate")
    )


def learn_conversion_propensity(
    spark: SparkSession, folder: str, split_date: str = "2024-03-01"
) -> DataFrame:
    """Predict the probability that the user converts within a day, for each session from `split_date` onward."""
    return propensity.predict_conversion_propensity(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS), split_date
    )


def impute_missing_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing costs, including estimates for a holdout set used for evaluation."""
    return costs.impute_missing_costs(*read_tables(spark, folder, SESSIONS, COSTS))


def journey_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster journeys into five segments."""
    return segments.cluster_journeys(*read_tables(spark, folder, *INPUT_TABLES))


def forecast_channel_orders(
    spark: SparkSession,
    folder: str,
    train_start: str = "2024-01-01",
    train_end: str = "2024-03-24",
) -> DataFrame:
    """Return each channel's forecast and actual orders for the week after `train_end`."""
    return forecast.forecast_channel_orders(
        *read_tables(spark, folder, SESSIONS, CONVERSIONS), train_start, train_end
    )
