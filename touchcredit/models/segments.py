"""Journey segmentation by length, duration, paid share and ad-view share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from touchcredit.functions.times import hours_between
from touchcredit.operators.journeys import with_cost
from touchcredit.operators.ordered import least, running_sum
from touchcredit.operators.timeline import (
    RUNNING_SESSION_COUNT,
    find_hot_timeline_users,
    build_timeline,
)
from touchcredit.sources.scratch import checkpoint

CLUSTERING_FEATURES = ("ln(touches)", "ln(1 + hours)", "paid_share", "view_share")


def build_journey_profiles(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return each journey's touch count, hours from first touch to conversion, and paid and ad-view shares."""
    hot_users = find_hot_timeline_users(sessions, conversions)
    return (
        build_timeline(
            with_cost(sessions, costs),
            conversions,
            "cost",
            "impression_interaction",
            hot=hot_users,
        )
        .measure(
            touches=RUNNING_SESSION_COUNT,
            first_visit=least("IF(is_order, NULL, moment)"),
            paid=running_sum("IF(cost > 0, 1, 0)"),
            views=running_sum("IF(impression_interaction <> 0, 1, 0)"),
        )
        .rows()
        .where("is_order AND touches > 0")
        .withColumn("hours", hours_between("first_visit", "moment"))
        .selectExpr(
            "id AS conv_id",
            "touches",
            "hours",
            "paid / touches AS paid_share",
            "views / touches AS view_share",
        )
    )


def cluster_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame,
    segments: int = 5,
    starts: int = 2,
) -> DataFrame:
    """Return each journey's profile with its k-means `segment`, using the best of several seeded runs."""
    profiles = checkpoint(build_journey_profiles(sessions, conversions, costs))
    stats_exprs = [
        f"struct(avg({feature}), stddev_pop({feature}), min({feature}) < max({feature}))"
        for feature in CLUSTERING_FEATURES
    ]
    scaled_exprs = [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev, has_variance) in zip(
            CLUSTERING_FEATURES, profiles.selectExpr(*stats_exprs).first()
        )
        if has_variance
    ]
    if not scaled_exprs:
        return profiles.withColumn("segment", lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    # Spark's k-means fails unless its initialisation finds k distinct points.
    k = profiles.selectExpr(*scaled_exprs).distinct().limit(segments).count()
    k_means = KMeans(k=k, initSteps=k, maxIter=100, tol=5e-3, predictionCol="segment")
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(starts)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
