"""A surrogate model for the external scorer, trained on the credit that the scorer assigned.

The model is multiplicative: a touch's channel, and its position, flags, recency and their pairwise
interactions, each scale its credit relative to an equal split. On a log scale this is a linear
regression, solved in one pass.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    HashingTF,
    PolynomialExpansion,
    TargetEncoder,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchcredit.functions.times import hours_between, parse_date
from touchcredit.models.calibration import with_stored_credit
from touchcredit.operators.journeys import POSITION_MEASURES, group_journey_touches
from touchcredit.operators.ordered import OrderedGroups, total
from touchcredit.sources.scratch import checkpoint
from touchcredit.tables import ENGAGEMENT_FLAGS

log = logging.getLogger(__name__)

# Per-touch features, bounded to [0, 1] so that no journey falls far outside the training range.
NUMERIC_FEATURES = {
    **{f"has_{flag}": f"IF({flag} <> 0, 1D, 0D)" for flag in ENGAGEMENT_FLAGS},
    "earliness": "1 / position",
    "lateness": "1 / (length - position + 1)",
    "recency": "1 / (1 + hours / 72)",
    "brevity": "1 / sqrt(length)",
}
# The offset keeps touches with zero credit from dominating the fit.
LABEL = "ln(least(greatest(stored_ihc, 0), 1) * length + 0.01)"
# Each channel is encoded twice: by target encoding, and by two hash buckets that are fitted jointly with
# the numeric features. Hashing bounds the model size regardless of channel cardinality.
CHANNEL_FEATURES = {
    "channel_code": "pmod(hash(channel_name), 1048576)",
    "channel_names": "array(channel_name, concat(channel_name, '*'))",
}
CHANNEL_HASH_BUCKETS = 256
TARGET_ENCODER_PARAMS = {
    "targetType": "continuous",
    "smoothing": 10,
    "handleInvalid": "keep",
}


def fit_surrogate(
    sessions: DataFrame, conversions: DataFrame, credit: DataFrame
) -> PipelineModel | None:
    """Fit the model on these conversions' stored credit. Return None if no multi-touch journey has any."""
    labelled = with_stored_credit(
        _build_touch_features(sessions, conversions).where("length > 1").rows(), credit
    )
    # Weight touches by 1 / length so that every journey contributes equally to the fit.
    examples = labelled.selectExpr(
        *CHANNEL_FEATURES,
        *NUMERIC_FEATURES,
        f"{LABEL} AS label",
        "1 / length AS equal_share",
    )
    examples = checkpoint(examples)
    if examples.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="traits"),
        PolynomialExpansion(degree=2, inputCol="traits", outputCol="terms"),
        VectorSizeHint(
            inputCol="terms",
            size=len(NUMERIC_FEATURES) * (len(NUMERIC_FEATURES) + 3) // 2,
            handleInvalid="optimistic",
        ),
        HashingTF(
            inputCol="channel_names",
            outputCol="channel_slots",
            numFeatures=CHANNEL_HASH_BUCKETS,
        ),
        TargetEncoder(
            inputCol="channel_code", outputCol="channel_mean", **TARGET_ENCODER_PARAMS
        ),
        VectorAssembler(
            inputCols=["terms", "channel_slots", "channel_mean"], outputCol="features"
        ),
        LinearRegression(solver="normal", weightCol="equal_share", regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_credit(
    model: PipelineModel | None, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Predict per-touch credit, normalised to sum to 1 per journey. Split it equally if `model` is None."""
    touches = _build_touch_features(sessions, conversions)
    scored = (
        touches.transform(model.transform)
        if model
        else touches.with_columns(prediction="0D")
    )
    weighted = scored.with_columns(weight="exp(prediction)").measure(
        all_weights=total("weight")
    )
    return weighted.rows().selectExpr(
        "conv_id", "session_id", "weight / all_weights AS ihc"
    )


def learn_scorer_surrogate(
    sessions: DataFrame,
    conversions: DataFrame,
    credit: DataFrame,
    first_day: str,
    model_path: str,
) -> DataFrame:
    """Train on conversions before `first_day`, save the model to a new path, and score those from that day on."""
    is_training = col("conv_date") < parse_date(first_day).isoformat()
    model = fit_surrogate(sessions, conversions.where(is_training), credit)
    if model:
        model.save(model_path)
    else:
        log.warning(
            "there is no credit to learn from before %s, so journeys are split equally",
            first_day,
        )
    predictions = predict_credit(model, sessions, conversions.where(~is_training))
    return with_stored_credit(predictions, credit, "left").selectExpr(
        "conv_id", "session_id", "stored_ihc", "ihc AS predicted_ihc"
    )


def _build_touch_features(sessions: DataFrame, conversions: DataFrame) -> OrderedGroups:
    return (
        group_journey_touches(
            sessions, conversions, "conv_datetime", "channel_name", *ENGAGEMENT_FLAGS
        )
        .measure(**POSITION_MEASURES)
        .with_columns(hours=hours_between("session_datetime", "conv_datetime"))
        .with_columns(**CHANNEL_FEATURES, **NUMERIC_FEATURES)
    )
