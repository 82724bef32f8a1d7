"""Imputation of costs missing from ad platform data, which the report would otherwise count as 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hour

from touchcredit.functions.times import try_parse_timestamp
from touchcredit.operators.skew import broadcast_if_small
from touchcredit.sources.scratch import checkpoint

# Hold out about 10% of sessions, using a criterion that is independent of cost.
HOLDOUT_CONDITION = "endswith(event_time, '0')"

PRICE_KEYS = (("channel_name", "is_view"), ("channel_name",))
FACTOR_KEYS = (("hour",), ("channel_name", "event_date"))
# Prior strength: a factor estimated from this many sessions is shrunk halfway towards 1.
PRIOR_SESSIONS = 10
MEDIAN_ACCURACY = 500


@dataclass(frozen=True)
class CostModel:
    """Multiplicative cost model: a base price per channel and interaction type, times hourly and daily factors.

    All components are based on medians, so the model is robust to refunds and outlier bids.
    """

    overall_price: float
    prices: Sequence[DataFrame]
    factors: Sequence[DataFrame]

    @classmethod
    def fit(cls, training: DataFrame) -> CostModel:
        training = training.where("NOT isnan(cost) AND abs(cost) < double('inf')")
        median_expr = f"percentile_approx(cost, 0.5, {MEDIAN_ACCURACY})"
        overall_price = training.selectExpr(f"coalesce({median_expr}, 0)").first()[0]
        model = cls(
            overall_price,
            [_build_lookup_table(training, keys, median_expr) for keys in PRICE_KEYS],
            [],
        )

        relative_error_expr = (
            f"percentile_approx(cost / predicted_cost, 0.5, {MEDIAN_ACCURACY}) - 1"
        )
        factor_expr = (
            f"1 + ({relative_error_expr}) * count(*) / (count(*) + {PRIOR_SESSIONS})"
        )
        for keys in FACTOR_KEYS:
            factors = _build_lookup_table(
                model.predict(training).where("predicted_cost > 0"),
                keys,
                f"greatest({factor_expr}, 0)",
            )
            model = cls(overall_price, model.prices, [*model.factors, factors])
        return model

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Add `predicted_cost`. Keys unseen in training fall back to a coarser price and a factor of 1."""
        prices = {f"price_{i}": table for i, table in enumerate(self.prices)}
        factors = {f"factor_{i}": table for i, table in enumerate(self.factors)}
        for name, table in (prices | factors).items():
            sessions = sessions.join(
                table.withColumnRenamed("value", name), table.columns[:-1], "left"
            )
        price_expr = (
            f"greatest(coalesce({', '.join(prices)}, {self.overall_price}D), 0)"
        )
        prediction_expr = " * ".join(
            [price_expr, *(f"coalesce({name}, 1)" for name in factors)]
        )
        return sessions.withColumn("predicted_cost", expr(prediction_expr)).drop(
            *prices, *factors
        )


def _build_lookup_table(
    training: DataFrame, keys: Sequence[str], agg_expr: str
) -> DataFrame:
    table = checkpoint(training.groupBy(*keys).agg(expr(agg_expr).alias("value")))
    return broadcast_if_small(table, table.count())


def impute_missing_costs(
    sessions: DataFrame, costs: DataFrame, holdout: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Impute every `missing` cost, and predict costs for a `holdout` set to evaluate accuracy."""
    session_costs = checkpoint(
        sessions.join(costs, "session_id").select(
            "session_id",
            "channel_name",
            "event_date",
            "cost",
            hour(try_parse_timestamp("event_date", "event_time")).alias("hour"),
            expr("impression_interaction <> 0 AS is_view"),
            expr(
                f"CASE WHEN cost IS NULL THEN 'missing' WHEN {holdout} THEN 'holdout' END AS role"
            ),
        )
    )
    predictions = CostModel.fit(session_costs.where("role IS NULL")).predict(
        session_costs.where("role IS NOT NULL")
    )
    return predictions.select(
        "session_id", "channel_name", "role", "cost", "predicted_cost"
    )
