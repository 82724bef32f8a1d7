"""Test models against brute-force references on edge-case data, and trained models on holdout accuracy."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from tests.builders import SAMPLE_TABLES, frame, order, session, write_tables
from tests.comparison import assert_same_rows, load_journeys, fetch_sql_rows
from touchcredit.models import (
    budget,
    calibration,
    costs,
    forecast,
    logistic,
    markov,
    propensity,
    segments,
    sharing,
    surrogate,
)
from touchcredit.operators.phases import PHASES, PhaseModel
from touchcredit.queries import models
from touchcredit.queries.catalog import sql_statement
from touchcredit.sources.inputs import read_tables
from touchcredit.tables import (
    CONVERSIONS,
    COSTS,
    CREDIT,
    INPUT_TABLES,
    REPORT,
    SESSIONS,
)


def load_paths(folder):
    """Return a (channels, converted) tuple for each converting or non-converting path."""
    rows = fetch_sql_rows(
        folder,
        f"FROM ({sql_statement('won_and_lost_paths')}) ORDER BY user_id, conv_id, position",
    )
    paths = groupby(rows, key=lambda row: (row.user_id, row.conv_id))
    return [
        ([row.channel_name for row in path], conv_id is not None)
        for (_, conv_id), path in paths
    ]


@pytest.fixture(scope="module")
def free_text(tmp_path_factory):
    """Write a high-cardinality dataset with five common channels and over 1,200 rare ones."""
    rng, sessions, orders = random.Random(5), [], []
    for user in range(1500):
        path = [
            (
                f"common{rng.randrange(5)}"
                if rng.random() < 0.4
                else f"rare{rng.randrange(1400)}"
            )
            for _ in range(4)
        ]
        sessions += [
            session(f"s{user}-{index}", f"u{user}", channel=name)
            for index, name in enumerate(path)
        ]
        orders += [order(f"c{user}", f"u{user}")] * (
            rng.random() < 0.2 + 0.4 * ("common0" in path)
        )
    return write_tables(
        tmp_path_factory.mktemp("free_text"), {SESSIONS: sessions, CONVERSIONS: orders}
    )


def test_high_cardinality_removal_effects_match_full_matrix_solution(spark, free_text):
    paths = load_paths(free_text)
    channels = sorted({channel for path, _ in paths for channel in path})
    states = {
        state: index for index, state in enumerate([None, *channels, True, False])
    }
    transitions = np.zeros((len(states), len(states)))
    for path, converted in paths:
        for source, target in pairwise([None, *path, converted]):
            transitions[states[source], states[target]] += 1
    visits = np.linalg.inv(
        np.eye(len(states))
        - transitions / np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    )
    effects = (
        visits[0] / np.diag(visits) * visits[:, states[True]] / visits[0, states[True]]
    )
    result = markov.markov_removal_effect(
        *read_tables(spark, free_text, SESSIONS, CONVERSIONS), block_channels=350
    )
    assert len(channels) > 1200
    assert_same_rows(result.drop("credit"), zip(channels, effects[1:].tolist()))


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("block_channels", [100, 2])
def test_removal_effects_match_iterative_reference(spark, awkward, block_channels):
    paths = load_paths(awkward)
    transitions = defaultdict(Counter)
    for channels, converted in paths:
        for source, target in pairwise([None, *channels, converted]):
            transitions[source][target] += 1

    def conversion_prob(removed=()):
        probs = defaultdict(float, {True: 1.0})
        for _ in range(1000):
            for state in transitions.keys() - removed:
                expected_conversions = sum(
                    count * probs[target]
                    for target, count in transitions[state].items()
                )
                probs[state] = expected_conversions / transitions[state].total()
        return probs[None]

    effects = {
        channel: 1 - conversion_prob({channel}) / conversion_prob()
        for channel in transitions.keys() - {None}
    }
    credit_scale = sum(converted for _, converted in paths) / sum(effects.values())
    result = markov.markov_removal_effect(
        *read_tables(spark, awkward, SESSIONS, CONVERSIONS), block_channels
    )
    assert_same_rows(
        result,
        [
            (channel, effect, effect * credit_scale)
            for channel, effect in effects.items()
        ],
    )


def test_shapley_values_match_mean_marginal_contribution(spark):
    journeys = {"u1": "A", "u2": "ABA", "u3": "BC", "u4": "ABCD", "u5": "CB"}
    sessions = [
        session(f"{user}{n}", user, channel=name)
        for user, path in journeys.items()
        for n, name in enumerate(path)
    ]
    gains = Counter()
    for ordering in permutations("ABCD"):
        payoffs = [
            sum(set(path) <= set(ordering[:size]) for path in journeys.values())
            for size in range(5)
        ]
        gains.update(
            {
                channel: (after - before) / 24
                for channel, (before, after) in zip(ordering, pairwise(payoffs))
            }
        )
    orders = frame(spark, CONVERSIONS, [order(user, user) for user in journeys])
    result = sharing.shapley_channel_credit(frame(spark, SESSIONS, sessions), orders)
    assert_same_rows(result.select("channel_name", "credit"), gains.items())


@pytest.mark.usefixtures("tiny_tasks")
def test_iterated_weights_match_python_reference(spark, awkward):
    query = "-- uses: timed_sessions\nSELECT channel_name, count(session_datetime) FROM timed_sessions GROUP BY ALL"
    session_counts = dict(fetch_sql_rows(awkward, query))
    paths = [
        [touch.channel_name for touch in journey]
        for journey in load_journeys(awkward).values()
    ]
    weights = dict.fromkeys(session_counts, 1.0)
    for _ in range(20):
        credit = Counter()
        for path in paths:
            path_weight = sum(map(weights.get, path))
            for channel in path:
                credit[channel] += weights[channel] / path_weight
        prev_weights, weights = weights, {
            channel: credit[channel] / session_counts[channel] for channel in credit
        }
    expected = [
        (name, session_counts[name], credit[name], weights[name], prev_weights[name])
        for name in credit
    ]
    assert_same_rows(models.iterated_channel_weights(spark, awkward), expected)


@pytest.mark.parametrize("data", ["awkward", "small", "large", "free_text"])
def test_odds_ratios_match_newtons_method(spark, request, data):
    folder = request.getfixturevalue(data)
    paths = load_paths(folder)
    channels = sorted({channel for path, _ in paths for channel in path})
    features = np.array(
        [[channel in path for channel in channels] + [True] for path, _ in paths], float
    )
    labels = np.array([converted for _, converted in paths], float)
    penalty = np.diag([1.0] * len(channels) + [0.0])
    coefficients = np.zeros(len(channels) + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ coefficients
        )
    counts = (
        features.sum(axis=0).astype(int).tolist(),
        (labels @ features).astype(int).tolist(),
    )
    expected = zip(channels, *counts, np.exp(coefficients).tolist())
    assert_same_rows(
        models.logistic_channel_effects(spark, folder), expected, tolerance=1e-7
    )


def test_logistic_regression_raises_if_not_converged(spark, awkward):
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.logistic_channel_effects(
            *read_tables(spark, awkward, SESSIONS, CONVERSIONS), max_passes=1
        )


@pytest.mark.parametrize("weights", [(0.5, 0.2, 0.3), (0.0, 1.0, 0.0)])
def test_calibration_recovers_phase_weights_from_stored_credit(spark, awkward, weights):
    inputs = read_tables(spark, awkward, SESSIONS, CONVERSIONS)
    fit = calibration.fit_phase_weights(
        *inputs, PhaseModel(weights=weights).credit(*inputs)
    ).first()
    assert fit[1:5] == pytest.approx((*weights, 0), abs=1e-7)


def test_fitted_phase_weights_are_no_worse_than_grid_search(spark, small):
    share_exprs = ", ".join(
        f"sum(share_after) FILTER (phase = '{phase}')" for phase in PHASES
    )
    query = f"""-- uses: redistributed
        SELECT {share_exprs}, max(ihc) FROM redistributed JOIN attribution_customer_journey USING (conv_id, session_id)
        GROUP BY conv_id, session_id"""
    samples = np.array(fetch_sql_rows(small, query))

    def rmse(*weights):
        return math.sqrt(np.mean((samples @ [*weights, -1]) ** 2))

    fit = models.fit_phase_weights(spark, small).first()
    assert fit.touches == len(samples)
    assert (fit.rmse, fit.rmse_equal) == pytest.approx(
        (rmse(*fit[1:4]), rmse(*[1 / 3] * 3))
    )
    assert min(fit[1:4]) >= 0 and sum(fit[1:4]) == pytest.approx(1)
    assert fit.rmse <= min(
        rmse(a / 50, b / 50, 1 - (a + b) / 50) for a in range(51) for b in range(51 - a)
    )


def test_bootstrap_standard_errors_match_analytic_values_regardless_of_partitioning(
    spark, large, configure
):
    query = """-- uses: session_amounts
        SELECT channel_name, count(*) FILTER (c > 0), any_value(roas), sqrt(sum((r - roas * c) ** 2)) / sum(c)
        FROM (SELECT channel_name, sum(cost) AS c, sum(ihc_revenue) AS r,
                     sum(r) OVER channel / sum(c) OVER channel AS roas
              FROM session_amounts GROUP BY channel_name, user_id WINDOW channel AS (PARTITION BY channel_name))
        GROUP BY ALL HAVING sum(c) > 0"""
    expected = sorted(fetch_sql_rows(large, query))
    result = sorted(models.bootstrap_roas_intervals(spark, large).collect())
    assert_same_rows([row[:3] for row in result], [row[:3] for row in expected])
    large_channels = [
        (row, analytic[3])
        for row, analytic in zip(result, expected)
        if row.paid_users >= 500
    ]
    assert len(large_channels) > 10
    for row, expected_se in large_channels:
        assert row.roas_low < row.roas < row.roas_high and row.roas_se == pytest.approx(
            expected_se, rel=0.35
        )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(models.bootstrap_roas_intervals(spark, large), result)


def test_budget_reallocation_equalizes_marginal_returns(spark):
    scales = {"A": 10.0, "B": 11.0, "star": 100.0, "flop": 0.1}
    rows = [
        (channel, f"2024-01-{day:02}", float(day), 1.0, scale * day**0.5)
        for channel, scale in scales.items()
        for day in range(1, 13)
    ]
    rows_without_curve = [
        ("new", "2024-01-01", 5.0, 1.0, 50.0),
        ("unpaid", "2024-01-01", 0.0, 1.0, 9.0),
    ]
    report = frame(spark, REPORT, rows + rows_without_curve)
    expected_curves = [(name, 12, scale, 0.5, 1.0) for name, scale in scales.items()]
    assert_same_rows(budget.spend_response_curves(report), expected_curves)

    plan = budget.budget_reallocation(report).collect()
    spend_ratios = {
        row.channel_name: row.proposed_spend / row.current_spend for row in plan
    }
    assert spend_ratios == pytest.approx(
        {"A": 200 / 221, "B": 242 / 221, "star": 1.3, "flop": 0.7, "new": 1}
    )
    assert sum(row.expected_revenue for row in plan) > sum(
        row.current_revenue for row in plan
    )


def test_budget_reallocation_reports_fitted_and_clipped_elasticities_for_many_channels(
    spark,
):
    slopes = {f"channel{i}": i / 500 - 1 for i in range(1200)}
    rows = [
        (name, f"2024-01-{n:02}", float(n), 1.0, n**slope)
        for name, slope in slopes.items()
        for n in range(1, 13)
    ]
    plan = budget.budget_reallocation(
        frame(spark, REPORT, rows), elasticity_range=(0.1, 0.8)
    ).collect()
    assert_same_rows(
        [row[:3] for row in plan],
        [(name, fit, min(max(fit, 0.1), 0.8)) for name, fit in slopes.items()],
    )
    assert sum(row.proposed_spend for row in plan) == pytest.approx(
        sum(row.current_spend for row in plan), rel=1e-12
    )


def test_surrogate_learns_per_channel_effects_at_high_cardinality(spark):
    users = [f"{i}-{repeat}" for i in range(700) for repeat in range(4)]
    shares = {"strong": 0.9, "weak": 0.1}
    session_specs = [
        (f"{random.Random(user + kind).random()}", user, kind)
        for user in users
        for kind in shares
    ]
    rows = [
        session(session_id, user, channel=kind + user[:-2])
        for session_id, user, kind in session_specs
    ]
    sessions = frame(spark, SESSIONS, rows)
    conversions = frame(spark, CONVERSIONS, [order(u, u) for u in users])
    credit = [
        (user, session_id, shares[kind]) for session_id, user, kind in session_specs
    ]
    model = surrogate.fit_surrogate(sessions, conversions, frame(spark, CREDIT, credit))
    assert_same_rows(
        surrogate.predict_credit(model, sessions, conversions), credit, tolerance=0.1
    )


def test_frequent_user_sessions_have_distinct_features(spark):
    sessions = [
        session(f"s{n}", time=f"{n // 60:02}:{n % 60:02}:00", channel=f"channel{n % 2}")
        for n in range(600)
    ]
    features = propensity.build_session_features(
        frame(spark, SESSIONS, sessions), frame(spark, CONVERSIONS, [])
    )
    latest = features.where("session_id IN ('s598', 's599')").collect()
    assert (
        sorted(row.channel for row in latest) == ["channel0", "channel1"]
        and latest[0].slots != latest[1].slots
    )


def test_surrogate_outperforms_equal_split_on_holdout_orders(spark, large):
    scored = models.learn_scorer_surrogate(spark, large).toPandas()
    by_journey = scored.groupby("conv_id").predicted_ihc
    holdout_keys = fetch_sql_rows(
        large,
        "-- uses: touches\nSELECT conv_id, session_id FROM touches WHERE conv_date >= '2024-03-01'",
    )
    assert sorted(zip(scored.conv_id, scored.session_id)) == sorted(holdout_keys)
    assert np.allclose(by_journey.sum(), 1) and scored.predicted_ihc.min() >= 0
    baseline_mae = (1 / by_journey.transform("size") - scored.stored_ihc).abs().mean()
    assert (
        scored.predicted_ihc - scored.stored_ihc
    ).abs().mean() <= 0.45 * baseline_mae


@pytest.mark.usefixtures("tiny_tasks")
def test_holdout_credit_does_not_leak_into_saved_surrogate(spark, awkward, tmp_path):
    sessions, conversions, credit = read_tables(
        spark, awkward, SESSIONS, CONVERSIONS, CREDIT
    )
    holdout = conversions.where("conv_date >= '2024-02-08'")
    scored = surrogate.learn_scorer_surrogate(
        sessions, conversions, credit, "2024-02-08", f"{tmp_path}/full"
    )
    surrogate.fit_surrogate(
        sessions, conversions, credit.join(holdout, "conv_id", "left_anti")
    ).save(f"{tmp_path}/blind")
    train_only_model = PipelineModel.load(f"{tmp_path}/blind")
    assert (tmp_path / "full" / "metadata").exists()
    assert_same_rows(
        scored.drop("stored_ihc"),
        surrogate.predict_credit(train_only_model, sessions, holdout),
        tolerance=1e-6,
    )
    assert surrogate.predict_credit(
        train_only_model, sessions, holdout.limit(0)
    ).isEmpty()


def test_propensity_model_meets_auc_and_calibration_thresholds(spark, large):
    result = models.learn_conversion_propensity(spark, large).toPandas()
    query = """-- uses: touches
        SELECT session_id, session_id IN (SELECT session_id FROM touches WHERE time_to_conv <= 24)
        FROM timed_sessions WHERE session_datetime >= '2024-03-01'"""
    assert sorted(zip(result.session_id, result.converted)) == sorted(
        fetch_sql_rows(large, query)
    )
    positives = result.converted.sum()
    rank_sum = result.probability.rank()[result.converted].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / positives / (
        len(result) - positives
    ) >= 0.75
    assert result.probability.between(0, 1).all()
    assert 0.85 <= result.probability.mean() / result.converted.mean() <= 1.15


def test_session_features_exclude_same_second_and_future_events(spark):
    def get_features(sessions, orders):
        features = propensity.build_session_features(
            frame(spark, SESSIONS, sessions), frame(spark, CONVERSIONS, orders)
        )
        return (
            features.where("session_id = 's5'").select(*propensity.FEATURES).collect()
        )

    sessions = [session("s1", time="07:00:00", flags=(1, 1, 0)), session("s5")]
    orders = [order("c1", time="08:00:00")]
    excluded = [
        session("s4", flags=(1, 1, 1)),
        session("s6"),
        session("s7", time="11:00:00"),
    ]
    assert get_features(sessions, orders) == get_features(
        sessions + excluded, [*orders, order("c2", time="10:00:00")]
    )
    assert get_features(sessions, orders) != get_features(sessions[1:], [])


def test_imputed_costs_outperform_channel_median(spark, large):
    result = models.impute_missing_costs(spark, large).toPandas()
    query = """SELECT channel_name, median(cost) FILTER (event_time NOT LIKE '%0'),
                          count(*) FILTER (cost IS NULL OR event_time LIKE '%0')
                   FROM session_sources JOIN session_costs USING (session_id) GROUP BY ALL"""
    stats = fetch_sql_rows(large, query)
    holdout = result[result.role == "holdout"]
    baseline_mae = (
        (
            holdout.channel_name.map({name: median for name, median, _ in stats})
            - holdout.cost
        )
        .abs()
        .mean()
    )
    assert len(result) == sum(num_to_impute for _, _, num_to_impute in stats)
    assert (
        (result.role == "missing") == result.cost.isna()
    ).all() and result.predicted_cost.between(0, 1e6).all()
    assert (holdout.predicted_cost - holdout.cost).abs().mean() <= 0.8 * baseline_mae


def test_holdout_costs_do_not_leak_into_estimates(spark, awkward):
    sessions, stored_costs = read_tables(spark, awkward, SESSIONS, COSTS)
    sessions = sessions.withColumn(
        "channel_name", expr("IF(event_time = '02:30:00', 'unseen', channel_name)")
    )
    perturbed_costs = stored_costs.join(sessions, "session_id").withColumn(
        "cost", expr(f"IF({costs.HOLDOUT_CONDITION}, cost + 99, cost)")
    )
    estimates = [
        costs.impute_missing_costs(sessions, input_costs.select(*COSTS.columns))
        .drop("cost")
        .collect()
        for input_costs in (stored_costs, perturbed_costs)
    ]
    assert all(0 <= row.predicted_cost < 10 for row in estimates[0])
    assert_same_rows(*estimates)


@pytest.mark.parametrize("data", ["small", "large"])
def test_clustering_has_low_inertia_and_assigns_journeys_to_nearest_centroid(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    rows = models.journey_segments(spark, folder).collect()
    query = """-- uses: touches
        SELECT conv_id, count(*), max(time_to_conv), avg(if(cost > 0, 1, 0)), avg(if(impression_interaction <> 0, 1, 0))
        FROM touches LEFT JOIN session_costs USING (session_id) GROUP BY conv_id"""
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(folder, query))

    points = np.array(
        [
            (
                math.log(row.touches),
                math.log1p(row.hours),
                row.paid_share,
                row.view_share,
            )
            for row in rows
        ]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.segment for row in rows]
    )
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.42 * (points**2).sum()


def test_fewer_journeys_than_segments(spark):
    result = segments.cluster_journeys(
        *(frame(spark, table, SAMPLE_TABLES[table]) for table in INPUT_TABLES)
    )
    assert sorted(row.segment for row in result.collect()) == [0, 1]


def test_forecast_outperforms_seasonal_naive_baseline(spark, large):
    query = "-- uses: touches\nSELECT channel_name, conv_day, sum(1 / length) FROM touches GROUP BY ALL"
    orders = Counter(
        {
            (channel, day.toordinal()): count
            for channel, day, count in fetch_sql_rows(large, query)
        }
    )
    rows = models.forecast_channel_orders(spark, large).collect()
    assert {row.date.day for row in rows} == set(range(25, 32)) and min(
        row.forecast for row in rows
    ) >= 0
    assert all(
        row.actual == pytest.approx(orders[row.channel_name, row.date.toordinal()])
        for row in rows
    )
    baseline_error = sum(
        abs(row.actual - orders[row.channel_name, row.date.toordinal() - 7])
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= baseline_error


def test_holdout_week_does_not_leak_into_forecast(spark, awkward):
    sessions, conversions = read_tables(spark, awkward, SESSIONS, CONVERSIONS)
    with_holdout, without_holdout = (
        forecast.forecast_channel_orders(sessions, orders, "2024-01-01", "2024-02-08")
        .drop("actual")
        .collect()
        for orders in (conversions, conversions.where("conv_date <= '2024-02-08'"))
    )
    assert with_holdout
    assert_same_rows(with_holdout, without_holdout)
