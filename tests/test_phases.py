from fractions import Fraction

import pytest

from tests.builders import SAMPLE_TABLES, frame, order, session
from tests.comparison import assert_same_rows, load_journeys
from touchcredit.operators.phases import PHASES, Direction, PhaseModel, Rule
from touchcredit.sources.inputs import read_tables
from touchcredit.tables import CONVERSIONS, SESSIONS


def compute_journey_credit(spark, touches, model=PhaseModel()):
    """Return per-touch credit for one journey, given (channel, (holder, closer, impression)) tuples."""
    sessions = [
        session(f"s{i:02}", channel=channel, flags=flags)
        for i, (channel, flags) in enumerate(touches)
    ]
    credit = model.credit(
        frame(spark, SESSIONS, sessions), frame(spark, CONVERSIONS, [order("c1")])
    )
    return [row.ihc for row in sorted(credit.collect())]


def test_applies_all_three_redistribution_rules(spark):
    touches = [
        ("Display", (0, 0, 1)),
        ("Direct", (1, 0, 0)),
        ("SEO - Brand", (1, 1, 0)),
        ("Paid Search", (0, 1, 0)),
    ]
    assert compute_journey_credit(
        spark, touches, PhaseModel(rules={})
    ) == pytest.approx([0.1111, 0.3148, 0.3836, 0.1905], abs=5e-5)
    assert compute_journey_credit(spark, touches) == pytest.approx(
        [0.3148, 0, 0.2963, 0.3889], abs=5e-5
    )


def test_donors_without_receivers_keep_their_shares(spark):
    assert compute_journey_credit(spark, [("Direct", (0, 0, 0))] * 2) == pytest.approx(
        [11 / 30, 19 / 30]
    )


def test_single_touch_gets_full_credit(spark):
    credit = PhaseModel().credit(
        *(
            frame(spark, table, SAMPLE_TABLES[table])
            for table in (SESSIONS, CONVERSIONS)
        )
    )
    assert_same_rows(
        credit, [("c1", "s1", 8 / 15), ("c1", "s2", 7 / 15), ("c2", "s3", 1.0)]
    )


def test_receive_threshold_is_inclusive(spark):
    touches = [
        ("SEO - Brand", (0, 1, 0)),
        ("A", (0, 1, 1)),
        ("B", (0, 1, 0)),
        ("C", (0, 0, 0)),
        ("D", (0, 0, 0)),
    ]
    closer_credit = compute_journey_credit(
        spark, touches, PhaseModel(weights=(0, 0, 1))
    )
    assert closer_credit == pytest.approx(
        [0, 0.1 + 0.1 / 3, 0.3 + 0.1 / 3, 0, 0.5 + 0.1 / 3]
    )


def compute_exact_shares(journey, phase, rule):
    """Return one phase's shares as exact fractions, splitting each donor's share evenly among its receivers."""
    weights = []
    for position, touch in enumerate(journey, 1):
        base_weights = {
            "initializer": max(0, 4 - position),
            "holder": bool(touch.holder_engagement)
            or not any(other.holder_engagement for other in journey),
            "closer": position
            * (bool(touch.closer_engagement) or position == len(journey)),
        }
        weights.append(base_weights[phase] * (1 if touch.impression_interaction else 2))
    shares_before = [Fraction(weight, sum(weights)) for weight in weights]
    donors = [i for i, touch in enumerate(journey) if touch.channel_name in rule.labels]
    threshold = Fraction(str(rule.receive_threshold))
    eligible = [
        i
        for i, share in enumerate(shares_before)
        if i not in donors and share >= threshold
    ]

    shares_after = list(shares_before)
    for donor in donors:
        receiver_ranges = {
            Direction.EARLIER: range(donor),
            Direction.LATER: range(donor, len(journey)),
        }
        receivers = [
            i for i in eligible if i in receiver_ranges.get(rule.direction, eligible)
        ]
        for receiver in receivers:
            shares_after[receiver] += shares_before[donor] / len(receivers)
            shares_after[donor] = 0
    return shares_after


@pytest.mark.usefixtures("tiny_tasks")
def test_custom_rules_and_weights_match_exact_arithmetic(spark, awkward):
    rules = {
        "initializer": Rule(Direction.LATER, 0.2, ("Paid", "")),
        "holder": Rule(Direction.EARLIER, 0.02, ("Video", 'a "b", c\\')),
        "closer": Rule(Direction.ANY, 0.01, ("Direct", "Paid")),
    }
    weights = (5, 2, 3)
    expected = []
    for conv_id, journey in load_journeys(awkward).items():
        for touch, *shares in zip(
            journey,
            *(compute_exact_shares(journey, phase, rules[phase]) for phase in PHASES),
        ):
            weighted_share = sum(
                weight * share for weight, share in zip(weights, shares)
            ) / sum(weights)
            expected.append((conv_id, touch.session_id, float(weighted_share)))
    assert_same_rows(
        PhaseModel(rules, weights).credit(
            *read_tables(spark, awkward, SESSIONS, CONVERSIONS)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Rule("sideways", 0, ()),
        lambda: Rule(Direction.ANY, 1.5, ()),
        lambda: Rule(Direction.ANY, 0, "Direct"),
        lambda: PhaseModel(weights=(0, 0, 0)),
        lambda: PhaseModel(weights=(1, -1, 1)),
        lambda: PhaseModel({"opener": Rule(Direction.ANY, 0, ())}),
    ],
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError):
        build()
