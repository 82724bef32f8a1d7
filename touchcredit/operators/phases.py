"""The built-in attribution model, with initializer, holder and closer (IHC) phases.

Each phase splits one unit of credit among a journey's touches. A rule can then redistribute shares
from channels that only bring users back, such as direct visits, to other touches. A touch's credit,
`ihc`, is the weighted average of its three shares, so every journey's credit sums to 1.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from touchcredit.functions.metrics import credited_revenue
from touchcredit.operators.journeys import POSITION_MEASURES, group_journey_touches
from touchcredit.operators.ordered import (
    Measure,
    OrderedGroups,
    greatest,
    running_sum,
    total,
)
from touchcredit.tables import ENGAGEMENT_FLAGS

# A touch's weight in each phase, before normalising by the journey total. `attention` weights a
# click twice as much as an ad impression.
INTERACTION_WEIGHT = "IF(impression_interaction <> 0, 1D, 2D)"
PHASE_WEIGHTS = {
    "initializer": "attention * greatest(0, 4 - position)",
    "holder": "IF(holder_engagement <> 0 OR NOT any_holder, attention, 0)",
    "closer": "IF(closer_engagement <> 0 OR position = length, attention * position, 0)",
}
PHASES = tuple(PHASE_WEIGHTS)


class Direction(StrEnum):
    """The position of receivers in the journey relative to their donor. Values match the scoring protocol."""

    EARLIER = "earlier_sessions_only"
    ANY = "any_session"
    LATER = "later_sessions_only"

    @property
    def opposite(self) -> Direction:
        return {
            Direction.EARLIER: Direction.LATER,
            Direction.LATER: Direction.EARLIER,
        }.get(self, self)


@dataclass(frozen=True)
class Rule:
    """A rule that redistributes credit from donors: touches whose channel exactly matches one of `labels`.

    A donor's entire share is split equally among the non-donor touches in `direction` that have a
    share of at least `receive_threshold`. If there are none, the donor keeps its share.
    """

    direction: Direction
    receive_threshold: float
    labels: Sequence[str]

    def __post_init__(self) -> None:
        object.__setattr__(self, "direction", Direction(self.direction))
        if not 0 <= self.receive_threshold <= 1:
            raise ValueError(
                f"receive_threshold must be from 0 to 1, not {self.receive_threshold}"
            )
        if isinstance(self.labels, str):
            raise ValueError(
                "labels must be a sequence of channel names, not one string"
            )
        object.__setattr__(self, "labels", tuple(self.labels))


# The default redistribution rules, used by the built-in model and sent to external scorers.
DEFAULT_RULES = {
    "initializer": Rule(Direction.EARLIER, 0, ("Direct", "Email_Newsletter")),
    "holder": Rule(Direction.ANY, 0, ("Direct", "Email_Newsletter")),
    "closer": Rule(Direction.LATER, 0.1, ("SEO - Brand",)),
}


@dataclass(frozen=True)
class PhaseModel:
    """An attribution model defined by per-phase redistribution rules and relative phase weights."""

    rules: Mapping[str, Rule] = field(default_factory=DEFAULT_RULES.copy)
    weights: tuple[float, float, float] = (1, 1, 1)

    def __post_init__(self) -> None:
        if unknown_phases := set(self.rules) - set(PHASES):
            raise ValueError(f"unknown phase(s): {', '.join(sorted(unknown_phases))}")
        if (
            len(self.weights) != len(PHASES)
            or min(self.weights) < 0
            or not 0 < sum(self.weights) < math.inf
        ):
            raise ValueError("weights must be three non-negative numbers, not all 0")

    def score(
        self, sessions: DataFrame, conversions: DataFrame, *columns: str
    ) -> OrderedGroups:
        """Return all touches with their `<phase>` and `<phase>_after` shares, `ihc` and the given columns."""
        shares = compute_phase_shares(sessions, conversions, "channel_name", *columns)
        passthrough = {
            f"{phase}_after": phase for phase in PHASES if phase not in self.rules
        }
        return (
            redistribute(shares, self.rules)
            .with_columns(**passthrough)
            .with_columns(ihc=self._blend())
        )

    def credit(self, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
        """Return one credit row per touch."""
        return (
            self.score(sessions, conversions)
            .rows()
            .select("conv_id", "session_id", "ihc")
        )

    def placed_credit(self, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
        """Return per-touch credit with `ihc_revenue` and the report dimensions `channel_name` and `date`."""
        scored = self.score(sessions, conversions, "event_date", "revenue")
        enriched = scored.with_columns(
            date="event_date", ihc_revenue=credited_revenue()
        ).rows()
        return enriched.select(
            "conv_id", "session_id", "ihc", "channel_name", "date", "ihc_revenue"
        )

    def _blend(self) -> Column:
        terms = [
            f"{float(weight)}D * {phase}_after"
            for phase, weight in zip(PHASES, self.weights)
        ]
        return expr(" + ".join(terms)) / float(sum(self.weights))


DEFAULT_MODEL = PhaseModel()


def compute_phase_shares(
    sessions: DataFrame, conversions: DataFrame, *columns: str
) -> OrderedGroups:
    """Return all touches with their `position`, their journey's `length` and one share column per phase."""
    return (
        group_journey_touches(sessions, conversions, *ENGAGEMENT_FLAGS, *columns)
        .measure(
            **POSITION_MEASURES,
            any_holder=greatest("coalesce(holder_engagement <> 0, false)"),
        )
        .with_columns(attention=INTERACTION_WEIGHT)
        .measure(
            **{
                f"{phase}_total": total(weight)
                for phase, weight in PHASE_WEIGHTS.items()
            }
        )
        .with_columns(
            **{
                phase: f"{weight} / {phase}_total"
                for phase, weight in PHASE_WEIGHTS.items()
            }
        )
    )


def redistribute(shares: OrderedGroups, rules: Mapping[str, Rule]) -> OrderedGroups:
    """Apply each rule to the share column named by its key, adding `<key>_donor` and `<key>_after`.

    Two window passes avoid joining donors to receivers. The first counts each donor's eligible
    receivers, and the second sums each receiver's transfers from donors in the opposite direction.
    """
    if not rules:
        return shares
    role_flags = {}
    receiver_measures = {}
    transfer_exprs = {}
    transfer_measures = {}
    adjusted_shares = {}
    for share_col, rule in rules.items():
        is_donor = coalesce(col("channel_name").isin(*rule.labels), lit(False))
        role_flags[f"{share_col}_donor"] = is_donor
        role_flags[f"{share_col}_receiver"] = (
            ~is_donor & (col(share_col) >= rule.receive_threshold)
        ).cast("int")

        measures, receiver_count = _sum_in_direction(
            rule.direction, f"{share_col}_receiver"
        )
        receiver_measures |= measures
        can_transfer = f"{share_col}_donor AND {receiver_count} > 0"
        transfer_exprs[f"{share_col}_gift"] = (
            f"IF({can_transfer}, {share_col} / {receiver_count}, 0)"
        )

        measures, received_share = _sum_in_direction(
            rule.direction.opposite, f"{share_col}_gift"
        )
        transfer_measures |= measures
        adjusted_shares[f"{share_col}_after"] = (
            f"IF({can_transfer}, 0, {share_col} + {share_col}_receiver * {received_share})"
        )
    return (
        shares.with_columns(**role_flags)
        .measure(**receiver_measures)
        .with_columns(**transfer_exprs)
        .measure(**transfer_measures)
        .with_columns(**adjusted_shares)
    )


def _sum_in_direction(
    direction: Direction, column: str
) -> tuple[dict[str, Measure], str]:
    """Return the measures and SQL that sum `column` in `direction`, assuming the current row's value is 0."""
    running_col = f"{column}_so_far"
    total_col = f"{column}_overall"
    if direction is Direction.EARLIER:
        return {running_col: running_sum(column)}, running_col
    if direction is Direction.ANY:
        return {total_col: total(column)}, total_col
    # Subtract the running sum from the total to avoid a second sort in reverse order.
    return {
        running_col: running_sum(column),
        total_col: total(column),
    }, f"greatest({total_col} - {running_col}, 0)"
