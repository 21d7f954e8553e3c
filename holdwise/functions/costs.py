"""Cost-model expressions: severity multipliers, hold effectiveness and expected costs.

Terms are added left to right in a fixed order, so results round the same way in every
engine that evaluates the same formula.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.functions.features import coerce_double, nan_to_null
from holdwise.settings import BinaryWeights, GridWeights


def _num(c: str | Column) -> Column:
    """A numeric input with null and NaN counted as 0."""
    return coerce_double(c, 0.0)


def flag(cond: Column) -> Column:
    """1.0 when the condition holds, else 0.0 (null counts as not holding)."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def add_terms(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def grid_severity(w: GridWeights = GridWeights(), hour: str | Column = "seq_start_hour") -> Column:
    """Grid cost multiplier from legs, flight time, legs per day, layover and start hour."""
    legs = _num("SEQ_TTL_LEGS")
    h = nan_to_null(F.col(hour).cast("double") if isinstance(hour, str) else hour.cast("double"))
    odd_hour = (h <= F.lit(w.odd_hour_early)) | (h >= F.lit(w.odd_hour_late))
    return add_terms(
        [
            F.lit(w.severity_base),
            F.lit(w.per_leg) * legs,
            F.lit(w.per_flight_hour) * _num("SEQ_TTL_FLTTIME"),
            F.lit(w.per_leg_per_day) * _num("MAX_LEGS_PER_DAY"),
            F.lit(w.per_layover_hour) * _num("LAYOVER"),
            F.lit(w.odd_hour) * flag(odd_hour),
            F.lit(w.many_legs) * flag(legs >= F.lit(w.many_legs_min)),
        ]
    )


def grid_beta(w: GridWeights = GridWeights(), short_legs: Column | None = None) -> Column:
    """Grid hold effectiveness; ``short_legs`` is the 0/1 median comparison (omitted if None)."""
    terms = [
        F.lit(w.beta_base),
        F.lit(w.beta_step) * flag(_num("SEQ_TTL_LEGS") >= F.lit(w.beta_legs_min)),
        F.lit(w.beta_step) * flag(_num("MAX_LEGS_PER_DAY") >= F.lit(w.beta_legs_per_day_min)),
    ]
    if short_legs is not None:
        terms.append(F.lit(w.beta_step) * short_legs)
    return add_terms(terms)


def risk_after_hold(p: Column, beta: Column, hold: Column) -> Column:
    """Risk after holding: ``p * exp(-beta * h)``."""
    return p * F.exp(-beta * hold)


def grid_cost(
    p: Column,
    beta: Column,
    severity: Column,
    hold: Column,
    delay_cost: Column,
    disruption_cost: Column,
    penalty: float = 20.0,
) -> Column:
    """``h*delay + p*exp(-beta*h)*disruption*severity + penalty*h*h``."""
    h = hold.cast("double")
    return (
        h * delay_cost
        + risk_after_hold(p, beta, h) * disruption_cost * severity
        + F.lit(float(penalty)) * h * h
    )


def cheapest(costs: Column) -> Column:
    """The first (cost, hold) struct with the least cost from an array of ``struct(cost, hold)``.

    Elements are compared by cost, then by their position in the array, so the earlier
    option wins a tie.
    """
    indexed = F.transform(costs, lambda x, i: F.struct(x["cost"].alias("cost"), i.alias("i"), x["hold"].alias("hold")))
    return F.array_min(indexed)


def binary_hour(hours: str = "SEQ_START_HRS") -> Column:
    """The raw start hour with null and NaN as -1."""
    return coerce_double(hours, -1.0)


def binary_severity(w: BinaryWeights = BinaryWeights(), hours: str = "SEQ_START_HRS") -> Column:
    """Additive severity of the fixed-hold model, floored at ``w.floor``."""
    hr = binary_hour(hours)
    score = add_terms(
        [
            F.lit(w.base),
            F.lit(w.legs) * _num("SEQ_TTL_LEGS"),
            F.lit(w.blocked_hours) * _num("TOTAL_BLOCKED_HRS"),
            F.lit(w.spoiled_hours) * _num("TOTAL_SPOILED_HRS"),
            F.lit(w.flight_hours) * _num("SEQ_TTL_FLTTIME"),
            F.lit(w.legs_per_day) * _num("MAX_LEGS_PER_DAY"),
            F.lit(w.duty_days) * _num("SEQ_DUTY_DAYS"),
            F.lit(w.calendar_days) * _num("SEQ_CAL_DAYS"),
            F.lit(w.deadhead) * flag(_num("IN_SEQ_DHD") > 0),
            F.lit(w.layover) * flag(_num("LAYOVER") > 0),
            F.lit(w.many_legs_flag) * flag(_num("MORETHAN2_321_LEGS") > 0),
            F.lit(w.early_start) * flag((hr >= 0) & (hr <= 6)),
            F.lit(w.late_start) * flag((hr >= 20) & (hr <= 23)),
        ]
    )
    return F.greatest(score, F.lit(w.floor))


def binary_beta(w: BinaryWeights = BinaryWeights(), hours: str = "SEQ_START_HRS") -> Column:
    """Hold effectiveness of the fixed-hold model from five rules."""
    hr = binary_hour(hours)
    return add_terms(
        [
            F.lit(w.beta_base),
            F.lit(w.beta_legs) * flag(_num("SEQ_TTL_LEGS") >= 3),
            F.lit(w.beta_blocked) * flag(_num("TOTAL_BLOCKED_HRS") >= 10),
            F.lit(w.beta_legs_per_day) * flag(_num("MAX_LEGS_PER_DAY") >= 3),
            F.lit(w.beta_spoiled) * flag(_num("TOTAL_SPOILED_HRS") > 0),
            F.lit(w.beta_early) * flag((hr >= 0) & (hr <= 6)),
        ]
    )
