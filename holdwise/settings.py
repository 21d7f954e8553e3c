"""Parameters of the cost models and the training setup, as frozen dataclasses."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GridCosts:
    """Settings of the grid cost model: candidate holds and the two unit costs."""

    hold_options: tuple[int, ...] = tuple(range(16))
    delay_cost_per_min: float = 100.0
    disruption_cost: float = 5000.0
    hold_penalty_per_min2: float = 20.0

    def __post_init__(self):
        holds = tuple(int(h) for h in self.hold_options)
        if not holds or holds[0] != 0:
            raise ValueError("hold options must start at 0 (the no-hold baseline)")
        if any(b <= a for a, b in zip(holds, holds[1:])):
            raise ValueError("hold options must be strictly ascending")
        object.__setattr__(self, "hold_options", holds)


# The grid settings used by the training run and its sweep.
TRAINING_RUN = GridCosts(hold_options=(0, 5, 10, 15), delay_cost_per_min=100.0, disruption_cost=3000.0)
REQUEST_DEFAULT = GridCosts(hold_options=tuple(range(16)), delay_cost_per_min=100.0, disruption_cost=3000.0)


@dataclass(frozen=True)
class GridWeights:
    """Weights of the grid severity multiplier and the grid hold effectiveness."""

    severity_base: float = 1.0
    per_leg: float = 0.10
    per_flight_hour: float = 0.03
    per_leg_per_day: float = 0.10
    per_layover_hour: float = 0.03
    odd_hour: float = 0.10
    odd_hour_early: float = 6.0
    odd_hour_late: float = 20.0
    many_legs: float = 0.30
    many_legs_min: float = 4.0
    beta_base: float = 0.015
    beta_step: float = 0.005
    beta_legs_min: float = 3.0
    beta_legs_per_day_min: float = 3.0


@dataclass(frozen=True)
class BinaryWeights:
    """Weights of the additive severity score and hold effectiveness of the fixed-hold model."""

    base: float = 10.0
    floor: float = 1.0
    legs: float = 2.0
    blocked_hours: float = 1.2
    spoiled_hours: float = 2.0
    flight_hours: float = 0.8
    legs_per_day: float = 1.5
    duty_days: float = 1.0
    calendar_days: float = 0.8
    deadhead: float = 3.0
    layover: float = 1.5
    many_legs_flag: float = 2.5
    early_start: float = 2.0
    late_start: float = 2.0
    beta_base: float = 0.06
    beta_legs: float = 0.01
    beta_blocked: float = 0.01
    beta_legs_per_day: float = 0.01
    beta_spoiled: float = 0.015
    beta_early: float = 0.005


@dataclass(frozen=True)
class FixedHold:
    """The fixed-hold decision: one hold length and its cost per minute."""

    hold_minutes: float = 5.0
    cost_per_min: float = 1.0


@dataclass(frozen=True)
class FlatCosts:
    """Baseline costs when holding does not change the risk."""

    hold_options: tuple[int, ...] = (0, 3, 5, 10)
    disruption_cost: float = 5000.0
    delay_cost_per_min: float = 100.0


@dataclass(frozen=True)
class RequestDefaults:
    """Settings applied to a hold request that leaves them null."""

    delay_cost_per_min: float = 100.0
    disruption_cost: float = 3000.0
    max_hold: int = 15


@dataclass(frozen=True)
class TrainingSetup:
    """Chronological split and model settings of the training run."""

    test_size: float = 0.2
    threshold: float = 0.5
    logistic_max_iter: int = 1000
    logistic_tol: float = 1e-13
    # Columns besides those of the longest category, up to which Newton's method is used.
    newton_max_columns: int = 1500
    forest_trees: int = 300
    forest_min_leaf: int = 5
    forest_max_depth: int = 12
    forest_seed: int = 42
    forest_max_bins: int = 32
    # Memory for per-node split statistics: more lets one data pass grow more nodes.
    forest_max_memory_mb: int = 1024
    boosted_trees: int = 60
    boosted_max_depth: int = 4
    boosted_step: float = 0.15
    boosted_min_leaf: int = 20
    boosted_seed: int = 42
    # A category's rate of label 1 is mixed with the overall rate as if that came from so many rows.
    boosted_smoothing: float = 100.0
    sweep_prefixes: tuple[str, ...] = field(default=("sweep_", "stress_"))


DEFAULT_SETUP = TrainingSetup()
