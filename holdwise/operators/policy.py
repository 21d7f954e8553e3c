"""Decision operators: price each candidate hold and pick one per sequence.

Four cost models live here, kept apart on purpose:

* grid     – cost per hold option with a table-wide median term (decision table, sweep);
* binary   – cost with and without one fixed hold (binary decision table);
* flat     – baseline where holding never lowers the risk;
* scenario – a hold / no-hold label for what-if cost cases.

All of them are projections over the scored rows.  The only data-dependent constant is
the grid median, computed exactly by a distributed selection and joined back as a
one-row broadcast.  Sweeps over several cost cases explode a small, size-checked cases
table instead of re-running the plan per case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions import costs as C
from holdwise.functions.features import coerce_double
from holdwise.operators.stats import exact_quantiles
from holdwise.settings import (
    BinaryWeights,
    FixedHold,
    FlatCosts,
    GridCosts,
    GridWeights,
)

SHORT_LEG = "MIN_FLYTIME_PER_LEG"


def hold_name(h) -> str:
    """Name suffix of a hold length: ``5`` for 5 minutes, ``2_5`` for 2.5."""
    s = f"{h:g}" if isinstance(h, float) else str(h)
    return s.replace(".", "_").replace("-", "m")


def with_grid_severity(df: DataFrame, weights: GridWeights = GridWeights(), hour: str = "seq_start_hour") -> DataFrame:
    hour_col = F.col(hour) if hour in df.columns else F.lit(None).cast("double")
    return df.withColumn("severity_proxy", C.grid_severity(weights, hour_col))


def short_leg_median(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``_m_median`` per group: exact median of ``MIN_FLYTIME_PER_LEG`` (null, NaN as 0)."""
    groups = list(groups)
    m = df.select(*groups, coerce_double(SHORT_LEG, 0.0).alias("_m"))
    return exact_quantiles(m, groups, "_m", {"_m_median": 0.5}).select(*groups, "_m_median")


def short_leg_median_approx(df: DataFrame, groups: Sequence[str] = (), accuracy: int = 100_000) -> DataFrame:
    """``_m_median`` per group from a sketch with bounded memory per task.

    The value is an actual value whose rank is within ``1/accuracy`` of the row count
    of the exact median's rank.
    """
    m = coerce_double(SHORT_LEG, 0.0)
    return df.groupBy(*groups).agg(F.percentile_approx(m, 0.5, accuracy).alias("_m_median"))


def with_grid_beta(
    df: DataFrame,
    weights: GridWeights = GridWeights(),
    median: DataFrame | None = None,
    approximate: bool = False,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``beta_proxy``; the short-leg term compares each row with its table's median.

    ``median`` may supply the median table (``_m_median`` per ``groups``); by default
    it is computed over ``df``, one median per group.  Without a
    ``MIN_FLYTIME_PER_LEG`` column the term is left out.  The ungrouped median is one
    row and is broadcast; a per-group table is joined on the group keys.
    """
    groups = list(groups)
    if SHORT_LEG not in df.columns:
        return df.withColumn("beta_proxy", C.grid_beta(weights, None))
    if median is None:
        median = (
            short_leg_median_approx(df, groups) if approximate else short_leg_median(df, groups)
        )
    joined = df.join(median, groups) if groups else df.crossJoin(F.broadcast(median))
    short = C.flag(coerce_double(SHORT_LEG, 0.0) <= F.col("_m_median"))
    return joined.withColumn("beta_proxy", C.grid_beta(weights, short))


def cost_columns(costs: GridCosts, p: str = "predicted_risk") -> dict[str, Column]:
    """One ``cost_hold_<h>`` column per hold option."""
    out = {}
    for h in costs.hold_options:
        out[f"cost_hold_{hold_name(h)}"] = C.grid_cost(
            F.col(p),
            F.col("beta_proxy"),
            F.col("severity_proxy"),
            F.lit(h),
            F.lit(float(costs.delay_cost_per_min)),
            F.lit(float(costs.disruption_cost)),
            costs.hold_penalty_per_min2,
        )
    return out


def best_of(cost_cols: Sequence[str], holds: Sequence) -> Column:
    """Struct (cost, i, hold) of the cheapest option; earlier options win ties."""
    items = F.array(
        *[F.struct(F.col(c).alias("cost"), F.lit(h).alias("hold")) for c, h in zip(cost_cols, holds)]
    )
    return C.cheapest(items)


def with_best_hold(df: DataFrame, holds: Sequence, p: str = "predicted_risk") -> DataFrame:
    """Add the recommended hold, its cost, the no-hold cost and the saving over not holding."""
    cols = [f"cost_hold_{hold_name(h)}" for h in holds]
    best = best_of(cols, holds)
    known = F.col(p).isNotNull()
    return df.withColumns(
        {
            "recommended_hold": F.when(known, best["hold"]).cast("int"),
            "recommended_cost": F.when(known, best["cost"]),
            "cost_no_hold": F.col(cols[0]),
        }
    ).withColumn("expected_benefit_vs_no_hold", F.col("cost_no_hold") - F.col("recommended_cost"))


def decision_table(
    scored: DataFrame,
    costs: GridCosts,
    p: str = "p_spoilage",
    weights: GridWeights = GridWeights(),
    median: DataFrame | None = None,
    keep: Sequence[str] = ("SEQ_ID",),
    groups: Sequence[str] = (),
) -> DataFrame:
    """Grid decision table over scored rows (beta median per ``groups``, default whole table).

    Columns: ``keep``, predicted_risk, severity_proxy, beta_proxy, one cost column per
    hold, recommended_hold, recommended_cost, cost_no_hold, expected_benefit_vs_no_hold.
    """
    base = scored.withColumn("predicted_risk", F.col(p).cast("double"))
    base = with_grid_beta(with_grid_severity(base, weights), weights, median, groups=groups)
    priced = base.withColumns(cost_columns(costs))
    decided = with_best_hold(priced, costs.hold_options)
    cost_cols = [f"cost_hold_{hold_name(h)}" for h in costs.hold_options]
    return decided.select(
        *keep,
        "predicted_risk",
        "severity_proxy",
        "beta_proxy",
        *cost_cols,
        "recommended_hold",
        "recommended_cost",
        "cost_no_hold",
        "expected_benefit_vs_no_hold",
    )


def risk_after_hold_long(scored: DataFrame, holds: Sequence[int], p: str = "p_spoilage", weights: GridWeights = GridWeights()) -> DataFrame:
    """One row per (sequence, hold): ``risk_after_hold = p * exp(-beta * h)``."""
    base = with_grid_beta(scored, weights)
    exploded = base.withColumn("hold", F.explode(F.array(*[F.lit(int(h)) for h in holds])))
    return exploded.select(
        "SEQ_ID",
        F.col("hold").cast("int").alias("hold"),
        "beta_proxy",
        C.risk_after_hold(F.col(p).cast("double"), F.col("beta_proxy"), F.col("hold").cast("double")).alias(
            "risk_after_hold"
        ),
    )


def cost_curve(
    scored: DataFrame,
    costs: GridCosts,
    p: str = "p_spoilage",
    weights: GridWeights = GridWeights(),
) -> DataFrame:
    """Long cost curve: one row per (sequence, hold) with ``is_optimal`` on the first cheapest hold."""
    base = scored.withColumn("predicted_risk", F.col(p).cast("double"))
    base = with_grid_beta(with_grid_severity(base, weights), weights)
    holds = F.array(*[F.lit(int(h)) for h in costs.hold_options])
    curve = F.transform(
        holds,
        lambda h: F.struct(
            h.alias("hold"),
            C.grid_cost(
                F.col("predicted_risk"),
                F.col("beta_proxy"),
                F.col("severity_proxy"),
                h,
                F.lit(float(costs.delay_cost_per_min)),
                F.lit(float(costs.disruption_cost)),
                costs.hold_penalty_per_min2,
            ).alias("cost"),
        ),
    )
    priced = base.select("SEQ_ID", curve.alias("_curve"))
    best = C.cheapest(F.transform("_curve", lambda x: F.struct(x["cost"].alias("cost"), x["hold"].alias("hold"))))
    priced = priced.withColumn("_best", best["hold"])
    return priced.select("SEQ_ID", "_best", F.inline("_curve")).select(
        "SEQ_ID",
        F.col("hold").cast("int").alias("hold"),
        "cost",
        F.coalesce(F.col("hold") == F.col("_best"), F.lit(False)).alias("is_optimal"),
    )


def cases_table(cases: DataFrame) -> DataFrame:
    """Cost cases, to be met by every scored row; Spark broadcasts them when they are few."""
    return cases


def sweep_decisions(
    scored: DataFrame,
    cases: DataFrame,
    p: str = "p_spoilage",
    weights: GridWeights = GridWeights(),
    penalty: float = GridCosts().hold_penalty_per_min2,
) -> DataFrame:
    """Apply the grid rules of every cost case to every scored row in one pass.

    ``cases`` needs ``disruption_cost``, ``delay_cost_per_min`` and ``hold_options``
    (ascending, starting at 0).  Severity and beta are computed once per row (beta with
    the median over ``scored``); the cases are a broadcast cross product.  Returns
    SEQ_ID, the case columns, recommended_hold, recommended_cost, cost_no_hold and
    expected_benefit_vs_no_hold.
    """
    base = scored.withColumn("predicted_risk", F.col(p).cast("double"))
    base = with_grid_beta(with_grid_severity(base, weights), weights)
    base = base.select("SEQ_ID", "predicted_risk", "severity_proxy", "beta_proxy")
    case_cols = [c for c in cases.columns]
    crossed = base.crossJoin(cases_table(cases))
    options = F.transform(
        "hold_options",
        lambda h: F.struct(
            C.grid_cost(
                F.col("predicted_risk"),
                F.col("beta_proxy"),
                F.col("severity_proxy"),
                h,
                F.col("delay_cost_per_min").cast("double"),
                F.col("disruption_cost").cast("double"),
                penalty,
            ).alias("cost"),
            h.alias("hold"),
        ),
    )
    priced = crossed.withColumn("_options", options)
    best = C.cheapest(F.col("_options"))
    known = F.col("predicted_risk").isNotNull()
    return priced.select(
        "SEQ_ID",
        *case_cols,
        F.when(known, best["hold"]).cast("int").alias("recommended_hold"),
        F.when(known, best["cost"]).alias("recommended_cost"),
        F.col("_options")[0]["cost"].alias("cost_no_hold"),
    ).withColumn("expected_benefit_vs_no_hold", F.col("cost_no_hold") - F.col("recommended_cost"))


def backtest(
    scored: DataFrame,
    cases: DataFrame,
    group: str = "model_name",
    fixed_hold: int = 5,
    p: str = "p_spoilage",
    y: str = "y_true",
    weights: GridWeights = GridWeights(),
    penalty: float = GridCosts().hold_penalty_per_min2,
) -> DataFrame:
    """What each hold policy would have cost, given what then happened.

    A hold's actual cost is its grid cost with the outcome in place of the predicted risk.
    Per case and ``group`` the policies are never holding, always holding ``fixed_hold``
    minutes, the recommended hold, and the hold that the outcome shows to be cheapest
    (perfect foresight); ``regret`` is a policy's mean cost over that of perfect foresight.
    Severity and beta are computed once per row, and one aggregate serves all cases.
    """
    base = with_grid_beta(with_grid_severity(scored, weights), weights, groups=[group])
    base = base.select(group, F.col(p).cast("double").alias("_p"), F.col(y).cast("double").alias("_y"), "severity_proxy", "beta_proxy")

    def cost(risk: str, hold: Column) -> Column:
        unit_costs = F.col("delay_cost_per_min").cast("double"), F.col("disruption_cost").cast("double")
        return C.grid_cost(F.col(risk), F.col("beta_proxy"), F.col("severity_proxy"), hold, *unit_costs, penalty)

    def best(risk: str) -> Column:
        return C.cheapest(F.transform("hold_options", lambda h: F.struct(cost(risk, h).alias("cost"), h.alias("hold"))))["hold"]

    holds = {
        "No Hold": F.lit(0), f"Always Hold {fixed_hold}": F.lit(fixed_hold),
        "Model Recommended": F.col("_advised"), "Perfect Foresight": F.col("_foreseen"),
    }
    crossed = base.crossJoin(cases.select("case_id", "delay_cost_per_min", "disruption_cost", "hold_options"))
    chosen = crossed.withColumns({"_advised": best("_p"), "_foreseen": best("_y")})
    means = []
    for i, hold in enumerate(holds.values()):
        means += [F.avg(hold.cast("double")).alias(f"_h{i}"), F.avg(cost("_y", hold)).alias(f"_c{i}")]
    wide = chosen.groupBy("case_id", group).agg(F.count(F.lit(1)).alias("n_rows"), *means)
    foreseen = F.col(f"_c{len(holds) - 1}")
    rows = [
        F.struct(
            F.lit(name).alias("policy"), F.col("n_rows"), F.col(f"_h{i}").alias("avg_hold"),
            F.col(f"_c{i}").alias("avg_actual_cost"), (F.col(f"_c{i}") - foreseen).alias("regret"),
        )
        for i, name in enumerate(holds)
    ]
    return wide.select("case_id", group, F.inline(F.array(*rows)))


# ---------------------------------------------------------------- binary model


def binary_proxies(df: DataFrame, weights: BinaryWeights = BinaryWeights()) -> DataFrame:
    """Add ``severity_proxy`` and ``beta_hold_effect`` of the fixed-hold model."""
    return df.withColumns(
        {"severity_proxy": C.binary_severity(weights), "beta_hold_effect": C.binary_beta(weights)}
    )


def binary_decision(
    scored: DataFrame,
    hold: FixedHold = FixedHold(),
    weights: BinaryWeights = BinaryWeights(),
    p: str = "p_spoilage",
) -> DataFrame:
    """Cost with and without one fixed hold, the benefit and a 0/1 recommendation.

    Column suffixes follow the hold length (``_5`` for a 5-minute hold).
    """
    sfx = hold_name(hold.hold_minutes if hold.hold_minutes != int(hold.hold_minutes) else int(hold.hold_minutes))
    h = F.lit(float(hold.hold_minutes))
    df = binary_proxies(scored, weights)
    pc = F.col(p).cast("double")
    sev = F.col("severity_proxy")
    p_hold = C.risk_after_hold(pc, F.col("beta_hold_effect"), h)
    df = df.withColumns(
        {
            f"p_spoilage_hold_{sfx}": p_hold,
            "expected_cost_no_hold": pc * sev,
        }
    )
    df = df.withColumn(
        f"expected_cost_hold_{sfx}", h * F.lit(float(hold.cost_per_min)) + F.col(f"p_spoilage_hold_{sfx}") * sev
    )
    df = df.withColumn(f"benefit_hold_{sfx}", F.col("expected_cost_no_hold") - F.col(f"expected_cost_hold_{sfx}"))
    return df.withColumn(
        f"recommend_hold_{sfx}", F.when(F.col(f"benefit_hold_{sfx}") > 0, 1).otherwise(0).cast("int")
    )


# ---------------------------------------------------------------- flat and scenario models


def flat_risk_costs(scored: DataFrame, costs: FlatCosts = FlatCosts(), p: str = "p_spoilage") -> DataFrame:
    """Costs ``disruption*p + delay*h`` per hold option and the cheapest hold."""
    pc = F.col(p).cast("double")
    cols = {}
    for h in costs.hold_options:
        cols[f"cost_hold_{hold_name(h)}"] = F.lit(float(costs.disruption_cost)) * pc + F.lit(
            float(costs.delay_cost_per_min)
        ) * F.lit(float(h))
    df = scored.withColumns(cols)
    best = best_of(list(cols), costs.hold_options)
    return df.select(
        "SEQ_ID", *cols, F.when(pc.isNotNull(), best["hold"]).cast("int").alias("best_hold")
    )


def scenario_actions(scenarios: DataFrame) -> DataFrame:
    """``HOLD`` when holding costs less than the expected disruption; ties give ``NO_HOLD``."""
    hold_cost = F.col("expected_delay_cost_if_hold").cast("double")
    no_hold_cost = F.col("predicted_spoilage_prob").cast("double") * F.col(
        "expected_disruption_cost_if_no_hold"
    ).cast("double")
    action = (
        F.when(hold_cost.isNull() | no_hold_cost.isNull(), F.lit(None).cast("string"))
        .when(hold_cost < no_hold_cost, F.lit("HOLD"))
        .otherwise(F.lit("NO_HOLD"))
    )
    return scenarios.select(
        "scenario_id", action.alias("action"), hold_cost.alias("hold_cost"), no_hold_cost.alias("no_hold_cost")
    )
