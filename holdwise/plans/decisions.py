"""Decision jobs: grid decisions of the training run, sweeps, binary and baseline costs.

Each function takes the session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.operators import policy, reports
from holdwise.plans import inputs
from holdwise.plans.outputs import write_parquet
from holdwise.settings import GridCosts
from holdwise.sources import tables
from holdwise.sources.sinks import write_csv, write_json

GRID_MODEL = "logit_v1"
BINARY_MODEL = "forest_v1"


def _training_costs(spark: SparkSession, base: str) -> GridCosts:
    return inputs.cost_case(spark, base, "training_run")


def _grid_decisions(spark: SparkSession, base: str, keep=("SEQ_ID",)) -> DataFrame:
    scored = inputs.scored_test(spark, base, GRID_MODEL)
    return policy.decision_table(scored, _training_costs(spark, base), keep=keep)


def grid_severity(spark: SparkSession, base: str) -> DataFrame:
    return policy.with_grid_severity(inputs.modeling(spark, base)).select(S.SEQ_ID, "severity_proxy")


def grid_beta(spark: SparkSession, base: str) -> DataFrame:
    return policy.with_grid_beta(inputs.modeling(spark, base)).select(S.SEQ_ID, "beta_proxy")


def approx_beta_median(spark: SparkSession, base: str) -> DataFrame:
    """Grid beta with a sketch median (bounded memory on very large tables)."""
    rows = inputs.modeling(spark, base)
    median = policy.short_leg_median_approx(rows)
    out = policy.with_grid_beta(rows, median=median)
    return out.select(S.SEQ_ID, "beta_proxy", F.col("_m_median").alias("m_threshold"))


def risk_after_hold(spark: SparkSession, base: str) -> DataFrame:
    holds = _training_costs(spark, base).hold_options
    return policy.risk_after_hold_long(inputs.scored_test(spark, base, GRID_MODEL), holds)


def cost_grid(spark: SparkSession, base: str) -> DataFrame:
    costs = _training_costs(spark, base)
    cols = [f"cost_hold_{policy.hold_name(h)}" for h in costs.hold_options]
    return _grid_decisions(spark, base).select(S.SEQ_ID, *cols)


def best_hold(spark: SparkSession, base: str) -> DataFrame:
    return _grid_decisions(spark, base).select(
        S.SEQ_ID, "recommended_hold", "recommended_cost", "cost_no_hold", "expected_benefit_vs_no_hold"
    )


def decision_table(spark: SparkSession, base: str) -> DataFrame:
    """Grid decision table of the training run, written as a table."""
    return write_parquet(_grid_decisions(spark, base), "decision_table")


def cost_curve(spark: SparkSession, base: str) -> DataFrame:
    costs = inputs.cost_case(spark, base, "request_default")
    return policy.cost_curve(inputs.scored_test(spark, base, GRID_MODEL), costs)


def first_decisions(spark: SparkSession, base: str) -> DataFrame:
    costs = _training_costs(spark, base)
    cols = [f"cost_hold_{policy.hold_name(h)}" for h in costs.hold_options]
    table = _grid_decisions(spark, base, keep=(S.SEQ_ID, S.START_TS))
    return reports.first_decisions(
        table,
        [S.SEQ_ID, "predicted_risk", "severity_proxy", "beta_proxy", *cols, "recommended_hold", "expected_benefit_vs_no_hold"],
    )


def hold_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.hold_distribution(_grid_decisions(spark, base))


def policy_comparison(spark: SparkSession, base: str) -> DataFrame:
    return reports.policy_comparison(_grid_decisions(spark, base)).select("policy", "avg_expected_cost")


def policy_comparison_by_model(spark: SparkSession, base: str) -> DataFrame:
    """The three policies under each score source (beta median per model)."""
    rows = inputs.split_modeling(spark, base, columns=inputs.COST_INPUTS).where(F.col(S.SPLIT) == "test")
    from holdwise.operators.scores import attach_scores

    scored = attach_scores(rows, inputs.latest(spark, base))
    table = policy.decision_table(
        scored, _training_costs(spark, base), keep=(S.SEQ_ID, "model_name"), groups=["model_name"]
    )
    return reports.policy_comparison(table, groups=["model_name"]).select(
        "model_name", "policy", "n_rows", "avg_expected_cost"
    )


def hold_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """How often the training-run policy recommends holding, month by month."""
    return reports.hold_rate_by_month(_grid_decisions(spark, base, keep=(S.SEQ_ID, S.START_TS)))


def benefit_by_base(spark: SparkSession, base: str) -> DataFrame:
    return reports.benefit_by_base(_grid_decisions(spark, base, keep=(S.SEQ_ID, "BASE")))


def _sweep(spark: SparkSession, base: str):
    cases = inputs.sweep_cases(spark, base)
    holds = sorted(int(r[0]) for r in cases.select(F.explode("hold_options")).distinct().collect())
    scored = inputs.scored_test(spark, base, GRID_MODEL)
    sweep = policy.sweep_decisions(scored, cases.select("disruption_cost", "delay_cost_per_min", "hold_options"))
    return sweep, holds


def sensitivity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Holds per disruption cost across the sweep cases, written as headed CSV."""
    sweep, holds = _sweep(spark, base)
    return write_csv(reports.sensitivity_summary(sweep, holds), "sensitivity_summary")


def hold_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each hold per disruption cost, written as headed CSV."""
    sweep, holds = _sweep(spark, base)
    return write_csv(reports.hold_shares(sweep, holds), "hold_shares")


def stacked_shares(spark: SparkSession, base: str) -> DataFrame:
    sweep, holds = _sweep(spark, base)
    return reports.stacked_shares(reports.hold_shares(sweep, holds), holds)


# ---------------------------------------------------------------- binary model


def binary_severity(spark: SparkSession, base: str) -> DataFrame:
    return policy.binary_proxies(inputs.modeling(spark, base)).select(S.SEQ_ID, "severity_proxy")


def binary_beta(spark: SparkSession, base: str) -> DataFrame:
    return policy.binary_proxies(inputs.modeling(spark, base)).select(S.SEQ_ID, "beta_hold_effect")


BINARY_COLUMNS = [
    S.SEQ_ID,
    "y_true",
    "p_spoilage",
    "pred_label",
    "severity_proxy",
    "beta_hold_effect",
    "p_spoilage_hold_5",
    "expected_cost_no_hold",
    "expected_cost_hold_5",
    "benefit_hold_5",
    "recommend_hold_5",
]


def _binary(spark: SparkSession, base: str) -> DataFrame:
    scored = inputs.scored_test(spark, base, BINARY_MODEL)
    return policy.binary_decision(scored).select(*BINARY_COLUMNS)


def binary_decision(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-hold decisions on forest test scores, written as a table."""
    return write_parquet(_binary(spark, base), "binary_decision")


def decision_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the binary decisions, written as JSON."""
    return write_json(reports.decision_summary(_binary(spark, base)), "decision_summary", single_file=True)


def json_sink(spark: SparkSession, base: str) -> DataFrame:
    return write_json(reports.decision_summary(_binary(spark, base)), "decision_summary_json", single_file=True)


def flat_risk_costs(spark: SparkSession, base: str) -> DataFrame:
    return policy.flat_risk_costs(inputs.scored_test(spark, base, GRID_MODEL))


def scenario_actions(spark: SparkSession, base: str) -> DataFrame:
    return policy.scenario_actions(tables.risk_scenarios(spark, base))
