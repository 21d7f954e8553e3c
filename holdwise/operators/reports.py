"""Summary reports over decision tables and the modeling rows.

Reports are grouped aggregates (partial aggregation runs before the shuffle, so a hot
group such as one large crew base costs no more than the others) or small projections
of an already aggregated table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.operators.ordering import top_k
from holdwise.operators.policy import hold_name
from holdwise.operators.stats import exact_quantiles


def policy_comparison(decisions: DataFrame, fixed_hold: int = 5, groups: Sequence[str] = ()) -> DataFrame:
    """Mean cost of never holding, always holding ``fixed_hold`` and the recommended hold."""
    groups = list(groups)
    fixed = f"cost_hold_{hold_name(fixed_hold)}"
    means = decisions.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("cost_hold_0").alias("No Hold"),
        F.avg(fixed).alias(f"Always Hold {fixed_hold}"),
        F.avg("recommended_cost").alias("Model Recommended"),
    )
    long = means.unpivot(
        [*groups, "n_rows"],
        ["No Hold", f"Always Hold {fixed_hold}", "Model Recommended"],
        "policy",
        "avg_expected_cost",
    )
    return long


def hold_distribution(decisions: DataFrame) -> DataFrame:
    """Rows per recommended hold with the overall mean benefit, in hold order."""
    overall = decisions.agg(F.avg("expected_benefit_vs_no_hold").alias("avg_benefit"))
    counts = decisions.where(F.col("recommended_hold").isNotNull()).groupBy("recommended_hold").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.crossJoin(F.broadcast(overall)).select("recommended_hold", "n_rows", "avg_benefit")


def benefit_by_base(decisions_with_base: DataFrame) -> DataFrame:
    """Per crew base: rows, rows with a hold, total and mean saving."""
    return decisions_with_base.groupBy("BASE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("recommended_hold") > 0, 1)).alias("n_hold"),
        F.sum("expected_benefit_vs_no_hold").alias("total_benefit"),
        F.avg("expected_benefit_vs_no_hold").alias("avg_benefit"),
    )


def sensitivity_summary(sweep: DataFrame, holds: Sequence[int]) -> DataFrame:
    """Per disruption cost: rows per hold (zero-filled), mean benefit and mean hold."""
    aggs = [F.count(F.when(F.col("recommended_hold") == F.lit(int(h)), 1)).alias(f"n_hold_{hold_name(h)}") for h in holds]
    return sweep.groupBy("disruption_cost").agg(
        *aggs,
        F.avg("expected_benefit_vs_no_hold").alias("avg_benefit"),
        F.avg(F.col("recommended_hold").cast("double")).alias("avg_recommended_hold"),
    )


def hold_shares(sweep: DataFrame, holds: Sequence[int]) -> DataFrame:
    """Per disruption cost: the fraction of rows recommending each hold."""
    n = F.count(F.lit(1)).cast("double")
    aggs = [
        (F.count(F.when(F.col("recommended_hold") == F.lit(int(h)), 1)).cast("double") / n).alias(
            f"hold_{hold_name(h)}_pct"
        )
        for h in holds
    ]
    return sweep.groupBy("disruption_cost").agg(*aggs)


def stacked_shares(shares: DataFrame, holds: Sequence[int]) -> DataFrame:
    """Long form of the hold shares with cumulative lower and upper bounds per case."""
    stack = F.array(
        *[F.struct(F.lit(int(h)).alias("hold"), F.col(f"hold_{hold_name(h)}_pct").alias("share")) for h in holds]
    )
    long = shares.select("disruption_cost", F.inline(stack))
    before = Window.partitionBy("disruption_cost").orderBy("hold").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("share").over(before), F.lit(0.0))
    return long.select(
        "disruption_cost", F.col("hold").cast("int").alias("hold"), "share", lower.alias("lower")
    ).withColumn("upper", F.col("lower") + F.col("share"))


def target_distribution(modeling: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Count and share of each label value."""
    total = modeling.agg(F.count(F.lit(1)).alias("_total"))
    counts = modeling.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col("label").cast("int").alias("label"),
        "count",
        (F.col("count").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def leakage_profile(clean: DataFrame) -> DataFrame:
    """Statistics of spoiled hours per raw outcome text (null outcome left out).

    Quartiles are exact and linearly interpolated; they come from a distributed
    selection over distinct values, so no task holds a whole group.
    """
    base = clean.where(F.col(S.OUTCOME_COL).isNotNull()).select(
        S.OUTCOME_COL, F.nanvl(F.col(S.SPOILED_HRS), F.lit(None).cast("double")).alias("_v")
    )
    moments = base.groupBy(S.OUTCOME_COL).agg(
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    quarts = exact_quantiles(base, [S.OUTCOME_COL], "_v", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    out = moments.join(quarts.drop("n_values"), S.OUTCOME_COL, "left")
    return out.select(S.OUTCOME_COL, "count", "mean", "std", "min", "q25", "median", "q75", "max")


def approx_leakage_quartiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Spoiled-hours quartiles per outcome text from a bounded-memory sketch."""
    v = F.nanvl(F.col(S.SPOILED_HRS), F.lit(None).cast("double"))
    base = clean.where(F.col(S.OUTCOME_COL).isNotNull()).select(S.OUTCOME_COL, v.alias("_v"))
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy)
    agg = base.groupBy(S.OUTCOME_COL).agg(
        F.count("_v").alias("count"), F.min("_v").alias("min"), q.alias("_q"), F.max("_v").alias("max")
    )
    return agg.select(
        S.OUTCOME_COL,
        "count",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def first_outcomes(clean: DataFrame, k: int = 5) -> DataFrame:
    """Outcome text and spoiled hours of the first ``k`` rows in time order."""
    order = [S.START_TS, S.SEQ_ID]
    first = top_k(clean.select(S.START_TS, S.SEQ_ID, S.OUTCOME_COL, S.SPOILED_HRS), order, k)
    place = F.row_number().over(Window.orderBy(*order)) - 1
    return first.select(place.cast("long").alias(S.ROW_POS), S.SEQ_ID, S.OUTCOME_COL, S.SPOILED_HRS)


def first_decisions(decisions_with_ts: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` decisions by (start_ts, SEQ_ID), numbered from 1."""
    head = top_k(decisions_with_ts, [S.START_TS, S.SEQ_ID], k)
    w = Window.orderBy(S.START_TS, S.SEQ_ID)
    return head.select(F.row_number().over(w).cast("int").alias("pos"), *columns)


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count, as one union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spoilage_rate_by_month(modeling: DataFrame) -> DataFrame:
    """Rows, spoiled rows and spoilage rate per calendar month of the scheduled start."""
    month = F.trunc(F.col(S.START_TS).cast("date"), "month").alias("month")
    return modeling.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(S.LABEL) == 1, 1)).alias("n_spoiled"),
    ).withColumn("spoil_rate", F.col("n_spoiled").cast("double") / F.col("n_rows").cast("double"))


def decision_summary(binary: DataFrame, hold_suffix: str = "5") -> DataFrame:
    """One-row summary of a binary decision table."""
    return binary.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("p_spoilage").alias("avg_p_spoilage"),
        F.avg("severity_proxy").alias("avg_severity_proxy"),
        F.avg("expected_cost_no_hold").alias("avg_expected_cost_no_hold"),
        F.avg(f"expected_cost_hold_{hold_suffix}").alias(f"avg_expected_cost_hold_{hold_suffix}"),
        F.avg(F.col(f"recommend_hold_{hold_suffix}").cast("double")).alias(f"hold_{hold_suffix}_recommend_rate"),
        F.sum(f"benefit_hold_{hold_suffix}").alias(f"total_benefit_hold_{hold_suffix}"),
    )


def hold_rate_by_month(decisions_with_ts: DataFrame) -> DataFrame:
    """Per calendar month of the scheduled start: rows, rows with a hold, hold rate and mean saving."""
    month = F.trunc(F.col(S.START_TS).cast("date"), "month").alias("month")
    return decisions_with_ts.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("recommended_hold") > 0, 1)).alias("n_hold"),
        F.avg("expected_benefit_vs_no_hold").alias("avg_benefit"),
    ).withColumn("hold_rate", F.col("n_hold").cast("double") / F.col("n_rows").cast("double"))
