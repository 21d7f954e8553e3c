"""Simulate the total cost of hold policies from the predicted risks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.functions import costs as C
from holdwise.settings import GridCosts

NO_HOLD = "No Hold"


def simulate_policies(
    decisions: DataFrame, costs: GridCosts, runs: int = 1000, fixed_hold: int = 5, seed: int = 42, id_col: str = "SEQ_ID"
) -> DataFrame:
    """Spread of each policy's total cost over ``runs`` random outcomes of all rows.

    ``decisions`` is a grid decision table.  In a run each row is disrupted when its draw lies
    below its risk after the policy's hold; all policies share the draw, so their difference is
    due to the holds alone.  A draw is a hash of seed, run and id, so a repeated job, or a task
    that is run again, draws the same.  Costs are summed per run before the shuffle.

    Returns ``policy``, ``n_rows``, ``mean_cost``, ``sd_cost``, ``p05_cost``, ``p95_cost`` and
    ``beats_no_hold``, the share of runs that are cheaper than never holding.  Without rows all
    but the first two are null.
    """
    holds = {NO_HOLD: F.lit(0), f"Always Hold {fixed_hold}": F.lit(fixed_hold), "Model Recommended": F.col("recommended_hold")}
    delay, penalty = F.lit(float(costs.delay_cost_per_min)), F.lit(float(costs.hold_penalty_per_min2))
    fixed = {"_id": F.col(id_col), "_loss": F.lit(float(costs.disruption_cost)) * F.col("severity_proxy")}
    for i, hold in enumerate(holds.values()):
        h = hold.cast("double")
        fixed[f"_risk{i}"] = C.risk_after_hold(F.col("predicted_risk"), F.col("beta_proxy"), h)
        fixed[f"_sure{i}"] = h * delay + penalty * h * h
    # Each row becomes many draws, so the few rows are first dealt to all tasks.
    tasks = int(decisions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = decisions.select(*[c.alias(name) for name, c in fixed.items()]).repartition(tasks, "_id")
    draws = rows.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "run", "_id"), 11).cast("double") * F.lit(2.0**-53)
    draws = draws.withColumn("_draw", draw)
    spent = [
        F.sum(F.col(f"_sure{i}") + F.when(F.col("_draw") < F.col(f"_risk{i}"), F.col("_loss")).otherwise(0.0)).alias(f"_cost{i}")
        for i in range(len(holds))
    ]
    totals = draws.groupBy("run").agg(F.count(F.lit(1)).alias("n_rows"), *spent)
    spread = []
    for i in range(len(holds)):
        cost = F.col(f"_cost{i}")
        ends = F.percentile(cost, F.array(F.lit(0.05), F.lit(0.95)))
        cheaper = F.avg((cost < F.col("_cost0")).cast("double"))
        spread.append(
            F.struct(
                F.avg(cost).alias("mean_cost"), F.stddev(cost).alias("sd_cost"), ends[0].alias("p05_cost"),
                ends[1].alias("p95_cost"), cheaper.alias("beats_no_hold"),
            ).alias(f"_policy{i}")
        )
    one = totals.agg(F.coalesce(F.max("n_rows"), F.lit(0)).cast("long").alias("n_rows"), *spread)
    named = F.array(*[F.struct(F.lit(name).alias("policy"), F.col(f"_policy{i}").alias("_of")) for i, name in enumerate(holds)])
    return one.select("n_rows", F.inline(named)).select("policy", "n_rows", "_of.*")
