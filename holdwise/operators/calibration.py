"""Isotonic calibration: probabilities that match outcomes and keep the order of the scores.

The fit is the rising step function with the least squared error.  Neighbouring scores
whose outcome rates fall are pooled until none does: first inside ranges of scores, then
across ranges, several at a time.  Pooling leaves few steps, so each round handles far fewer
rows than the one before, and no task ever gets all scores of a model.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.operators.staging import stage
from holdwise.operators.stats import add_bucket, bucket_count, quantile_splits

RANGES_AT_ONCE = 16


def pool(low: list[float], high: list[float], positive: list[int], rows: list[int]) -> list[tuple[float, float, int, int]]:
    """Pool neighbouring steps, in score order, until the share of positives rises throughout."""
    steps: list[tuple[float, float, int, int]] = []
    for since, until, p, n in zip(low, high, positive, rows):
        # Compared as integers, so equal shares are pooled without rounding.
        while steps and steps[-1][2] * n >= p * steps[-1][3]:
            since, _, earlier_p, earlier_n = steps.pop()
            p, n = p + earlier_p, n + earlier_n
        steps.append((since, until, p, n))
    return steps


def isotonic_steps(counts: DataFrame, group: str, splits: list[float]) -> DataFrame:
    """``group``, ``low``, ``high``, ``positive``, ``rows`` of each step of the fitted function.

    ``counts`` has a row per ``group`` and ``score`` with its number of positives and rows.
    """
    schema = f"{group} {dict(counts.dtypes)[group]}, low double, high double, positive long, rows long, cell long"

    def pool_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("low")
        steps = pool(*(cell[c].tolist() for c in ("low", "high", "positive", "rows")))
        out = pd.DataFrame(steps, columns=["low", "high", "positive", "rows"])
        return out.assign(**{group: cell[group].iloc[0], "cell": cell["cell"].iloc[0]})[[group, *out.columns, "cell"]]

    cells = len(splits)
    steps = add_bucket(counts, "score", splits, "cell").select(
        group, F.col("score").alias("low"), F.col("score").alias("high"), "positive", "rows", F.col("cell").cast("long").alias("cell")
    )
    while True:
        steps = steps.groupBy(group, "cell").applyInPandas(pool_cell, schema)
        if cells == 1:
            return steps.drop("cell")
        cells = -(-cells // RANGES_AT_ONCE)
        steps = steps.withColumn("cell", F.floor(F.col("cell") / RANGES_AT_ONCE))


def _known_beside(points: DataFrame, group: str, before: bool) -> DataFrame:
    """Add the nearest known (``score``, ``known``) at or before each point, or at or after it.

    Each range looks among its own points first; what it lacks comes from a table with one
    row per range.
    """
    known = F.when(F.col("known").isNotNull(), F.struct("score", "known"))
    pick, name = (F.last, "_before") if before else (F.first, "_after")
    inside = Window.partitionBy(group, "_bucket").orderBy("score")
    reach = (Window.unboundedPreceding, 0) if before else (0, Window.unboundedFollowing)
    per_range = points.where("known is not null").groupBy(group, "_bucket").agg((F.max if before else F.min)(F.struct("score", "known")).alias("_edge"))
    ranges = points.select(group, "_bucket").distinct().join(per_range, [group, "_bucket"], "left")
    others = (Window.unboundedPreceding, -1) if before else (1, Window.unboundedFollowing)
    carried = pick("_edge", ignorenulls=True).over(Window.partitionBy(group).orderBy("_bucket").rowsBetween(*others))
    ranges = ranges.select(group, "_bucket", carried.alias("_carried"))
    near = points.withColumn(name, pick(known, ignorenulls=True).over(inside.rowsBetween(*reach)))
    return near.join(ranges, [group, "_bucket"]).withColumn(name, F.coalesce(name, "_carried")).drop("_carried")


def calibrate(train: DataFrame, test: DataFrame, group: str, y: str = "y_true", s: str = "p_spoilage", out: str = "p_calibrated") -> DataFrame:
    """Add ``out`` to ``test``: the isotonic fit of ``train`` at each row's score, per ``group``.

    Between two fitted scores the value is interpolated; beyond the ends it is that of the
    nearest end.  A group without training rows gets null.
    """
    score = F.col(s).cast("double").alias("score")
    counts = stage(train.groupBy(group, score).agg(F.sum(F.col(y).cast("long")).alias("positive"), F.count(F.lit(1)).alias("rows")), "train-scores")
    splits = quantile_splits(counts, "score", bucket_count(counts))
    steps = isotonic_steps(counts, group, splits)
    value = (F.col("positive") / F.col("rows")).alias("known")
    edges = steps.select(group, F.explode(F.array_distinct(F.array("low", "high"))).alias("score"), value)
    asked = test.select(group, score).distinct()
    points = edges.unionByName(asked, allowMissingColumns=True).groupBy(group, "score").agg(F.max("known").alias("known"))
    points = stage(add_bucket(points, "score", splits), "calibration-points")
    near = _known_beside(_known_beside(points, group, True), group, False)
    a, b = F.col("_before"), F.col("_after")
    share = (F.col("score") - a["score"]) / (b["score"] - a["score"])
    between = F.least(a["known"] + (b["known"] - a["known"]) * share, b["known"])
    fitted = F.when(a.isNull(), b["known"]).when(b.isNull() | (a["score"] == b["score"]), a["known"]).otherwise(between)
    values = near.select(F.col(group), F.col("score").alias("_score"), fitted.alias(out))
    keyed = test.withColumn("_score", F.col(s).cast("double"))
    return keyed.join(values, [group, "_score"], "left").select(*test.columns, out)
