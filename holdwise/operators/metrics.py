"""Classifier evaluation over (label, score) tables, grouped by any key columns.

Areas and curves come from one *threshold table*: a row per distinct score of a group,
with its label counts ``pos`` and ``neg`` and their running sums ``tp`` and ``fp`` in
descending score order.  Scores are aggregated first, so a heavily tied model shrinks
to a few rows, and running sums use bucketed windows (see ``stats.running_totals``),
never a single-partition window.  Curve thinning looks at the next point through an
equi-join on the point's rank, which needs no ordering across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.operators.staging import stage
from holdwise.operators.stats import add_bucket, quantile_splits, running_totals


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def threshold_table(df: DataFrame, groups: Sequence[str], y: str = "y_true", s: str = "p_spoilage") -> DataFrame:
    """Per group and distinct score: pos, neg, tp, fp, k (0-based rank, highest first), P, N, m."""
    groups = list(groups)
    agg = df.groupBy(*groups, F.col(s).cast("double").alias("score")).agg(
        F.sum(F.col(y).cast("long")).alias("pos"),
        F.sum(1 - F.col(y).cast("long")).alias("neg"),
    ).withColumn("one", F.lit(1).cast("long"))
    agg = stage(agg, "scores")
    cum = running_totals(agg, groups, "score", ["pos", "neg", "one"], ascending=False, stored=True)
    totals = agg.groupBy(*groups).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("m")
    )
    table = cum.join(totals, groups) if groups else cum.crossJoin(F.broadcast(totals))
    return table.select(
        *groups,
        "score",
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        (F.col("cum_one") - 1).alias("k"),
        "P",
        "N",
        "m",
    )


def _areas(table: DataFrame, groups: Sequence[str]) -> DataFrame:
    P = F.first("P")
    N = F.first("N")
    roc_sum = F.sum(F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2.0))
    ap_sum = F.sum(
        (F.col("pos").cast("double") / F.col("P").cast("double"))
        * (F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double"))
    )
    return table.groupBy(*groups).agg(
        (P + N).alias("n_rows"),
        P.alias("n_pos"),
        F.when((P > 0) & (N > 0), roc_sum / (P.cast("double") * N.cast("double"))).alias("roc_auc"),
        F.when(P > 0, ap_sum).alias("pr_auc"),
    )


def areas(df: DataFrame, groups: Sequence[str], y: str = "y_true", s: str = "p_spoilage") -> DataFrame:
    """Exact ROC area (ties get half credit) and average precision per group.

    Columns: groups, n_rows, n_pos, roc_auc (null with one class), pr_auc (null without
    positives).
    """
    return _areas(threshold_table(df, groups, y, s), groups)


def two_class_only(areas: DataFrame) -> DataFrame:
    """Null the precision-recall area too where a group has one class only."""
    return areas.withColumn("pr_auc", F.when(F.col("roc_auc").isNotNull(), F.col("pr_auc")))


def _bin_edges(base: DataFrame, groups: list[str], bins: int) -> list[float]:
    """The quantiles of every group's scores ``_s``, merged into one list of split points.

    Each group is thus cut at least as finely as by its own quantiles.  One list serves all
    rows, so no row has to carry the quantiles of its group; it suits a handful of groups.
    """
    shares = F.array(*[F.lit((k + 1) / bins) for k in range(bins)])
    cuts = base.groupBy(*groups).agg(F.percentile_approx("_s", shares, F.lit(10 * bins)).alias("_cuts"))
    found = cuts.select(F.explode("_cuts").alias("_cut")).distinct().collect()
    inner = sorted(r["_cut"] for r in found if math.isfinite(r["_cut"])) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def approx_roc_auc(
    df: DataFrame,
    groups: Sequence[str],
    y: str = "y_true",
    s: str = "p_spoilage",
    bins: int = 4096,
) -> DataFrame:
    """ROC area from scores in bins cut at every group's quantiles (ties in a bin get half credit).

    Only one row per (group, bin) survives the aggregation, so the running sums are a
    small window per group.  Counts are exact.  The narrow (group, label, score) input is
    stored once, so the boundary pass and the binning pass do not both recompute the
    joins upstream.
    """
    groups = list(groups)
    base = stage(
        df.select(*groups, F.col(y).cast("long").alias("_y"), F.col(s).cast("double").alias("_s")),
        "approx-roc",
    )
    binned = add_bucket(base, "_s", _bin_edges(base, groups, bins), "_bin")
    per_bin = binned.groupBy(*groups, "_bin").agg(
        F.sum("_y").alias("pos"), F.sum(1 - F.col("_y")).alias("neg")
    )
    w = Window.partitionBy(*groups).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bin.withColumn("tp", F.sum("pos").over(w))
    P, N = F.sum("pos"), F.sum("neg")
    roc_sum = F.sum(F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2.0))
    return cum.groupBy(*groups).agg(
        (P + N).alias("n_rows"),
        P.alias("n_pos"),
        F.when((P > 0) & (N > 0), roc_sum / (P.cast("double") * N.cast("double"))).alias("roc_auc"),
    )


def confusion(df: DataFrame, groups: Sequence[str], y: str = "y_true", pred: str = "pred_label") -> DataFrame:
    """tn, fp, fn, tp per group."""
    yc, pc = F.col(y), F.col(pred)
    return df.groupBy(*groups).agg(
        F.count(F.when((yc == 0) & (pc == 0), 1)).alias("tn"),
        F.count(F.when((yc == 0) & (pc == 1), 1)).alias("fp"),
        F.count(F.when((yc == 1) & (pc == 0), 1)).alias("fn"),
        F.count(F.when((yc == 1) & (pc == 1), 1)).alias("tp"),
    )


def calibration(
    df: DataFrame, groups: Sequence[str], bins: int = 10, y: str = "y_true", s: str = "p_spoilage"
) -> DataFrame:
    """Observed spoilage rate against mean predicted probability in equal-width score bins.

    Bin ``b`` holds scores in ``[b / bins, (b + 1) / bins)``; a score of exactly 1 (or
    outside ``[0, 1]``) falls in the nearest end bin.  Only bins that hold rows are
    listed.  One grouped aggregate, combined on the map side, so a bin or model holding
    most of the rows costs no more than any other.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    p = F.col(s).cast("double")
    b = F.least(F.greatest(F.floor(p * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = df.groupBy(*groups, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col(y).cast("long")).alias("n_spoiled"),
        F.avg(p).alias("mean_predicted"),
    )
    return per_bin.select(
        *groups,
        "bin",
        (F.col("bin").cast("double") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1).cast("double") / F.lit(float(bins))).alias("upper"),
        "n_rows",
        "n_spoiled",
        "mean_predicted",
        (F.col("n_spoiled").cast("double") / F.col("n_rows").cast("double")).alias("observed_rate"),
    )


def classification_report(cm: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted means.

    Any zero denominator gives 0.  Built from the confusion counts, so it is a
    projection of one row per group.
    """
    groups = list(groups)

    def prf(hit, predicted, actual):
        p = F.coalesce(_ratio(hit, predicted), F.lit(0.0))
        r = F.coalesce(_ratio(hit, actual), F.lit(0.0))
        f = F.when((p + r) != 0, 2.0 * p * r / (p + r)).otherwise(F.lit(0.0))
        return p, r, f

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0, f0 = prf(tn, tn + fn, tn + fp)
    p1, r1, f1 = prf(tp, tp + fp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    acc = F.coalesce(_ratio(tn + tp, n), F.lit(0.0))

    def w(a, b):
        return F.coalesce(_ratio(a * s0.cast("double") + b * s1.cast("double"), n), F.lit(0.0))

    rows = F.array(
        F.struct(F.lit("0").alias("entry"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1_score"), s0.alias("support")),
        F.struct(F.lit("1").alias("entry"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1_score"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("entry"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1_score"), n.alias("support")),
        F.struct(
            F.lit("macro avg").alias("entry"),
            ((p0 + p1) / 2.0).alias("precision"),
            ((r0 + r1) / 2.0).alias("recall"),
            ((f0 + f1) / 2.0).alias("f1_score"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("entry"),
            w(p0, p1).alias("precision"),
            w(r0, r1).alias("recall"),
            w(f0, f1).alias("f1_score"),
            n.alias("support"),
        ),
    )
    return cm.select(*groups, F.inline(rows)).withColumn("support", F.col("support").cast("long"))


def roc_points(df: DataFrame, groups: Sequence[str], y: str = "y_true", s: str = "p_spoilage") -> DataFrame:
    """Thinned ROC curve per group with a leading (+inf, 0, 0) point; ``step`` counts from 0."""
    groups = list(groups)
    table = threshold_table(df, groups, y, s)
    nxt = table.select(*groups, (F.col("k") - 1).alias("k"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
    linked = table.join(nxt, [*groups, "k"], "left")
    same_next = (F.col("_npos") == F.col("pos")) & (F.col("_nneg") == F.col("neg"))
    interior = (F.col("k") > 0) & (F.col("k") < F.col("m") - 1)
    kept = linked.where(~(interior & F.coalesce(same_next, F.lit(False)))).withColumn("_one", F.lit(1).cast("long"))
    stepped = running_totals(kept, groups, "score", ["_one"], ascending=False)
    points = stepped.select(
        *groups,
        F.col("cum__one").cast("int").alias("step"),
        F.col("score").alias("threshold"),
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
        _ratio(F.col("tp"), F.col("P")).alias("tpr"),
    )
    totals = table.select(*groups, "P", "N").dropDuplicates(groups) if groups else table.select("P", "N").limit(1)
    origin = totals.select(
        *groups,
        F.lit(0).alias("step"),
        F.lit(float("inf")).alias("threshold"),
        _ratio(F.lit(0), F.col("N")).alias("fpr"),
        _ratio(F.lit(0), F.col("P")).alias("tpr"),
    )
    return origin.unionByName(points)


def pr_points(df: DataFrame, groups: Sequence[str], y: str = "y_true", s: str = "p_spoilage") -> DataFrame:
    """Precision-recall points per distinct score (step 0 = lowest) plus the (1, 0) end point."""
    groups = list(groups)
    table = threshold_table(df, groups, y, s)
    points = table.select(
        *groups,
        (F.col("m") - 1 - F.col("k")).cast("int").alias("step"),
        F.col("score").alias("threshold"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
    )
    totals = table.select(*groups, "m").dropDuplicates(groups) if groups else table.select("m").limit(1)
    end = totals.select(
        *groups,
        F.col("m").cast("int").alias("step"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(end)


def evaluate_classifier(df: DataFrame, group: str = "model_name", split: str = "split") -> DataFrame:
    """Train and test areas and the test confusion counts per group, one row per group."""
    a = two_class_only(areas(df, [group, split]))
    test_cm = confusion(df.where(F.col(split) == "test"), [group])
    groups = df.select(group).distinct()

    def pick(name, which):
        return F.max(F.when(F.col(split) == which, F.col(name)))

    wide = a.groupBy(group).agg(
        pick("roc_auc", "train").alias("train_roc_auc"),
        pick("roc_auc", "test").alias("test_roc_auc"),
        pick("pr_auc", "train").alias("train_pr_auc"),
        pick("pr_auc", "test").alias("test_pr_auc"),
    )
    out = groups.join(wide, group, "left").join(test_cm, group, "left")
    return out.select(
        group,
        "train_roc_auc",
        "test_roc_auc",
        "train_pr_auc",
        "test_pr_auc",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"test_{c}") for c in ("tn", "fp", "fn", "tp")],
    )


def common_rows(df: DataFrame, all_groups: DataFrame, key: str = "SEQ_ID", group: str = "model_name") -> DataFrame:
    """Rows whose ``key`` has a row for every value in ``all_groups`` (a one-column table)."""
    need = all_groups.agg(F.count(F.lit(1)).alias("_need"))
    have = df.select(key, group).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_have"))
    full = have.crossJoin(F.broadcast(need)).where(F.col("_have") == F.col("_need")).select(key)
    return df.join(full, key, "left_semi")


def rank_by_auc(scores: DataFrame) -> DataFrame:
    """Add ``auc_rank``: 1 for the highest roc_auc, ties share the smaller rank.

    The input has one row per model, so the ranking window is small.
    """
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last())
    return scores.withColumn("auc_rank", F.rank().over(w).cast("int"))
