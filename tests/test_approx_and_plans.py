"""Sketch-based variants stay within their rank bounds; models clear an accuracy floor;
plans stay on the JVM and read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from holdwise.operators import metrics
from holdwise import schema as S
from holdwise.plans import decisions, evaluation, inputs, modeling, preparation


def _rank_ok(values, picked, target_rank, slack):
    """True when ``picked`` is a value whose 1-based rank range reaches within ``slack`` of the target."""
    arr = np.sort(np.asarray(values, dtype=float))
    lo = int(np.searchsorted(arr, picked, side="left")) + 1
    hi = int(np.searchsorted(arr, picked, side="right"))
    return hi >= lo and lo - slack <= target_rank <= hi + slack


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_approx_impute_median_rank(spark, base):
    train = inputs.split_modeling(spark, base).where("split = 'train'")
    approx = {r["feature"]: r for r in modeling.approx_impute_median(spark, base).collect()}
    for f in S.NUMERIC:
        vals = [r[0] for r in train.select(F.col(f).cast("double")).collect() if r[0] is not None and not math.isnan(r[0])]
        row = approx[f]
        assert row["n_values"] == len(vals)
        if vals:
            assert _rank_ok(vals, row["fill_value"], math.ceil(len(vals) / 2), 0.001 * len(vals) + 1)


def test_approx_beta_median_rank(spark, base):
    rows = inputs.modeling(spark, base)
    m = [0.0 if (r[0] is None or math.isnan(r[0])) else r[0] for r in rows.select("MIN_FLYTIME_PER_LEG").collect()]
    out = decisions.approx_beta_median(spark, base)
    thresholds = {r[0] for r in out.select("m_threshold").distinct().collect()}
    assert len(thresholds) == 1
    assert _rank_ok(m, thresholds.pop(), math.ceil(len(m) / 2), 0.001 * len(m) + 1)


def test_approx_leakage_quartiles_rank(spark, base):
    clean = inputs.clean(spark, base)
    groups = {}
    for r in clean.select(S.OUTCOME_COL, S.SPOILED_HRS).collect():
        if r[0] is not None and r[1] is not None and not math.isnan(r[1]):
            groups.setdefault(r[0], []).append(r[1])
    for r in preparation.approx_leakage_quartiles(spark, base).collect():
        vals = groups.get(r[S.OUTCOME_COL], [])
        assert r["count"] == len(vals)
        for name, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            if vals:
                assert _rank_ok(vals, r[name], math.ceil(q * len(vals)), 0.01 * len(vals) + 1)


def test_approx_roc_auc_close_to_exact(spark, base):
    exact = {r["model_name"]: r for r in evaluation.roc_auc(spark, base).collect()}
    for r in evaluation.approx_roc_auc(spark, base).collect():
        e = exact[r["model_name"]]
        assert (r["n_rows"], r["n_pos"]) == (e["n_rows"], e["n_pos"])
        assert abs(r["roc_auc"] - e["roc_auc"]) <= 0.005


def test_training_job_clears_held_out_floor(spark, base):
    report = {r["model_name"]: r for r in modeling.training_job(spark, base).collect()}
    assert set(report) == {"logistic_regression", "random_forest"}
    for r in report.values():
        assert r["test_roc_auc"] > 0.6
        assert r["test_tn"] + r["test_fp"] + r["test_fn"] + r["test_tp"] > 0


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [decisions.decision_table, decisions.sensitivity_summary, evaluation.roc_points, preparation.leakage_profile,
     decisions.binary_decision],
)
def test_no_python_in_plans(spark, base, job):
    plan = _plan(job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_narrow_scans(spark, base):
    plan = _plan(preparation.normalize_start_hour(spark, base))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "SEQ_START" in scan and "FLIGHT_PATTERN" not in scan


def test_running_totals_read_a_stored_copy(spark):
    from holdwise.operators.stats import running_totals

    # Per-value counts built through a join, with tied and null-keyed rows on the left.
    left = spark.range(200).select((F.col("id") % 37).cast("double").alias("v"), (F.col("id") % 3).alias("k"))
    left = left.unionByName(spark.createDataFrame([(None, 1)], "v double, k long"))
    keys = spark.range(3).withColumnRenamed("id", "k")
    counts = left.join(keys, "k").where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    out = running_totals(counts, [], "v", ["c"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
    got = sorted((r["v"], r["cum_c"]) for r in out.collect())
    rows = sorted((r["v"], r["c"]) for r in counts.collect())
    running, expected = 0, []
    for v, c in rows:
        running += c
        expected.append((v, running))
    assert got == expected


def test_approx_roc_auc_of_crowded_scores_without_a_join(spark):
    """Scores of one model may crowd where another has hardly any; no row carries a table of bins."""
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, "wide").otherwise("crowded").alias("model_name"), (F.xxhash64("id") % 1000 / 2000 + 0.5).alias("u"), F.col("id")
    )
    rows = rows.withColumn("y_true", (F.abs(F.xxhash64("id", F.lit(1)) % 1000) / 1000 < F.col("u")).cast("int"))
    rows = rows.withColumn("p_spoilage", F.when(F.col("model_name") == "wide", F.col("u")).otherwise(0.5 + F.col("u") * 1e-7))
    found = metrics.approx_roc_auc(rows, ["model_name"])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    exact = {r["model_name"]: r["roc_auc"] for r in metrics.areas(rows, ["model_name"]).collect()}
    for r in found.collect():
        assert abs(r["roc_auc"] - exact[r["model_name"]]) < 0.005 and exact[r["model_name"]] > 0.6
