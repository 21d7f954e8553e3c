"""Hand-worked cases of the cleaning rules, the cost models and the metrics."""

from __future__ import annotations

import datetime as dt
import math
import pytest
from pyspark.sql import functions as F

from holdwise.functions import costs as C
from holdwise.functions.features import calendar_columns, label_from_outcome, parse_start_ts, start_hour_from_clock
from holdwise.functions.text import clean_category
from holdwise.operators import encoding, metrics, policy
from holdwise.operators.ordering import label_split, with_positions
from holdwise.settings import GridCosts, GridWeights

NUMS = "SEQ_TTL_LEGS double, MAX_LEGS_PER_DAY double, SEQ_TTL_FLTTIME double, TOTAL_BLOCKED_HRS double, " \
       "MIN_FLYTIME_PER_LEG double, SEQ_DUTY_DAYS double, SEQ_CAL_DAYS double, LAYOVER double, " \
       "SEQ_START_HRS double, TOTAL_SPOILED_HRS double, IN_SEQ_DHD double, MORETHAN2_321_LEGS double"

# Three sequences: heavy, light and all-null features.
THREE = [
    (1, 0.8, 4.0, 3.0, 10.0, 12.0, 1.0, 3.0, 4.0, 20.0, 5.0, 2.0, 1.0, 1.0),
    (2, 0.1, 2.0, 2.0, 6.0, 7.0, 3.0, 1.0, 1.0, 0.0, 12.0, 0.0, 0.0, 0.0),
    (3, 0.5, None, None, None, None, None, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def three(spark):
    df = spark.createDataFrame(THREE, f"SEQ_ID long, p_spoilage double, {NUMS}")
    return df.withColumn("seq_start_hour", F.col("SEQ_START_HRS"))


def values(df, col, key="SEQ_ID"):
    return {r[0]: r[1] for r in df.select(key, col).collect()}


def test_strip_label_and_categories(spark):
    # Made-up outcome and category texts covering the cleaning rules.
    rows = [("NOT SPOILED",), (" not spoiled\t",), ("SPOILED",), ("PARTIALLY SPOILED",), ("NOT_SPOILED",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(label_from_outcome("s")).collect()]
    assert got == [0, 0, 1, 1, 1, 1, 1]
    cats = spark.createDataFrame([(None,), ("",), ("nan",), ("None",), ("none",), (" KZX\t",)], "c string")
    assert [r[0] for r in cats.select(clean_category("c")).collect()] == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "none", "KZX"]


def test_dates_and_calendar(spark):
    rows = [("2024-01-06",), (" 2024-01-08 ",), ("2024-02-30",), ("02/16/2023",), ("TBD",), ("2024-01-06 24:00:00",), (None,)]
    df = spark.createDataFrame(rows, "d string").select(parse_start_ts("d").alias("ts"))
    got = [r[0] for r in df.collect()]
    assert got[:2] == [dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 8)]
    assert got[2:] == [None] * 5
    cal = df.limit(2).select(*[c.alias(n) for n, c in calendar_columns("ts").items()]).collect()
    assert [tuple(r) for r in cal] == [(1, 5, 1), (1, 0, 0)]


def test_start_hour_from_clock(spark):
    good = {"13:45": 13, "1345": 13, "930": 9, "09": 9, "0015": 0, "1:30 PM": 1, "-5": 5, " 7 ": 7}
    bad = ["24:00", "-1:30", ":30", "2500", "45", "930.0", "abc", "n/a", "", None]
    df = spark.createDataFrame([(k,) for k in [*good, *bad]], "s string")
    got = [r[0] for r in df.select(start_hour_from_clock("s")).collect()]
    assert got == [*good.values(), *[None] * len(bad)]


def test_grid_severity_and_beta(three):
    sev = values(policy.with_grid_severity(three), "severity_proxy")
    assert sev[1] == pytest.approx(3.0) and sev[2] == pytest.approx(1.58) and sev[3] == pytest.approx(1.0)
    beta = values(policy.with_grid_beta(three), "beta_proxy")
    assert beta == pytest.approx({1: 0.030, 2: 0.015, 3: 0.020})


def test_decision_table_three_rows(three):
    costs = GridCosts(hold_options=(0, 5, 10, 15), delay_cost_per_min=100.0, disruption_cost=3000.0)
    table = policy.decision_table(three, costs)
    got = {r["SEQ_ID"]: r for r in table.collect()}
    assert got[1]["cost_hold_0"] == pytest.approx(7200) and got[1]["cost_hold_5"] == pytest.approx(7197.0974, abs=1e-4)
    assert got[2]["cost_hold_0"] == pytest.approx(474) and got[2]["cost_hold_5"] == pytest.approx(1439.7504, abs=1e-4)
    assert got[3]["cost_hold_0"] == pytest.approx(1500) and got[3]["cost_hold_5"] == pytest.approx(2357.2561, abs=1e-4)
    assert [got[i]["recommended_hold"] for i in (1, 2, 3)] == [5, 0, 0]
    assert all(r["expected_benefit_vs_no_hold"] >= 0 for r in got.values())


def test_golden_cost_curve(spark):
    expected = [5760.30, 5710.06, 5704.85, 5744.52, 5828.93, 5957.94, 6131.41, 6349.21,
                6611.21, 6917.30, 7267.34, 7661.22, 8098.83, 8580.05, 9104.79, 9672.93]
    # One row whose risk times disruption times severity is 5760.302 and whose beta is 0.03.
    df = spark.createDataFrame([(1, 0.5760302, 1.0, 0.03)], "SEQ_ID long, p double, sev double, beta double")
    items = F.array(*[F.struct(C.grid_cost(F.col("p"), F.col("beta"), F.col("sev"), F.lit(h), F.lit(100.0), F.lit(10000.0)).alias("cost"),
                               F.lit(h).alias("hold")) for h in range(16)])
    row = df.select(items.alias("c"), C.cheapest(items)["hold"].alias("best")).first()
    assert [round(x["cost"], 2) for x in row["c"]] == expected
    assert row["best"] == 2


def test_binary_model_three_rows(three):
    out = {r["SEQ_ID"]: r for r in policy.binary_decision(three).collect()}
    assert [out[i]["severity_proxy"] for i in (1, 2, 3)] == pytest.approx([64.1, 32.0, 10.0])
    assert [out[i]["beta_hold_effect"] for i in (1, 2, 3)] == pytest.approx([0.11, 0.06, 0.06])
    assert out[1]["benefit_hold_5"] == pytest.approx(16.6940, abs=1e-4) and out[1]["recommend_hold_5"] == 1
    assert out[2]["benefit_hold_5"] == pytest.approx(-4.1706, abs=1e-4) and out[2]["recommend_hold_5"] == 0
    assert out[3]["benefit_hold_5"] == pytest.approx(-3.7041, abs=1e-4) and out[3]["recommend_hold_5"] == 0


def test_flat_and_scenario_models(spark):
    flat = policy.flat_risk_costs(spark.createDataFrame([(1, 0.2)], "SEQ_ID long, p_spoilage double")).first()
    assert (flat["cost_hold_0"], flat["cost_hold_3"], flat["cost_hold_5"], flat["cost_hold_10"], flat["best_hold"]) == (1000, 1300, 1500, 2000, 0)
    sc = spark.createDataFrame([(1, 0.5, 499.0, 1000.0), (2, 0.5, 500.0, 1000.0), (3, None, 1.0, 1.0)],
                               "scenario_id long, predicted_spoilage_prob double, expected_delay_cost_if_hold double, expected_disruption_cost_if_no_hold double")
    assert [r["action"] for r in policy.scenario_actions(sc).orderBy("scenario_id").collect()] == ["HOLD", "NO_HOLD", None]


@pytest.mark.parametrize("n,test_size,train", [(10, 0.2, 8), (7, 0.2, 5), (1, 0.2, 0), (90, 0.3, 62)])
def test_time_split_sizes(spark, n, test_size, train):
    df = spark.range(n).withColumnRenamed("id", "row_pos")
    got = label_split(df, test_size).where("split = 'train'").count()
    assert got == train


def test_positions_ignore_partitioning(spark):
    df = spark.createDataFrame([(i % 7, 1000 - i) for i in range(500)], "ts long, SEQ_ID long")
    a = with_positions(df.repartition(7), ["ts", "SEQ_ID"], "pos", partitions=5)
    b = with_positions(df.coalesce(1), ["ts", "SEQ_ID"], "pos", partitions=3)
    ra = {(r.ts, r.SEQ_ID): r.pos for r in a.collect()}
    rb = {(r.ts, r.SEQ_ID): r.pos for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(500))
    ordered = sorted(ra)
    assert [ra[k] for k in ordered] == list(range(500))


def test_median_fill_and_scaling(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    fills = {r["feature"]: r["fill_value"] for r in encoding.numeric_fills(train, ["x"]).collect()}
    assert fills == {"x": 2.5}
    sc = encoding.scaling(train, fills).first()
    # The filled values are 1, 2, 3, 4 and 2.5: population sd sqrt(5 / 5) = 1.
    assert sc["mean"] == pytest.approx(2.5) and sc["scale"] == pytest.approx(1.0)


def test_mode_and_vocabulary(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "c string")
    mode = encoding.category_modes(train, ["c"]).first()
    assert mode["fill_value"] == "a" and mode["n_rows"] == 2
    vocab = sorted((r["category"], r["slot"]) for r in encoding.vocabulary(train, ["c"], {"c": "a"}).collect())
    assert vocab == [("a", 0), ("b", 1)]


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y_true int, p_spoilage double")
    df = df.withColumn("g", F.lit("m")).withColumn("pred_label", (F.col("p_spoilage") >= 0.5).cast("int"))
    a = metrics.areas(df, ["g"]).first()
    assert a["roc_auc"] == pytest.approx(0.75) and a["pr_auc"] == pytest.approx(0.8333333333)
    cm = metrics.confusion(df, ["g"]).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (2, 0, 1, 1)
    one_class = metrics.areas(df.where("y_true = 1"), ["g"]).first()
    assert one_class["roc_auc"] is None


def test_threshold_label_edge(spark):
    from holdwise.operators.scores import threshold_label

    df = spark.createDataFrame([(0.5,), (0.4999,), (1.2,), (-0.1,)], "p_spoilage double")
    assert [r["pred_label"] for r in threshold_label(df).collect()] == [1, 0, 1, 0]


def test_grid_weights_are_configurable(three):
    w = GridWeights(severity_base=2.0)
    sev = values(policy.with_grid_severity(three, w), "severity_proxy")
    assert sev[3] == pytest.approx(2.0)


def test_calibration_bins(spark):
    # Scores on bin edges, at 0 and 1, outside [0, 1], and two models.
    rows = [
        ("a", 0.0, 0),
        ("a", 0.05, 1),
        ("a", 0.3, 1),
        ("a", 0.39, 0),
        ("a", 1.0, 1),
        ("a", 1.2, 1),
        ("a", -0.1, 0),
        ("b", 0.95, 1),
    ]
    df = spark.createDataFrame(rows, "model_name string, p_spoilage double, y_true int")
    got = {
        (r["model_name"], r["bin"]): (r["lower"], r["upper"], r["n_rows"], r["n_spoiled"], r["mean_predicted"], r["observed_rate"])
        for r in metrics.calibration(df, ["model_name"]).collect()
    }
    assert set(got) == {("a", 0), ("a", 3), ("a", 9), ("b", 9)}
    assert got[("a", 0)][:4] == (0.0, 0.1, 3, 1)
    assert got[("a", 0)][4] == pytest.approx((0.0 + 0.05 - 0.1) / 3)
    assert got[("a", 0)][5] == pytest.approx(1 / 3)
    assert got[("a", 3)][:4] == (0.3, 0.4, 2, 1)
    assert got[("a", 9)][:4] == (0.9, 1.0, 2, 2)
    assert got[("a", 9)][4] == pytest.approx(1.1)
    assert got[("b", 9)][2:] == (1, 1, 0.95, 1.0)
    with pytest.raises(ValueError):
        metrics.calibration(df, ["model_name"], bins=0)
