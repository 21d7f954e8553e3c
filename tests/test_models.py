"""Model fits: logistic coefficients against an independent Newton solver, forest sanity,
and persistence."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from holdwise.operators import encoding, forest, models, newton

# Made-up training rows: two categoricals and three numerics with a learnable label.
def _rows(n=400, seed=7):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        a, b, c = rng.normal(size=3)
        cat1 = ["x", "y", "z"][i % 3]
        cat2 = ["p", "q"][int(rng.random() < 0.3)]
        z = 0.8 * a - 0.5 * b + (0.7 if cat1 == "x" else 0.0) + (0.4 if cat2 == "q" else -0.2)
        y = int(rng.random() < 1 / (1 + np.exp(-z)))
        out.append((i, float(a), float(b), None if i % 17 == 0 else float(c), cat1, cat2, y))
    return out


@pytest.fixture(scope="module")
def fitted(spark):
    df = spark.createDataFrame(
        _rows(), "SEQ_ID long, n1 double, n2 double, n3 double, c1 string, c2 string, target_spoilage int"
    )
    spec = encoding.fit_design(df, numeric=["n1", "n2", "n3"], categorical=["c1", "c2"])
    model = models.fit_pipeline(df, spec, "logistic")
    return df, spec, model


def _newton(X, y, w, iters=50):
    """Minimise 0.5*|beta|^2 + sum(w * logloss) with an unpenalised intercept."""
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    theta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ theta))
        grad = Xb.T @ (w * (p - y)) + reg @ theta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_matches_newton(spark, fitted):
    _check_minimum(spark, *fitted)


def test_logistic_over_many_blocks_with_frequent_values(spark, fitted, monkeypatch):
    """The minimum is the same when rows lie in many blocks and some values have a column of their own."""
    df, _, _ = fitted
    monkeypatch.setattr(newton, "BLOCK_ROWS", 50)
    df = df.withColumn("c1", F.when(F.col("SEQ_ID") % 3 > 0, F.col("c1")).otherwise(F.concat(F.lit("rare "), F.col("SEQ_ID") % 40)))
    spec = encoding.fit_design(df, numeric=["n1", "n2", "n3"], categorical=["c1", "c2"])
    _check_minimum(spark, df, spec, models.fit_pipeline(df, spec, "logistic"), rtol=1e-7, atol=1e-8)


def _check_minimum(spark, df, spec, model, rtol=1e-4, atol=1e-5):
    long = encoding.design_long(df, spec).collect()
    ids = [r[0] for r in df.select("SEQ_ID").orderBy("SEQ_ID").collect()]
    index = {i: k for k, i in enumerate(ids)}
    X = np.zeros((len(ids), spec.size))
    for r in long:
        X[index[r["SEQ_ID"]], r["position"]] = r["value"]
    y = np.array([r[0] for r in df.orderBy("SEQ_ID").select("target_spoilage").collect()], dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    theta = _newton(X, y, w)
    coefs = {r["position"]: r["coefficient"] for r in models.coefficient_table(spark, model, spec).collect()}
    got = np.array([coefs[-1]] + [coefs[i] for i in range(spec.size)])
    assert np.allclose(got, theta, rtol=rtol, atol=atol), (got, theta)


def test_logistic_reads_only_the_columns_of_its_design(spark, fitted):
    """Rows are spread by their key, so a column that can't be hashed does no harm."""
    df, spec, model = fitted
    wider = df.withColumn("notes", F.create_map(F.lit("n"), F.col("SEQ_ID")))
    again = models.fit_pipeline(wider, spec, "logistic").stages[-1]
    assert np.allclose(again.coefficients.toArray(), model.stages[-1].coefficients.toArray())


def test_scores_and_unseen_categories(spark, fitted):
    df, spec, model = fitted
    unseen = df.limit(3).withColumn("c1", F.lit("never seen")).withColumn("n1", F.lit(None).cast("double"))
    scores = [r["p_spoilage"] for r in models.score(model, unseen).collect()]
    assert all(0.0 < p < 1.0 for p in scores)


def test_save_and_load_round_trip(spark, fitted):
    df, spec, model = fitted
    folder = tempfile.mkdtemp(prefix="holdwise-model-")
    path = models.save_model(model, folder, "logistic_regression")
    loaded, where = models.load_first(spark, [os.path.join(folder, "missing"), path])
    assert where == path
    a = models.score(model, df).orderBy("SEQ_ID").collect()
    b = models.score(loaded, df).orderBy("SEQ_ID").collect()
    assert [r["p_spoilage"] for r in a] == pytest.approx([r["p_spoilage"] for r in b], rel=1e-12)
    with pytest.raises(FileNotFoundError) as err:
        models.load_first(spark, ["/nonexistent/a", "/nonexistent/b", "/nonexistent/c"])
    assert "/nonexistent/a" in str(err.value) and "/nonexistent/c" in str(err.value)


def test_forest_importances_sum_to_one(spark, fitted):
    df, spec, _ = fitted
    model = models.fit_pipeline(df, spec, "forest", trees=20, depth=5)
    imp = [r["importance"] for r in models.forest_importance(spark, model, spec).collect()]
    assert sum(imp) == pytest.approx(1.0)
    assert imp == sorted(imp, reverse=True)


def test_forest_grows_the_trees_of_the_dense_design(spark, fitted, monkeypatch):
    """One tree on all rows and columns is the one that Spark grows on the design vectors, however the rows are stored."""
    df, _, _ = fitted
    monkeypatch.setattr(forest, "BLOCK_ROWS", 50)
    df = df.withColumns({c: F.round(c) for c in ("n1", "n2", "n3")})
    df = df.withColumn("c1", F.when(F.col("SEQ_ID") % 3 > 0, F.col("c1")).otherwise(F.concat(F.lit("rare "), F.col("SEQ_ID") % 11)))
    spec = encoding.fit_design(df, numeric=["n1", "n2", "n3"], categorical=["c1", "c2"])
    rows, n = models.weighted_training_rows(df)
    stages = models.preprocessor_stages(spec, df)
    estimator = models.forest_estimator(trees=1, depth=4).setFeatureSubsetStrategy("all").setBootstrap(False)
    ours = PipelineModel([*stages, models._fit_forest(rows, spec, stages, n, estimator)])
    dense = PipelineModel([*stages, estimator.fit(PipelineModel(stages).transform(rows))])
    assert ours.stages[-1].trees[0].numNodes == dense.stages[-1].trees[0].numNodes > 10
    assert np.allclose(ours.stages[-1].featureImportances.toArray(), dense.stages[-1].featureImportances.toArray())
    a, b = ([r["p_spoilage"] for r in models.score(m, df).orderBy("SEQ_ID").collect()] for m in (ours, dense))
    assert a == pytest.approx(b)


def test_forest_counts_only_rows_on_drawn_columns():
    """A node that drew few of many columns leaves its other rows unread."""
    codes = np.arange(1000, dtype=np.int32)  # one category, each row with a value of its own
    block = {"block": 0, "codes": codes.tobytes(), "label": (codes % 2).astype(np.uint8).tobytes()}
    counts = [b for b in forest._count(block, forest.Trees(3), 3, 0, 1000, 20, False, 42)]
    assert sum(sum(b["n0"].to_pylist()) + sum(b["n1"].to_pylist()) for b in counts) == 3 * 20


def test_forest_fits_a_category_with_very_many_values(spark, fitted):
    """A design of 100,002 columns takes no dense row; the frequent value still gets its splits."""
    value = F.when(F.col("id") % 2 == 0, F.lit("often")).otherwise(F.col("id").cast("string"))
    label = ((F.col("id") % 2 == 0) | (F.col("id") % 10 == 1)).cast("int")
    df = spark.range(200_000).select(F.col("id").alias("SEQ_ID"), value.alias("c"), (F.col("id") % 7).cast("double").alias("x"), label.alias("target_spoilage"))
    spec = encoding.fit_design(df, numeric=["x"], categorical=["c"])
    rows, n = models.weighted_training_rows(df)
    stages = models.preprocessor_stages(spec, df)
    estimator = models.forest_estimator(trees=2, depth=2).setFeatureSubsetStrategy("all")
    found = models._fit_forest(rows, spec, stages, n, estimator)
    assert found.numFeatures == 100_002
    assert found.featureImportances.toArray()[spec.names.index("cat__c_often")] > 0.9


def test_one_class_training_fails(spark, fitted):
    df, spec, _ = fitted
    with pytest.raises(ValueError):
        models.fit_pipeline(df.where("target_spoilage = 1"), spec, "logistic")


def test_pipeline_is_standard_spark_ml(fitted):
    _, _, model = fitted
    assert isinstance(model, PipelineModel)
