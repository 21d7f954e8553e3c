"""Classifiers on the fitted design: class-weighted logistic regression and random forest, and boosted trees.

The fitted preprocessing becomes standard, persistable Spark ML stages: a
``SQLTransformer`` that fills and scales numerics and fills categories with their mode,
``StringIndexerModel`` with the training vocabulary in code-point order (unseen values go
to an extra index), ``OneHotEncoder`` that drops exactly that extra index (so an unseen
value encodes as all zeros), and a ``VectorAssembler``.  The classifier is the last
stage, and the whole ``PipelineModel`` is saved and loaded as one unit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.operators import forest, newton
from holdwise.operators.encoding import DesignSpec, class_weights
from holdwise.settings import DEFAULT_SETUP, TrainingSetup

FEATURES_COL = "features"
WEIGHT_COL = "_class_weight"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fill_statement(spec: DesignSpec) -> str:
    parts = ["*"]
    for f, fill, mean, scale in spec.numeric:
        x = f"coalesce(nanvl(CAST({_quote(f)} AS DOUBLE), CAST(NULL AS DOUBLE)), {fill!r})"
        parts.append(f"(({x}) - {mean!r}) / {scale!r} AS {_quote('num__' + f)}")
    for f, mode, _ in spec.categorical:
        v = f"CAST({_quote(f)} AS STRING)"
        if mode is not None:
            v = f"coalesce({v}, {_sql_str(mode)})"
        parts.append(f"{v} AS {_quote('_cat_' + f)}")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def preprocessor_stages(spec: DesignSpec, train: DataFrame) -> list:
    """Fitted stages turning raw feature columns into the ``features`` vector."""
    fill = SQLTransformer(statement=_fill_statement(spec))
    cats = [f for f, _, _ in spec.categorical]
    stages = [fill]
    inputs = [f"num__{f}" for f, *_ in spec.numeric]
    if cats:
        # One indexer per feature: vocabularies differ in length.
        indexers = [
            StringIndexerModel.from_labels(
                list(vocab), inputCol=f"_cat_{f}", outputCol=f"_idx_{f}", handleInvalid="keep"
            )
            for f, _, vocab in spec.categorical
        ]
        encoder = OneHotEncoder(
            inputCols=[f"_idx_{f}" for f in cats], outputCols=[f"_ohe_{f}" for f in cats], dropLast=True
        )
        # Category counts come from the indexers' column metadata, so this fit reads no rows.
        encoder_model = encoder.fit(PipelineModel([fill, *indexers]).transform(train.limit(0)))
        stages += [*indexers, encoder_model]
        inputs += [f"_ohe_{f}" for f in cats]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES_COL, handleInvalid="error"))
    return stages


def rate_stages(spec: DesignSpec, stages: list, rows: DataFrame, setup: TrainingSetup = DEFAULT_SETUP) -> list:
    """The fills and indexers of ``stages``, then one column per category: its smoothed rate of label 1.

    Trees keep every feature of a row in a dense array, which one column per category value
    would make thousands of numbers long.
    """
    cats = [f for f, *_ in spec.categorical]
    stages = stages[: 1 + len(cats)]
    inputs = [f"num__{f}" for f, *_ in spec.numeric]
    if cats:
        encoder = TargetEncoder(
            inputCols=[f"_idx_{f}" for f in cats], outputCols=[f"_rate_{f}" for f in cats], labelCol="label",
            targetType="binary", smoothing=setup.boosted_smoothing, handleInvalid="keep",
        )
        # The encoder hands on that its inputs were categories; a sum is a plain number.
        plain = ", ".join(f"{_quote('_rate_' + f)} + 0D AS {_quote('rate__' + f)}" for f in cats)
        encoded = encoder.fit(PipelineModel(stages).transform(rows))
        stages = [*stages, encoded, SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__")]
        inputs += [f"rate__{f}" for f in cats]
    return [*stages, VectorAssembler(inputCols=inputs, outputCol=FEATURES_COL, handleInvalid="error")]


def weighted_training_rows(train: DataFrame, label: str = S.LABEL) -> tuple[DataFrame, int]:
    """Training rows with balanced class weights, and the training row count.

    Fails when the training rows hold fewer than two classes.
    """
    weights = class_weights(train, label).collect()
    if len(weights) < 2:
        raise ValueError("training rows must contain both classes")
    n = sum(r["n_rows"] for r in weights)
    table = train.sparkSession.createDataFrame(
        [(r["label"], float(r["weight"])) for r in weights], f"_label int, {WEIGHT_COL} double"
    )
    rows = train.join(F.broadcast(table), F.col(label).cast("int") == F.col("_label")).drop("_label")
    return rows.withColumn("label", F.col(label).cast("double")), n


def logistic_estimator(n_train: int, setup: TrainingSetup = DEFAULT_SETUP) -> LogisticRegression:
    """L2 logistic regression equal to C = 1 with balanced weights.

    Spark minimises ``sum(w * loss) / sum(w) + regParam / 2 * |w|^2``; balanced weights
    sum to n, so ``regParam = 1 / n`` gives ``sum(w * loss) + |w|^2 / 2`` up to a factor.
    """
    return LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol="label",
        weightCol=WEIGHT_COL,
        regParam=1.0 / float(n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=setup.logistic_max_iter,
        tol=setup.logistic_tol,
    )


def _fit_logistic(rows: DataFrame, spec: DesignSpec, stages: list, n_train: int, setup: TrainingSetup) -> LogisticRegressionModel | None:
    """The model of :func:`logistic_estimator` by Newton's method; None when the short categories have too many values."""
    sizes = [len(vocab) for _, _, vocab in spec.categorical]
    found = newton.fit(
        PipelineModel(stages[: 1 + len(sizes)]).transform(rows), [f"num__{f}" for f, *_ in spec.numeric],
        [f"_idx_{f}" for f, *_ in spec.categorical], sizes, "label", WEIGHT_COL, n_train,
        setup.newton_max_columns, setup.logistic_max_iter, setup.logistic_tol,
        [S.SEQ_ID] if S.SEQ_ID in rows.columns else [],
    )
    if found is None:
        return None
    intercept, weights = Vectors.dense([found[0]]), Matrices.dense(1, spec.size, found[1])
    # Bounds that leave no room make the estimator return exactly these coefficients.
    bounds = {"lowerBoundsOnCoefficients": weights, "upperBoundsOnCoefficients": weights}
    bounds |= {"lowerBoundsOnIntercepts": intercept, "upperBoundsOnIntercepts": intercept, "maxIter": 0}
    estimator = logistic_estimator(n_train, setup)
    ends = [(y, 1.0, Vectors.dense(np.full(spec.size, y))) for y in (0.0, 1.0)]
    return estimator.setParams(**bounds).fit(rows.sparkSession.createDataFrame(ends, ["label", WEIGHT_COL, FEATURES_COL]))


def forest_estimator(setup: TrainingSetup = DEFAULT_SETUP, trees: int | None = None, depth: int | None = None) -> RandomForestClassifier:
    """Class-weighted random forest with leaves of at least ``forest_min_leaf`` rows."""
    return RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol="label",
        weightCol=WEIGHT_COL,
        numTrees=trees or setup.forest_trees,
        maxDepth=depth or setup.forest_max_depth,
        minInstancesPerNode=setup.forest_min_leaf,
        featureSubsetStrategy="sqrt",
        maxBins=setup.forest_max_bins,
        seed=setup.forest_seed,
    )


def _fit_forest(rows: DataFrame, spec: DesignSpec, stages: list, n_train: int, estimator: RandomForestClassifier) -> RandomForestClassificationModel:
    """The model of ``estimator``, grown from one code per feature instead of the dense design."""
    sizes = [len(vocab) for _, _, vocab in spec.categorical]
    weights = [r[1] for r in rows.groupBy("label").agg(F.first(WEIGHT_COL)).orderBy("label").collect()]
    return forest.fit(
        PipelineModel(stages[: 1 + len(sizes)]).transform(rows), [f"num__{f}" for f, *_ in spec.numeric],
        [f"_idx_{f}" for f, *_ in spec.categorical], sizes, "label", n_train, weights, estimator,
    )


def boosted_estimator(setup: TrainingSetup = DEFAULT_SETUP) -> GBTClassifier:
    """Gradient-boosted trees for the log loss.

    Rows are unweighted, so that the probabilities keep to the true share of disrupted rows.
    """
    return GBTClassifier(
        featuresCol=FEATURES_COL,
        labelCol="label",
        maxIter=setup.boosted_trees,
        maxDepth=setup.boosted_max_depth,
        stepSize=setup.boosted_step,
        minInstancesPerNode=setup.boosted_min_leaf,
        seed=setup.boosted_seed,
        maxMemoryInMB=setup.forest_max_memory_mb,
        cacheNodeIds=True,
    )


def fit_pipeline(train: DataFrame, spec: DesignSpec, kind: str, setup: TrainingSetup = DEFAULT_SETUP, **kw) -> PipelineModel:
    """Fit preprocessing plus a ``logistic``, ``forest`` or ``boosted`` classifier on training rows."""
    rows, n = weighted_training_rows(train)
    stages = preprocessor_stages(spec, train)
    if kind == "logistic":
        if model := _fit_logistic(rows, spec, stages, n, setup):
            return PipelineModel([*stages, model])
        est = logistic_estimator(n, setup)
    elif kind == "forest":
        return PipelineModel([*stages, _fit_forest(rows, spec, stages, n, forest_estimator(setup, kw.get("trees"), kw.get("depth")))])
    elif kind == "boosted":
        stages = rate_stages(spec, stages, rows, setup)
        est = boosted_estimator(setup)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    prepared = PipelineModel(stages).transform(rows).select(FEATURES_COL, "label", WEIGHT_COL)
    prepared = prepared.persist()
    try:
        model = est.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel([*stages, model])


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = (S.SEQ_ID,), out: str = "p_spoilage") -> DataFrame:
    """Positive-class probability of every row; unseen categories encode as zeros."""
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias(out))


def coefficient_table(spark: SparkSession, model: PipelineModel, spec: DesignSpec) -> DataFrame:
    """position, feature, coefficient for every design position, plus the intercept at -1."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    rows = [(i, name, float(c)) for i, (name, c) in enumerate(zip(spec.names, coefs))]
    rows.append((-1, "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def logistic_importance(coefs: DataFrame) -> DataFrame:
    """Design features ranked by absolute coefficient (ties by position); one row per feature."""
    body = coefs.where(F.col("position") >= 0).withColumn("abs_coefficient", F.abs("coefficient"))
    w = Window.orderBy(F.col("abs_coefficient").desc(), F.col("position").asc())
    return body.select(
        "feature", "coefficient", "abs_coefficient", F.row_number().over(w).cast("int").alias("rank")
    )


def forest_importance(spark: SparkSession, model: PipelineModel, spec: DesignSpec) -> DataFrame:
    """Impurity-based importance per feature of a forest or boosted trees, largest first.

    A forest has the design's features, boosted trees one per categorical feature.
    """
    trees = model.stages[-1]
    imp = trees.featureImportances.toArray().tolist()
    names = spec.names
    if isinstance(trees, GBTClassificationModel):
        names = [f"num__{f}" for f, *_ in spec.numeric] + [f"cat__{f}" for f, *_ in spec.categorical]
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(names, imp, strict=True))]
    df = spark.createDataFrame(rows, "position int, feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("position").asc()).select("feature", "importance")


def save_model(model: PipelineModel, folder: str, name: str) -> str:
    """Store a fitted pipeline under ``folder/name``, replacing an earlier copy."""
    path = os.path.join(folder, name)
    model.write().overwrite().save(path)
    return path


def load_first(spark: SparkSession, candidates: Sequence[str]) -> tuple[PipelineModel, str]:
    """Load the first candidate location that exists; fail naming all of them if none does.

    A model that is there but can't be read is an error, not a missing one.
    """
    for path in candidates:
        try:
            return PipelineModel.load(path), path
        except Exception as problem:
            if not re.search("Input path does not exist|PATH_NOT_FOUND", str(problem)):
                raise
    raise FileNotFoundError("no saved model found; looked in: " + ", ".join(candidates))
