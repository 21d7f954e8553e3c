"""Model jobs: fitted preprocessing statistics, model fits, scoring, persistence and the
two end-to-end runs.

Each function takes the session and the folder holding the landed tables.  Fitted
models are stored under the job output folder (``spark.holdwise.outputDir``, else
beside the checkpoints).
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.operators import encoding, explain, metrics, models, policy, reports
from holdwise.operators.requests import recommend
from holdwise.operators.scores import threshold_label
from holdwise.plans import inputs
from holdwise.plans.outputs import output_path, write_parquet
from holdwise.settings import DEFAULT_SETUP
from holdwise.sources import tables
from holdwise.sources.sinks import write_csv, write_json

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"


def _train(spark: SparkSession, base: str) -> DataFrame:
    return inputs.split_features(spark, base).where(F.col(S.SPLIT) == "train")


def model_folder(spark: SparkSession) -> str:
    return output_path(spark, "models")


def logistic_candidates(spark: SparkSession) -> list[str]:
    """Locations searched for a saved logistic pipeline, in order."""
    root = model_folder(spark)
    return [os.path.join(root, LOGISTIC), os.path.join(root, "logistic"), output_path(spark, LOGISTIC)]


# ---------------------------------------------------------------- fitted statistics


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    return encoding.numeric_fills(_train(spark, base))


def approx_impute_median(spark: SparkSession, base: str) -> DataFrame:
    return encoding.approx_numeric_fills(_train(spark, base))


def standardize(spark: SparkSession, base: str) -> DataFrame:
    train = _train(spark, base)
    fills = {r["feature"]: r["fill_value"] for r in encoding.numeric_fills(train).collect() if r["fill_value"] is not None}
    return encoding.scaling(train, fills)


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    return encoding.category_modes(_train(spark, base))


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    return encoding.vocabulary(_train(spark, base))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    return encoding.class_weights(_train(spark, base))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    rows = inputs.split_features(spark, base)
    return encoding.assemble(rows, rows.where(F.col(S.SPLIT) == "train"))


# ---------------------------------------------------------------- model fits


def _fit(spark: SparkSession, base: str, kind: str, columns: list[str] = inputs.FEATURE_INPUTS, **kw):
    rows = inputs.split_modeling(spark, base, columns=columns)
    train = rows.where(F.col(S.SPLIT) == "train")
    spec = encoding.fit_design(train)
    return rows, spec, models.fit_pipeline(train, spec, kind, **kw)


def logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    _, spec, model = _fit(spark, base, "logistic")
    return models.coefficient_table(spark, model, spec)


def forest_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per-tree summary of the fitted forest: depth, node count and tree weight."""
    _, _, model = _fit(spark, base, "forest")
    rf = model.stages[-1]
    rows = [(i, t.depth, t.numNodes, float(w)) for i, (t, w) in enumerate(zip(rf.trees, rf.treeWeights))]
    return spark.createDataFrame(rows, "tree int, depth int, n_nodes int, weight double")


def score_risk(spark: SparkSession, base: str) -> DataFrame:
    rows, _, model = _fit(spark, base, "logistic")
    return models.score(model, rows, keep=(S.SEQ_ID, S.SPLIT))


def logistic_importance(spark: SparkSession, base: str) -> DataFrame:
    _, spec, model = _fit(spark, base, "logistic")
    return models.logistic_importance(models.coefficient_table(spark, model, spec))


def top_features(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return logistic_importance(spark, base).where(F.col("rank") <= k)


def explain_scores(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature moves a test sequence's log-odds from those of an average training sequence."""
    rows, spec, model = _fit(spark, base, "logistic")
    train, test = (rows.where(F.col(S.SPLIT) == side) for side in ("train", "test"))
    return explain.contributions(test, train, spec, model.stages[-1].coefficients.toArray().tolist())


def forest_importance(spark: SparkSession, base: str) -> DataFrame:
    _, spec, model = _fit(spark, base, "forest")
    return models.forest_importance(spark, model, spec)


def _evaluate(rows: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    scored = models.score(model, rows, keep=(S.SEQ_ID, S.SPLIT, S.LABEL))
    scored = threshold_label(scored.withColumn("y_true", F.col(S.LABEL)).withColumn("model_name", F.lit(name)))
    return metrics.evaluate_classifier(scored)


def _write_metrics(report: DataFrame, name: str) -> DataFrame:
    """Write the metrics as JSON, with each model's per-class test report inside."""
    counts = report.withColumns({c: F.col(f"test_{c}") for c in ("tn", "fp", "fn", "tp")})
    entries = metrics.classification_report(counts, report.columns)
    entry = F.struct("entry", "precision", "recall", "f1_score", "support")
    nested = entries.groupBy(*report.columns).agg(F.sort_array(F.collect_list(entry)).alias("test_report"))
    return write_json(nested, name, single_file=True)


def boosted_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit, save and evaluate boosted trees; return the test rows with their probability.

    Metrics are written as JSON and feature importances as CSV.
    """
    rows, spec, model = _fit(spark, base, "boosted")
    models.save_model(model, model_folder(spark), BOOSTED)
    _write_metrics(_evaluate(rows, model, BOOSTED), f"metrics_{BOOSTED}")
    write_csv(models.forest_importance(spark, model, spec), f"importance_{BOOSTED}")
    return models.score(model, rows.where(F.col(S.SPLIT) == "test"), keep=(S.SEQ_ID, F.col(S.LABEL).alias("y_true")))


def train_and_evaluate(spark: SparkSession, base: str, kind: str = "logistic") -> DataFrame:
    """Fit one named model, evaluate it on train and test, save it and write its metrics."""
    name = LOGISTIC if kind == "logistic" else FOREST
    rows, _, model = _fit(spark, base, kind)
    models.save_model(model, model_folder(spark), name)
    return _write_metrics(_evaluate(rows, model, name), f"metrics_{name}")


def model_save(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store both pipelines; report where and what was stored."""
    stored = []
    for kind, name in (("logistic", LOGISTIC), ("forest", FOREST)):
        _, spec, model = _fit(spark, base, kind)
        path = models.save_model(model, model_folder(spark), name)
        stored.append((name, path, len(PipelineModel.load(path).stages), spec.size))
    return spark.createDataFrame(
        stored,
        "model_name string, path string, n_stages int, n_features int",
    )


def _saved_logistic(spark: SparkSession, base: str) -> tuple[PipelineModel, str]:
    try:
        return models.load_first(spark, logistic_candidates(spark))
    except FileNotFoundError:
        _, _, model = _fit(spark, base, "logistic")
        models.save_model(model, model_folder(spark), LOGISTIC)
        return models.load_first(spark, logistic_candidates(spark))


def refit_logistic(spark: SparkSession, base: str) -> PipelineModel:
    """Fit the logistic pipeline on the training rows, store it, and return it as loaded again."""
    _, _, model = _fit(spark, base, "logistic")
    return PipelineModel.load(models.save_model(model, model_folder(spark), LOGISTIC))


def model_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the first saved logistic pipeline and score the test rows; fail when none exists."""
    model, path = models.load_first(spark, logistic_candidates(spark))
    rows = inputs.split_features(spark, base).where(F.col(S.SPLIT) == "test")
    return models.score(model, rows).withColumn("model_path", F.lit(path))


# ---------------------------------------------------------------- requests


def recommend_batch(spark: SparkSession, base: str) -> DataFrame:
    """Score each distinct hold request with the saved logistic model and pick a hold."""
    from holdwise.operators.dedupe import distinct_requests

    model, _ = _saved_logistic(spark, base)
    requests = distinct_requests(tables.hold_requests(spark, base))
    scored = model.transform(requests).withColumn("p_spoilage", vector_to_array("probability")[1])
    out = recommend(scored.select(*requests.columns, "p_spoilage"))
    return out.select(
        "request_id", S.SEQ_ID, "p_spoilage", "severity_proxy", "beta_proxy",
        "max_hold_used", "recommended_hold", "recommended_cost", "cost_no_hold", "status",
    )


# ---------------------------------------------------------------- end-to-end runs


def training_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean, split, fit and evaluate both models, save them, then decide and report.

    Grid decisions use the logistic model's own test scores with the training-run cost
    case.  Written as reports: the label distribution, both models' feature importances, the
    policy comparison, the sensitivity sweep and the hold shares.  Returns the metrics of both
    models, each with its per-class report.
    """
    rows = inputs.split_features(spark, base)
    train = rows.where(F.col(S.SPLIT) == "train")
    spec = encoding.fit_design(train)
    write_csv(reports.target_distribution(rows), "training_target_distribution")
    results = []
    scored_test = None
    for kind, name in (("logistic", LOGISTIC), ("forest", FOREST)):
        model = models.fit_pipeline(train, spec, kind)
        models.save_model(model, model_folder(spark), name)
        results.append(_evaluate(rows, model, name))
        if kind == "logistic":
            importance = models.logistic_importance(models.coefficient_table(spark, model, spec))
        else:
            importance = models.forest_importance(spark, model, spec)
        write_csv(importance, f"training_importance_{name}")
        if kind == "logistic":
            scored_test = models.score(model, rows.where(F.col(S.SPLIT) == "test"), keep=rows.columns)
    report = results[0].unionByName(results[1])
    report = _write_metrics(report, "training_metrics")
    costs = inputs.cost_case(spark, base, "training_run")
    decisions = write_parquet(policy.decision_table(scored_test, costs), "training_decisions")
    write_csv(reports.policy_comparison(decisions).select("policy", "avg_expected_cost"), "training_policy_comparison")
    cases = inputs.sweep_cases(spark, base).select("disruption_cost", "delay_cost_per_min", "hold_options")
    holds = sorted({int(h) for r in cases.select("hold_options").collect() for h in r[0]})
    sweep = policy.sweep_decisions(scored_test, cases)
    write_csv(reports.sensitivity_summary(sweep, holds), "training_sensitivity_summary")
    write_csv(reports.hold_shares(sweep, holds), "training_hold_shares")
    return report


def decision_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit the forest, score the test rows, write the binary table and its summary."""
    rows, _, model = _fit(spark, base, "forest", columns=[*inputs.FEATURE_INPUTS, *S.EXTRA_NUMERIC])
    models.save_model(model, model_folder(spark), FOREST)
    test = rows.where(F.col(S.SPLIT) == "test")
    scored = models.score(model, test, keep=test.columns)
    scored = threshold_label(scored.withColumn("y_true", F.col(S.LABEL)))
    from holdwise.plans.decisions import BINARY_COLUMNS

    table = write_parquet(policy.binary_decision(scored).select(*BINARY_COLUMNS), "decision_job_table")
    return write_json(reports.decision_summary(table), "decision_job_summary", single_file=True)
