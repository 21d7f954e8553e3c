"""Evaluation jobs over the external scores attached to the modeling rows.

Each function takes the session and the folder holding the landed tables.  Metrics are
grouped by ``model_name``, so every score source is evaluated in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.operators import metrics
from holdwise.plans import inputs
from holdwise.sources import tables
from holdwise.sources.sinks import write_json

MODEL = "model_name"


def _test_rows(spark: SparkSession, base: str) -> DataFrame:
    return inputs.scored(spark, base).where(F.col(S.SPLIT) == "test").select(
        S.SEQ_ID, MODEL, S.START_TS, "y_true", "p_spoilage", "pred_label"
    )


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.areas(_test_rows(spark, base), [MODEL]).select(MODEL, "n_rows", "n_pos", "roc_auc")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return metrics.areas(_test_rows(spark, base), [MODEL]).select(MODEL, "pr_auc")


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion(_test_rows(spark, base), [MODEL])


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion(_test_rows(spark, base), [MODEL]), [MODEL])


def roc_points(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_points(_test_rows(spark, base), [MODEL])


def pr_points(spark: SparkSession, base: str) -> DataFrame:
    return metrics.pr_points(_test_rows(spark, base), [MODEL])


def evaluate_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train and test areas and test confusion counts per model, written as JSON."""
    rows = inputs.scored(spark, base).select(MODEL, S.SPLIT, "y_true", "p_spoilage", "pred_label")
    return write_json(metrics.evaluate_classifier(rows), "evaluate_classifier", single_file=True)


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Areas of every model over only the test sequences that all models scored."""
    all_models = tables.risk_scores(spark, base).select(MODEL).distinct()
    common = metrics.common_rows(_test_rows(spark, base), all_models)
    a = metrics.two_class_only(metrics.areas(common, [MODEL])).select(MODEL, F.col("n_rows").alias("n_common"), "roc_auc", "pr_auc")
    return metrics.rank_by_auc(a)


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_roc_auc(_test_rows(spark, base), [MODEL])


def roc_auc_by_month(spark: SparkSession, base: str) -> DataFrame:
    rows = _test_rows(spark, base).withColumn("month", F.trunc(F.col(S.START_TS).cast("date"), "month"))
    return metrics.areas(rows, [MODEL, "month"]).select(MODEL, "month", "n_rows", "n_pos", "roc_auc")


def calibration_by_bin(spark: SparkSession, base: str) -> DataFrame:
    """How well each model's held-out probabilities match observed spoilage, per score tenth.

    The hold policies price expected disruption directly from the probability, so a
    model that is well ranked (high ROC area) but over- or under-confident still
    recommends the wrong holds; this table shows where.
    """
    return metrics.calibration(_test_rows(spark, base), [MODEL])
