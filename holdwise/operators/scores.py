"""Attach external risk scores to modeling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise import schema as S


def threshold_label(df: DataFrame, threshold: float = 0.5, p: str = "p_spoilage", out: str = "pred_label") -> DataFrame:
    """Add a 0/1 prediction: 1 when ``p >= threshold`` (exactly the threshold gives 1)."""
    return df.withColumn(out, F.when(F.col(p) >= F.lit(float(threshold)), 1).otherwise(0).cast("int"))


def attach_scores(split_rows: DataFrame, latest: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Inner join of split modeling rows with latest scores on ``SEQ_ID``.

    One row per (SEQ_ID, model_name) present on both sides, with ``y_true``,
    ``p_spoilage`` and ``pred_label``; all modeling columns are kept for later steps.
    Both sides are keyed by ``SEQ_ID`` and of similar size, so Spark plans a
    shuffled join; adaptive execution broadcasts a side that turns out small.
    """
    scored = split_rows.join(latest.select("SEQ_ID", "model_name", "p_spoilage"), S.SEQ_ID)
    scored = scored.withColumn("y_true", F.col(S.LABEL).cast("int"))
    return threshold_label(scored, threshold)
