"""Explain a logistic model's scores: what each feature adds to the log-odds of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.features import nan_to_null
from holdwise.operators.encoding import DesignSpec, design_long


def contributions(rows: DataFrame, train: DataFrame, spec: DesignSpec, weights: Sequence[float], id_col: str = S.SEQ_ID) -> DataFrame:
    """``id_col``, ``feature``, ``contribution``: log-odds over those of an average training row.

    A feature's contribution is its weight times the distance of the row's design value from the
    training mean, summed over the feature's design positions.  A category unseen in training has
    no position of its own and gets what the absence of all others says.  The contributions of a
    row add up to its log-odds less those of the average training row.
    """
    spark, offsets = rows.sparkSession, spec.offsets()
    places = [(i, f, None) for i, (f, *_) in enumerate(spec.numeric)]
    places += [(offsets[f] + slot, f, c) for f, _, known in spec.categorical for slot, c in enumerate(known)]
    table = spark.createDataFrame([(*p, float(weights[p[0]])) for p in places], "position int, feature string, category string, weight double")
    means = design_long(train, spec).groupBy("position").agg(F.sum("value").alias("_sum")).crossJoin(train.agg(F.count(F.lit(1)).alias("_n")))
    usual = table.join(means, "position").groupBy("feature").agg(F.sum(F.col("weight") * F.col("_sum") / F.col("_n")).alias("_usual"))

    items = []
    for f, fill, mean, scale in spec.numeric:
        filled = F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(fill))
        items.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("string").alias("category"), ((filled - F.lit(mean)) / F.lit(scale)).alias("_x")))
    for f, mode, _ in spec.categorical:
        items.append(F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(mode)).alias("category"), F.lit(1.0).alias("_x")))
    values = rows.select(id_col, F.inline(F.array(*items))).alias("v")
    same = (F.col("v.feature") == F.col("k.feature")) & F.col("v.category").eqNullSafe(F.col("k.category"))
    weighed = values.join(table.alias("k"), same, "left").select(id_col, "v.feature", (F.col("_x") * F.coalesce("weight", F.lit(0.0))).alias("_own"))
    # At most one row per model feature.
    return weighed.join(F.broadcast(usual), "feature").select(id_col, "feature", (F.col("_own") - F.col("_usual")).alias("contribution"))
