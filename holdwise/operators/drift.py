"""How far the distribution of each feature has moved between two splits of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.features import nan_to_null
from holdwise.operators.staging import stage
from holdwise.operators.stats import running_totals


def feature_drift(
    rows: DataFrame, numeric: Sequence[str] = S.NUMERIC, categorical: Sequence[str] = S.CATEGORICAL, split: str = S.SPLIT
) -> DataFrame:
    """``feature``, ``n_train``, ``n_test`` and ``drift``, from 0 (alike) to 1 (apart).

    A numeric feature's drift is the largest gap between the two splits' shares of values up
    to any point (the Kolmogorov-Smirnov distance); a categorical one's is half the sum of the
    gaps between its values' shares (the total variation).  Null and NaN don't count.  Drift
    is null when a split has no value.  Values are counted once for all features, so only
    distinct values are ordered.
    """
    items = [F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("number"), F.lit(None).cast("string").alias("text")) for f in numeric]
    items += [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(f).cast("string").alias("text")) for f in categorical]
    known = rows.select(F.col(split).alias("_split"), F.inline(F.array(*items))).where("number is not null or text is not null")
    train, test = (F.count_if(F.col("_split") == side) for side in ("train", "test"))
    counts = stage(known.groupBy("feature", "number", "text").agg(train.alias("train"), test.alias("test")), "feature-values")
    totals = counts.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))

    def gap(a: str, b: str):
        return F.abs(F.try_divide(F.col(a).cast("double"), F.col("n_train")) - F.try_divide(F.col(b).cast("double"), F.col("n_test")))

    reached = running_totals(counts.where("number is not null"), ["feature"], "number", ["train", "test"], stored=True)
    apart = reached.join(totals, "feature").groupBy("feature").agg(F.max(gap("cum_train", "cum_test")).alias("drift"))
    varied = counts.where("text is not null").join(totals, "feature").groupBy("feature").agg((F.sum(gap("train", "test")) / 2).alias("drift"))
    features = rows.sparkSession.createDataFrame([(f,) for f in (*numeric, *categorical)], "feature string")
    out = features.join(totals, "feature", "left").join(apart.unionByName(varied), "feature", "left")
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test")]
    return out.select("feature", *counted, "drift")
