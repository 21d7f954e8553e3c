"""Exact running totals and order statistics over large tables.

Both rest on one idea: split the ordered key range into buckets whose boundaries come
from approximate quantiles, run the window inside each bucket, and add per-bucket
offsets from a small table with one row per (group, bucket).  Boundaries are literals in
the plan, so bucket assignment is a deterministic function of the row; they only affect
balance, never the result.  Keys must be unique within a group (aggregate first), which
also means a hot value cannot overload a bucket.  The ordered input is stored once before
the boundaries are chosen, so the upstream plan runs once rather than once per pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.operators.staging import stage

_BUCKET = "_bucket"


def bucket_count(df: DataFrame) -> int:
    """Buckets per ordered scan: a few per shuffle partition, within fixed bounds."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(16, min(4096, 4 * parts))


def quantile_splits(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Strictly increasing split points for ``Bucketizer``, open at both ends."""
    probs = [i / buckets for i in range(1, buckets)]
    finite = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))
    cuts = finite.approxQuantile(col, probs, 1.0 / (4 * buckets)) if probs else []
    inner = sorted({float(c) for c in cuts if c == c and abs(c) != float("inf")}) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def add_bucket(df: DataFrame, col: str, splits: list[float], out: str = _BUCKET) -> DataFrame:
    """Bucket index of a double column (NaN gets its own last bucket)."""
    b = Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep")
    return b.transform(df)


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    sums: Sequence[str],
    ascending: bool = True,
    prefix: str = "cum_",
    stored: bool = False,
) -> DataFrame:
    """Add ``cum_<c>``: inclusive running sums of ``sums`` per group in ``order_col`` order.

    ``order_col`` must be a non-null double unique within each group.  The result is
    exact: integer sums stay integers.  ``stored`` says that ``df`` is a stored table already.
    """
    groups = list(groups)
    key = "_order_key"
    # Stored once: the boundary pass and the window pass both read this copy.
    keyed = df.withColumn(key, F.col(order_col).cast("double"))
    keyed = keyed if stored else stage(keyed, "running-totals")
    splits = quantile_splits(keyed, key, bucket_count(df))
    bucketed = add_bucket(keyed, key, splits)
    totals = bucketed.groupBy(*groups, _BUCKET).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    bucket_order = F.col(_BUCKET).asc() if ascending else F.col(_BUCKET).desc()
    before = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *groups,
        _BUCKET,
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    row_order = F.col(key).asc() if ascending else F.col(key).desc()
    upto = Window.partitionBy(*groups, _BUCKET).orderBy(row_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = bucketed.join(offsets, [*groups, _BUCKET])
    out = joined.select(
        *df.columns,
        *[(F.sum(c).over(upto) + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in sums],
    )
    return out


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Count of each non-null, non-NaN ``value`` per group: columns groups, value, ``_cnt``."""
    v = F.col(value)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def values_at_ranks(
    counts: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: dict[str, Column],
) -> DataFrame:
    """Values at 0-based ranks of each group's ascending order.

    ``counts`` is a :func:`value_counts` table.  ``ranks`` maps an output name to an
    expression over ``_n`` (the group's value count).  Returns groups, ``_n`` and one
    column per rank (null when the rank is out of range).
    """
    groups = list(groups)
    counts = stage(counts, "value-counts")
    sizes = counts.groupBy(*groups).agg(F.sum("_cnt").alias("_n"))
    sizes = sizes.select(*groups, "_n", *[expr.alias(f"_r_{name}") for name, expr in ranks.items()])
    cum = running_totals(counts, groups, value, ["_cnt"], stored=True)
    first = F.col("cum__cnt") - F.col("_cnt")
    last = F.col("cum__cnt") - F.lit(1)
    joined = cum.join(sizes, groups) if groups else cum.crossJoin(F.broadcast(sizes))
    picks = joined.groupBy(*groups).agg(
        *[
            F.max(
                F.when((F.col(f"_r_{name}") >= first) & (F.col(f"_r_{name}") <= last), F.col(value))
            ).alias(name)
            for name in ranks
        ]
    )
    if not groups:
        return sizes.select("_n").crossJoin(picks)
    return sizes.select(*groups, "_n").join(picks, groups, "left")


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Linearly interpolated quantiles per group, as pandas and NumPy define them.

    For probability ``q`` the position is ``(n - 1) * q``, counted from 0; the value is
    interpolated between the order statistics around it.  A median (``q = 0.5``) is the
    mean of the two middle values for an even count.  Null and NaN values are ignored.
    Returns groups, ``n_values`` and one column per name in ``probs``.
    """
    groups = list(groups)
    counts = value_counts(df, groups, value)
    ranks: dict[str, Column] = {}
    for name, q in probs.items():
        pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(q))
        ranks[f"{name}__lo"] = F.floor(pos).cast("long")
        ranks[f"{name}__hi"] = F.ceil(pos).cast("long")
    at = values_at_ranks(counts, groups, value, ranks)
    cols = []
    for name, q in probs.items():
        lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        if q == 0.5:
            cols.append(((lo + hi) / F.lit(2.0)).alias(name))
        else:
            pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(q))
            frac = pos - F.floor(pos)
            cols.append((lo + (hi - lo) * frac).alias(name))
    return at.select(*groups, F.col("_n").cast("long").alias("n_values"), *cols)
