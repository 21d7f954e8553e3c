"""Fitted preprocessing: median and mode fills, standard scaling and one-hot vocabularies.

Statistics are fitted on training rows only, as distributed aggregates over a long
(feature, value) form, so all features are fitted in one pass.  Medians are exact (a
distributed selection over distinct values); :func:`approx_numeric_fills` offers a
bounded-memory sketch for very large tables.  One row per feature reaches the Spark driver.
The category vocabulary is a stored table; only a classifier's design collects it.

Design positions: first ``num__<feature>`` for each numeric with a fill value, in
feature order, then ``cat__<feature>_<category>`` for each vocabulary entry of FLEET,
BASE, DIVISION and FLIGHT_PATTERN in that order, categories in code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.features import nan_to_null
from holdwise.operators.ordering import with_positions
from holdwise.operators.stats import exact_quantiles


def _long_numeric(train: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value")) for f in features]
    )
    return train.select(F.inline(pairs))


def _long_categorical(train: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    return train.select(F.inline(pairs))


def _feature_list(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    rows = [(f, i) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, _order int")


def numeric_fills(train: DataFrame, features: Sequence[str] = S.NUMERIC) -> DataFrame:
    """feature, fill_value (exact median of non-null, non-NaN values), n_values."""
    med = exact_quantiles(_long_numeric(train, features), ["feature"], "value", {"fill_value": 0.5})
    out = _feature_list(train.sparkSession, features).join(med, "feature", "left")
    return out.select(
        "feature", "fill_value", F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"), "_order"
    ).orderBy("_order").drop("_order")


def approx_numeric_fills(train: DataFrame, features: Sequence[str] = S.NUMERIC, accuracy: int = 100_000) -> DataFrame:
    """feature, fill_value (sketch median: an actual value near the middle rank), n_values."""
    long = _long_numeric(train, features)
    agg = long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("fill_value"), F.count("value").alias("n_values")
    )
    out = _feature_list(train.sparkSession, features).join(agg, "feature", "left")
    return out.select(
        "feature", "fill_value", F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"), "_order"
    ).orderBy("_order").drop("_order")


def _fill_expr(feature: str, fill: float) -> Column:
    return F.coalesce(nan_to_null(F.col(feature).cast("double")), F.lit(float(fill)))


def scaling(train: DataFrame, fills: dict[str, float]) -> DataFrame:
    """feature, mean, scale (population sd of the filled values; 0 reported as 1)."""
    feats = [f for f in fills]
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _fill_expr(f, fills[f]).alias("value")) for f in feats])
    long = train.select(F.inline(pairs))
    agg = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("_sd"))
    out = _feature_list(train.sparkSession, feats).join(agg, "feature")
    return out.select(
        "feature", "mean", F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"), "_order"
    ).orderBy("_order").drop("_order")


def category_modes(train: DataFrame, features: Sequence[str] = S.CATEGORICAL) -> DataFrame:
    """feature, fill_value (commonest value, smallest on ties), n_rows."""
    counts = (
        _long_categorical(train, features)
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("_b"))
    out = _feature_list(train.sparkSession, features).join(best, "feature", "left")
    return out.select(
        "feature", F.col("_b.v").alias("fill_value"), (-F.col("_b.neg_n")).cast("long").alias("n_rows"), "_order"
    ).orderBy("_order").drop("_order")


def vocabulary(train: DataFrame, features: Sequence[str] = S.CATEGORICAL, modes: dict[str, str] | None = None) -> DataFrame:
    """feature, category, slot (0-based, code-point order within the feature), n_rows.

    Nulls take the mode fill when ``modes`` is given.  The categories are numbered across
    sorted ranges, so a vocabulary that grows with the data never lies in one task; the
    result is a stored table.
    """
    cols = {}
    for f in features:
        c = F.col(f).cast("string")
        cols[f] = F.coalesce(c, F.lit(modes[f])) if modes and modes.get(f) is not None else c
    long = _long_categorical(train.withColumns(cols), features).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", F.col("value").alias("category")).agg(F.count(F.lit(1)).alias("n_rows"))
    placed = with_positions(counts, ["feature", "category"], "_place")
    first = placed.groupBy("feature").agg(F.min("_place").alias("_first"))
    slot = (F.col("_place") - F.col("_first")).cast("int").alias("slot")
    return placed.join(first, "feature").select("feature", "category", slot, "n_rows")


def class_weights(train: DataFrame, label: str = S.LABEL) -> DataFrame:
    """label, n_rows, weight = n / (2 * n_rows): balanced class weights."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        "label", "n_rows", (F.col("_n").cast("double") / (F.lit(2.0) * F.col("n_rows").cast("double"))).alias("weight")
    )


@dataclass(frozen=True)
class DesignSpec:
    """Fitted preprocessing statistics and the resulting design layout."""

    numeric: tuple[tuple[str, float, float, float], ...]  # (feature, fill, mean, scale)
    categorical: tuple[tuple[str, str | None, tuple[str, ...]], ...]  # (feature, mode, vocabulary)

    @property
    def names(self) -> list[str]:
        out = [f"num__{f}" for f, *_ in self.numeric]
        for f, _, vocab in self.categorical:
            out.extend(f"cat__{f}_{c}" for c in vocab)
        return out

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(len(v) for _, _, v in self.categorical)

    def offsets(self) -> dict[str, int]:
        """First design position of each categorical block."""
        pos = len(self.numeric)
        out = {}
        for f, _, vocab in self.categorical:
            out[f] = pos
            pos += len(vocab)
        return out


def fit_numeric(
    train: DataFrame, numeric: Sequence[str] = S.NUMERIC, approximate: bool = False
) -> tuple[tuple[str, float, float, float], ...]:
    """(feature, fill, mean, scale) of each numeric; one without a training value is left out."""
    fills_df = approx_numeric_fills(train, numeric) if approximate else numeric_fills(train, numeric)
    fills = {r["feature"]: r["fill_value"] for r in fills_df.collect() if r["fill_value"] is not None}
    scales = {r["feature"]: (r["mean"], r["scale"]) for r in scaling(train, fills).collect()}
    return tuple((f, float(fills[f]), float(scales[f][0]), float(scales[f][1])) for f in numeric if f in fills)


def fit_modes(train: DataFrame, categorical: Sequence[str] = S.CATEGORICAL) -> dict[str, str | None]:
    return {r["feature"]: r["fill_value"] for r in category_modes(train, categorical).collect()}


def fit_design(train: DataFrame, numeric: Sequence[str] = S.NUMERIC, categorical: Sequence[str] = S.CATEGORICAL, approximate: bool = False) -> DesignSpec:
    """Fit every preprocessing statistic on ``train`` and collect the result, as a classifier needs it.

    ``train`` is read several times and should be a stored table.
    """
    modes = fit_modes(train, categorical)
    vocab: dict[str, list[tuple[int, str]]] = {f: [] for f in categorical}
    for r in vocabulary(train, categorical, modes).select("feature", "category", "slot").collect():
        vocab[r["feature"]].append((r["slot"], r["category"]))
    cat = tuple((f, modes.get(f), tuple(c for _, c in sorted(vocab[f]))) for f in categorical)
    return DesignSpec(fit_numeric(train, numeric, approximate), cat)


def _design_rows(
    rows: DataFrame, numeric: Sequence[tuple[str, float, float, float]], modes: dict[str, str | None],
    positions: DataFrame, id_col: str,
) -> DataFrame:
    """(id, position, feature, value); ``positions`` has the place of every (feature, category)."""
    cat_items = []
    for f, mode in modes.items():
        v = F.col(f).cast("string")
        cat_items.append(F.struct(F.lit(f).alias("_feature"), (v if mode is None else F.coalesce(v, F.lit(mode))).alias("category")))
    cats = rows.select(F.col(id_col), F.inline(F.array(*cat_items)))
    name = F.concat(F.lit("cat__"), "_feature", F.lit("_"), "category").alias("feature")
    indicators = cats.join(positions, ["_feature", "category"]).select(id_col, "position", name, F.lit(1.0).alias("value"))
    if not numeric:
        return indicators
    num_items = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f"num__{f}").alias("feature"),
            ((_fill_expr(f, fill) - F.lit(mean)) / F.lit(scale)).alias("value"),
        )
        for i, (f, fill, mean, scale) in enumerate(numeric)
    ]
    return rows.select(F.col(id_col), F.inline(F.array(*num_items))).unionByName(indicators)


def design_long(rows: DataFrame, spec: DesignSpec, id_col: str = S.SEQ_ID) -> DataFrame:
    """Long-form design: (id, position, feature, value) for numerics and present indicators.

    Categories outside the vocabulary produce no indicator row.
    """
    offsets = spec.offsets()
    places = [(f, c, offsets[f] + slot) for f, _, vocab in spec.categorical for slot, c in enumerate(vocab)]
    positions = rows.sparkSession.createDataFrame(places, "_feature string, category string, position int")
    return _design_rows(rows, spec.numeric, {f: mode for f, mode, _ in spec.categorical}, positions, id_col)


def assemble(rows: DataFrame, train: DataFrame, id_col: str = S.SEQ_ID) -> DataFrame:
    """The long-form design of ``rows`` with statistics fitted on ``train``.

    Unlike :func:`design_long` this keeps the vocabulary in a stored table, which the rows are
    joined with; only one row per feature reaches the Spark driver.
    """
    numeric, modes = fit_numeric(train), fit_modes(train)
    vocab = vocabulary(train, S.CATEGORICAL, modes)
    sizes = {r["feature"]: r["n"] for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, at = [], len(numeric)
    for f in S.CATEGORICAL:
        starts.append((f, at))
        at += sizes.get(f, 0)
    starts = rows.sparkSession.createDataFrame(starts, "feature string, _start int")
    place = (F.col("_start") + F.col("slot")).alias("position")
    positions = vocab.join(starts, "feature").select(F.col("feature").alias("_feature"), "category", place)
    return _design_rows(rows, numeric, modes, positions, id_col)
