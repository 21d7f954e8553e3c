"""Shared inputs of the named jobs, built from the landed tables under a base folder.

The chain is: landed records -> current records -> clean rows -> modeling rows ->
chronological split -> rows joined to the latest external scores.  Each function takes the session and the base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.operators import dedupe, prepare
from holdwise.operators.ordering import split_at, split_boundary
from holdwise.operators.scores import attach_scores
from holdwise.operators.staging import stage
from holdwise.settings import DEFAULT_SETUP, GridCosts
from holdwise.sources import tables


# Stored columns that the model features and the label come from, and those of the cost models.
FEATURE_INPUTS = [*S.CATEGORICAL, *S.STORED_NUMERIC, S.HOURS_COL, S.OUTCOME_COL]
COST_INPUTS = ["BASE", *S.STORED_NUMERIC, *S.EXTRA_NUMERIC, S.HOURS_COL, S.OUTCOME_COL]


def current(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Current records; with ``columns``, only those (plus the key and version) are read.

    Projecting before the latest-per-key step keeps the scan narrow; the result is the
    same because records that tie on key and version are identical.
    """
    trips = tables.trip_sequences(spark, base)
    if columns is not None:
        keep = ["SEQ_ID", *[c for c in columns if c not in ("SEQ_ID", "LOAD_TS")], "LOAD_TS"]
        trips = trips.select(*keep)
    return dedupe.current_sequences(trips)


def clean(spark: SparkSession, base: str) -> DataFrame:
    """The clean rows, numbered in time order; for jobs that return the position."""
    return prepare.preprocess(current(spark, base))


def clean_rows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The clean rows in no order, reading only ``columns`` and the start date if given."""
    if columns is not None:
        columns = [S.DATE_COL, *columns]
    return prepare.clean_rows(current(spark, base, columns)).drop(S.DATE_COL)


def modeling(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return prepare.modeling_table(clean_rows(spark, base, columns))


def split_modeling(
    spark: SparkSession, base: str, test_size: float = DEFAULT_SETUP.test_size, columns: list[str] | None = None
) -> DataFrame:
    """Modeling rows with ``split`` (``train`` or ``test``), reading only ``columns`` if given.

    The rows are stored once.  The cut is found on the stored dates and ids and is then a
    plain condition on each row, so the landed table is read and de-duplicated once, however
    many statistics a job takes from the result.
    """
    rows = stage(modeling(spark, base, columns), "modeling-rows")
    return split_at(rows, split_boundary(rows.select(S.START_TS, S.SEQ_ID), test_size))


def split_features(spark: SparkSession, base: str) -> DataFrame:
    """Split modeling rows with the 16 features and the label alone."""
    return split_modeling(spark, base, columns=FEATURE_INPUTS)


def latest(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.latest_scores(tables.risk_scores(spark, base))


def scored(spark: SparkSession, base: str) -> DataFrame:
    """Ids, dates, labels and splits joined with every model's latest score."""
    return attach_scores(split_modeling(spark, base, columns=[S.OUTCOME_COL]), latest(spark, base), DEFAULT_SETUP.threshold)


def scored_test(spark: SparkSession, base: str, model_name: str = "logit_v1") -> DataFrame:
    """Test-split modeling rows, as far as the cost models read them, with one model's latest score."""
    rows = split_modeling(spark, base, columns=COST_INPUTS).where(F.col("split") == "test")
    scores = latest(spark, base).where(F.col("model_name") == model_name)
    return attach_scores(rows, scores, DEFAULT_SETUP.threshold)


def cost_case(spark: SparkSession, base: str, name: str) -> GridCosts:
    """Settings of one named cost case (a parameter row, read on the Spark driver)."""
    rows = (
        tables.cost_cases(spark, base)
        .where(F.col("case_name") == name)
        .select("hold_options", "delay_cost_per_min", "disruption_cost")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"cost case {name!r} must appear exactly once")
    r = rows[0]
    return GridCosts(
        hold_options=tuple(int(h) for h in r["hold_options"]),
        delay_cost_per_min=float(r["delay_cost_per_min"]),
        disruption_cost=float(r["disruption_cost"]),
    )


def sweep_cases(spark: SparkSession, base: str, prefixes=DEFAULT_SETUP.sweep_prefixes) -> DataFrame:
    """Cost cases whose name starts with one of ``prefixes``."""
    cases = tables.cost_cases(spark, base)
    cond = None
    for p in prefixes:
        c = F.col("case_name").startswith(p)
        cond = c if cond is None else (cond | c)
    return cases.where(cond)
