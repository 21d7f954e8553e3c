"""Jobs that clean, order and split the sequence records.

Each function takes the session and the folder holding the landed tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.features import parse_by_format
from holdwise.operators import prepare, reports
from holdwise.operators.ordering import label_split
from holdwise.plans import inputs
from holdwise.plans.outputs import write_parquet
from holdwise.sources import tables


def current_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Latest delivery per SEQ_ID, written as the current-record table."""
    return write_parquet(inputs.current(spark, base), "current_sequences")


def parse_dates(spark: SparkSession, base: str) -> DataFrame:
    out = prepare.parse_dates(inputs.current(spark, base, [S.DATE_COL, S.CLOCK_COL]))
    return out.select(S.SEQ_ID, S.START_TS, S.CLOCK_COL)


def parse_dates_by_format(spark: SparkSession, base: str) -> DataFrame:
    """Start date of every current record, read by the first known format that fits, with that format."""
    found = parse_by_format(S.DATE_COL)
    return inputs.current(spark, base, [S.DATE_COL]).select(S.SEQ_ID, found.alias("_found")).select(S.SEQ_ID, "_found.start_ts", "_found.date_format")


def create_target(spark: SparkSession, base: str) -> DataFrame:
    out = prepare.create_target(inputs.current(spark, base, [S.OUTCOME_COL]))
    return out.select(S.SEQ_ID, S.OUTCOME_COL, S.LABEL)


def drop_undated(spark: SparkSession, base: str) -> DataFrame:
    out = prepare.drop_undated(prepare.parse_dates(inputs.current(spark, base, [S.DATE_COL])))
    return out.select(S.SEQ_ID, S.START_TS)


def clean_categories(spark: SparkSession, base: str) -> DataFrame:
    out = prepare.clean_categories(inputs.current(spark, base, list(S.CATEGORICAL)))
    return out.select(S.SEQ_ID, *S.CATEGORICAL)


def normalize_start_hour(spark: SparkSession, base: str) -> DataFrame:
    out = prepare.normalize_start_hour(inputs.current(spark, base, [S.CLOCK_COL]))
    return out.select(S.SEQ_ID, S.CLOCK_COL, "start_hour")


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    cols = S.STORED_NUMERIC + S.EXTRA_NUMERIC
    out = prepare.coerce_numeric(inputs.current(spark, base, list(cols)), cols)
    return out.select(S.SEQ_ID, *cols)


def preprocess(spark: SparkSession, base: str) -> DataFrame:
    return inputs.clean(spark, base)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    out = prepare.calendar_features(inputs.clean_rows(spark, base, []))
    return out.select(S.SEQ_ID, "seq_month", "seq_dayofweek", "is_weekend")


def modeling_table(spark: SparkSession, base: str) -> DataFrame:
    return prepare.modeling_table(inputs.clean(spark, base))


def select_features(spark: SparkSession, base: str) -> DataFrame:
    return prepare.select_features(inputs.modeling(spark, base))


def sort_by_time(spark: SparkSession, base: str) -> DataFrame:
    return inputs.clean(spark, base).select(S.SEQ_ID, S.START_TS, S.ROW_POS)


def time_split(spark: SparkSession, base: str) -> DataFrame:
    return label_split(inputs.clean(spark, base)).select(S.SEQ_ID, S.ROW_POS, S.SPLIT)


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the raw, current, clean, modeling, train and test tables."""
    split = inputs.split_modeling(spark, base, columns=[])
    stages = {
        "raw": tables.trip_sequences(spark, base),
        "current": inputs.current(spark, base, []),
        "clean": split,
        "modeling": split,
        "train": split.where(F.col(S.SPLIT) == "train"),
        "test": split.where(F.col(S.SPLIT) == "test"),
    }
    return reports.stage_counts(stages)


def target_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Label counts and shares, also written as a headed CSV report."""
    out = reports.target_distribution(inputs.clean_rows(spark, base, [S.OUTCOME_COL]))
    from holdwise.sources.sinks import write_csv

    return write_csv(out, "target_distribution")


def leakage_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.leakage_profile(inputs.clean_rows(spark, base, [S.OUTCOME_COL, S.SPOILED_HRS]))


def approx_leakage_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_leakage_quartiles(inputs.clean_rows(spark, base, [S.OUTCOME_COL, S.SPOILED_HRS]))


def first_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return reports.first_outcomes(inputs.clean_rows(spark, base, [S.OUTCOME_COL, S.SPOILED_HRS]))


def spoilage_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.spoilage_rate_by_month(inputs.modeling(spark, base, [S.OUTCOME_COL]))


def latest_scores(spark: SparkSession, base: str) -> DataFrame:
    return inputs.latest(spark, base)


def attach_scores(spark: SparkSession, base: str) -> DataFrame:
    return inputs.scored(spark, base).select(
        S.SEQ_ID, "model_name", S.SPLIT, "y_true", "p_spoilage", "pred_label"
    )


def threshold_label(spark: SparkSession, base: str) -> DataFrame:
    from holdwise.operators.scores import threshold_label as label

    return label(inputs.latest(spark, base)).select(S.SEQ_ID, "model_name", "p_spoilage", "pred_label")

