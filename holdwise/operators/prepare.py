"""Cleaning and feature derivation of sequence records.

Every step is a narrow projection or filter, so Spark fuses the whole chain into one
whole-stage-codegen pipeline; only the time ordering of :func:`preprocess` shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.features import (
    calendar_columns,
    coerce_double,
    label_from_outcome,
    nan_to_null,
    parse_start_ts,
    start_hour_from_clock,
)
from holdwise.functions.text import clean_category, strip_ws
from holdwise.operators.ordering import with_positions


def parse_dates(df: DataFrame) -> DataFrame:
    """Add ``start_ts`` (strictly parsed scheduled start) and strip ``SEQ_START``.

    Columns that are absent are skipped.
    """
    cols = {}
    if S.DATE_COL in df.columns:
        cols[S.START_TS] = parse_start_ts(S.DATE_COL)
    if S.CLOCK_COL in df.columns:
        cols[S.CLOCK_COL] = strip_ws(S.CLOCK_COL)
    return df.withColumns(cols) if cols else df


def create_target(df: DataFrame) -> DataFrame:
    """Add the 0/1 label ``target_spoilage`` from the outcome text."""
    return df.withColumn(S.LABEL, label_from_outcome(S.OUTCOME_COL))


def drop_undated(df: DataFrame) -> DataFrame:
    """Keep rows whose ``start_ts`` parsed; the only value-based row filter."""
    return df.where(F.col(S.START_TS).isNotNull())


def clean_categories(df: DataFrame, columns=S.CATEGORICAL) -> DataFrame:
    """Strip the categorical columns and map missing markers to ``UNKNOWN``."""
    return df.withColumns({c: clean_category(c) for c in columns if c in df.columns})


def normalize_start_hour(df: DataFrame, out_col: str = "start_hour") -> DataFrame:
    """Add the hour 0-23 read out of the free-form ``SEQ_START`` text (or null)."""
    return df.withColumn(out_col, start_hour_from_clock(S.CLOCK_COL))


def coerce_numeric(df: DataFrame, columns=S.STORED_NUMERIC + S.EXTRA_NUMERIC, default: float = 0.0) -> DataFrame:
    """Replace null, NaN and (for text columns) junk values by ``default``.

    Absent columns are added with the default, as the cost models expect.
    """
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        if c in types:
            out[c] = coerce_double(c, default, "string" if types[c] == "string" else "double")
        else:
            out[c] = F.lit(float(default))
    return df.withColumns(out)


def clean_rows(current: DataFrame) -> DataFrame:
    """Current records cleaned row by row; steps whose column is absent are skipped.

    Nothing is sorted or stored, so filters and column pruning reach the scan.
    """
    out = clean_categories(drop_undated(parse_dates(current)))
    return create_target(out) if S.OUTCOME_COL in current.columns else out


def preprocess(current: DataFrame, partitions: int | None = None) -> DataFrame:
    """Clean current records and number them in time order.

    Parses the start date, drops undated rows, derives the label, cleans categories
    and adds ``row_pos``, the gap-free position by (``start_ts``, ``SEQ_ID``).  The
    result is checkpointed, so it is a stable table for every later step.
    """
    cleaned = clean_rows(current)
    ordered_cols = [c for c in S.CLEAN_COLUMNS if c != S.ROW_POS and c in cleaned.columns]
    extra = [c for c in cleaned.columns if c not in ordered_cols and c != S.DATE_COL]
    cleaned = cleaned.select(*ordered_cols, *extra)
    return with_positions(cleaned, [S.START_TS, S.SEQ_ID], S.ROW_POS, partitions)


def calendar_features(df: DataFrame) -> DataFrame:
    """Add ``seq_month``, ``seq_dayofweek`` (Monday = 0) and ``is_weekend`` of ``start_ts``."""
    return df.withColumns(calendar_columns(S.START_TS))


def start_hour_feature(df: DataFrame) -> DataFrame:
    """Add ``seq_start_hour``, chosen once per table.

    ``SEQ_START_HRS`` as stored when the table has it (NaN as null, no range check);
    else the hour read from ``SEQ_START``; else null.  Sources are never mixed per row.
    """
    if S.HOURS_COL in df.columns:
        hour = nan_to_null(F.col(S.HOURS_COL).cast("double"))
    elif S.CLOCK_COL in df.columns:
        hour = start_hour_from_clock(S.CLOCK_COL).cast("double")
    else:
        hour = F.lit(None).cast("double")
    return df.withColumn("seq_start_hour", hour)


def modeling_table(clean: DataFrame) -> DataFrame:
    """The clean rows with the four derived features: the 16-feature modeling table."""
    out = start_hour_feature(calendar_features(clean))
    return out.select(
        *clean.columns, "seq_month", "seq_dayofweek", "seq_start_hour", "is_weekend"
    )


def select_features(modeling: DataFrame, id_col: str = S.SEQ_ID) -> DataFrame:
    """Project id, the 16 features and the label; fail naming any missing feature."""
    missing = [c for c in S.FEATURES if c not in modeling.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")
    keep = [id_col] if id_col in modeling.columns else []
    label = [S.LABEL] if S.LABEL in modeling.columns else []
    return modeling.select(*keep, *S.FEATURES, *label)
