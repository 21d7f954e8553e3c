"""Column names and schemas of the sequence workload."""

from __future__ import annotations

from pyspark.sql import types as T

SEQ_ID = "SEQ_ID"
DATE_COL = "SEQ_SCHD_START_DT"
CLOCK_COL = "SEQ_START"
HOURS_COL = "SEQ_START_HRS"
OUTCOME_COL = "SPOILAGE"
LOAD_TS = "LOAD_TS"
START_TS = "start_ts"
LABEL = "target_spoilage"
ROW_POS = "row_pos"
SPLIT = "split"
SPOILED_HRS = "TOTAL_SPOILED_HRS"

# Categorical model features, in design order.
CATEGORICAL = ("FLEET", "BASE", "DIVISION", "FLIGHT_PATTERN")

# Stored numeric model features, in design order.
STORED_NUMERIC = (
    "TOTAL_BLOCKED_HRS",
    "SEQ_CAL_DAYS",
    "SEQ_DUTY_DAYS",
    "SEQ_TTL_FLTTIME",
    "MIN_FLYTIME_PER_LEG",
    "MAX_LEGS_PER_DAY",
    "SEQ_TTL_LEGS",
    "LAYOVER",
)

# Derived calendar and clock features.
DERIVED_NUMERIC = ("seq_month", "seq_dayofweek", "seq_start_hour", "is_weekend")

# All 12 numeric features, in design order.
NUMERIC = STORED_NUMERIC + DERIVED_NUMERIC

# The 16 model features.
FEATURES = CATEGORICAL + NUMERIC

# Optional numeric inputs of the cost models.
EXTRA_NUMERIC = ("TOTAL_SPOILED_HRS", "IN_SEQ_DHD", "MORETHAN2_321_LEGS")

# Raw sequence record columns (the extract header plus LOAD_TS).
RAW_COLUMNS = (
    SEQ_ID,
    DATE_COL,
    CLOCK_COL,
    HOURS_COL,
    OUTCOME_COL,
    *CATEGORICAL,
    *STORED_NUMERIC,
    *EXTRA_NUMERIC,
    LOAD_TS,
)

RAW_TEXT = (DATE_COL, CLOCK_COL, OUTCOME_COL, *CATEGORICAL)
RAW_DOUBLE = (HOURS_COL, *STORED_NUMERIC, *EXTRA_NUMERIC)

# Columns of an extract file (the record without LOAD_TS).
EXTRACT_COLUMNS = RAW_COLUMNS[:-1]


def extract_schema() -> T.StructType:
    """Declared schema of one parsed extract line."""
    fields = []
    for name in EXTRACT_COLUMNS:
        if name == SEQ_ID:
            fields.append(T.StructField(name, T.LongType()))
        elif name in RAW_DOUBLE:
            fields.append(T.StructField(name, T.DoubleType()))
        else:
            fields.append(T.StructField(name, T.StringType()))
    return T.StructType(fields)


def raw_schema() -> T.StructType:
    """Declared schema of a landed sequence record."""
    return T.StructType(
        extract_schema().fields + [T.StructField(LOAD_TS, T.TimestampNTZType())]
    )


# Column order of the clean (preprocessed) table.
CLEAN_COLUMNS = (
    SEQ_ID,
    START_TS,
    CLOCK_COL,
    HOURS_COL,
    OUTCOME_COL,
    LABEL,
    *CATEGORICAL,
    *STORED_NUMERIC,
    *EXTRA_NUMERIC,
    LOAD_TS,
    ROW_POS,
)

MODELING_COLUMNS = CLEAN_COLUMNS + ("seq_month", "seq_dayofweek", "seq_start_hour", "is_weekend")
