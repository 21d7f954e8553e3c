"""Column builders: every function here returns a ``pyspark.sql.Column``."""

from holdwise.functions.text import (
    NA_TOKENS,
    clean_category,
    is_decimal,
    is_integer,
    strip_ws,
)
from holdwise.functions.features import (
    calendar_columns,
    coerce_double,
    label_from_outcome,
    parse_start_ts,
    start_hour_from_clock,
)

__all__ = [
    "NA_TOKENS",
    "calendar_columns",
    "clean_category",
    "coerce_double",
    "is_decimal",
    "is_integer",
    "label_from_outcome",
    "parse_start_ts",
    "start_hour_from_clock",
    "strip_ws",
]
