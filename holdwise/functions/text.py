"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a text value: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# Field values read as missing in a raw extract: the empty field and the NA spellings of
# the pandas CSV reader.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Category values that mean "missing" after stripping.
MISSING_CATEGORY = ("", "nan", "None")
UNKNOWN = "UNKNOWN"

INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def clean_category(c: Column | str) -> Column:
    """Strip a category and map null, empty, ``nan`` and ``None`` to ``UNKNOWN``; case is kept."""
    v = strip_ws(c)
    return F.when(v.isNull() | v.isin(*MISSING_CATEGORY), F.lit(UNKNOWN)).otherwise(v)


def is_integer(c: Column) -> Column:
    """True when the text is an optionally signed decimal integer."""
    return c.rlike(INTEGER_RE)


def is_decimal(c: Column) -> Column:
    """True when the text is an optionally signed decimal number (digits, optional fraction)."""
    return c.rlike(DECIMAL_RE)
