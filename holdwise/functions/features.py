"""Feature and label expressions of a sequence record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.functions.text import is_decimal, is_integer, strip_ws

# Accepted start-date layouts: a plain ISO date, or an ISO date with a clock time.
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
# Date formats by name, each letter one digit: the text's pattern, and how its parts make an ISO date.
DATE_FORMATS = {
    "YYYY-MM-DD": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z", "$1"),
    "YYYY-MM-DD HH:MM:SS": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z", "$1"),
    "MM/DD/YYYY": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"),
}
# Label text of a sequence that was not disrupted (compared after stripping, upper-cased).
NOT_SPOILED = "NOT SPOILED"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_start_ts(c: Column | str) -> Column:
    """Parse a scheduled start date into a ``timestamp_ntz``.

    The stripped text must be ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` and
    name a real date and time; anything else gives null.
    """
    v = strip_ws(c)
    return F.when(v.rlike(DATE_RE), v.try_cast("timestamp_ntz"))


def parse_by_format(c: Column | str, formats: dict[str, tuple[str, str]] = DATE_FORMATS) -> Column:
    """Struct (``start_ts``, ``date_format``) of the first format that the stripped text matches.

    The text must match as a whole and name a real date and time; else both fields are null.
    """
    v = strip_ws(c)
    tries = []
    for name, (pattern, iso) in formats.items():
        ts = F.when(v.rlike(pattern), F.regexp_replace(v, pattern, iso).try_cast("timestamp_ntz"))
        tries.append(F.when(ts.isNotNull(), F.struct(ts.alias("start_ts"), F.lit(name).alias("date_format"))))
    return F.coalesce(*tries)


def label_from_outcome(c: Column | str) -> Column:
    """0 when the stripped, upper-cased outcome equals ``NOT SPOILED``, else 1 (null included)."""
    return (
        F.when(F.upper(strip_ws(c)) == F.lit(NOT_SPOILED), F.lit(0))
        .otherwise(F.lit(1))
        .cast("int")
    )


def start_hour_from_clock(c: Column | str) -> Column:
    """Read an hour 0-23 out of free-form clock text, or null.

    With a colon, the part before the first colon must be an optionally signed integer.
    Without one, only the digits count, and the last two are dropped when three or more
    remain.  AM and PM are ignored; anything outside 0-23 is null.
    """
    v = strip_ws(c)
    head = F.substring_index(v, ":", 1)
    digits = F.regexp_replace(v, "[^0-9]", "")
    n = F.length(digits)
    hour_digits = F.when(n >= 3, digits.substr(F.lit(1), n - F.lit(2))).otherwise(digits)
    colon_hour = F.when(is_integer(head), head.try_cast("int"))
    plain_hour = F.when(n > 0, hour_digits.try_cast("int"))
    hour = F.when(v.contains(":"), colon_hour).otherwise(plain_hour)
    return F.when(hour.between(0, 23), hour).cast("int")


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Month (1-12), weekday (Monday = 0) and a weekend flag of a timestamp."""
    t = _col(ts)
    dow = F.weekday(t)
    return {
        "seq_month": F.month(t).cast("int"),
        "seq_dayofweek": dow.cast("int"),
        "is_weekend": F.when(dow.isin(5, 6), 1).otherwise(0).cast("int"),
    }


def nan_to_null(c: Column | str) -> Column:
    """Map NaN to null for a double column."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def coerce_double(c: Column | str, default: float | None = 0.0, data_type: str = "double") -> Column:
    """Make a value numeric: null, NaN and (for text) non-decimal junk become ``default``.

    Text input is accepted only as an optionally signed decimal number, so ``7.5d``,
    ``~3`` and ``nan`` do not become numbers.
    """
    x = _col(c)
    if data_type == "string":
        x = F.when(is_decimal(strip_ws(x)), strip_ws(x).try_cast("double"))
    v = nan_to_null(x.cast("double"))
    if default is None:
        return v
    return F.coalesce(v, F.lit(float(default)))
