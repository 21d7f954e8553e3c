"""What was known at an earlier time: values as of a moment, and how outcomes matured.

Both work on (key, month) pieces, so a key with very many events is spread over the months
it spans, and only one row per piece is carried from month to month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.features import label_from_outcome, parse_start_ts


def month_of(ts: str):
    return F.trunc(F.col(ts).cast("date"), "month")


def value_as_of(rows: DataFrame, events: DataFrame, key: str, at: str, known_at: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the key's event ``value`` with the greatest ``known_at`` not after ``at``.

    Events without a value don't count.  ``out`` is null when no event is early enough, or the
    row has no key or time.  Every row comes back once, and later events never change it.
    """
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    told = events.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(known_at).alias("_at"), F.col(value).alias("_value"))
    known = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    both = asked.where(known).unionByName(told, allowMissingColumns=True).withColumn("_month", month_of("_at"))
    piece = Window.partitionBy("_key", "_month").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_seen", F.last("_value", ignorenulls=True).over(piece)).where("_row is not null")
    newest = F.max(F.when(F.col("_value").isNotNull(), F.struct("_at", "_value")))["_value"]
    months = both.groupBy("_key", "_month").agg(newest.alias("_newest"))
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("_key", "_month", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    found = within.join(carried, ["_key", "_month"]).select("_row.*", F.coalesce("_seen", "_carried").alias(out))
    unknown = asked.where(~known).select("_row.*", F.lit(None).cast(events.schema[value].dataType).alias(out))
    return found.unionByName(unknown)


def label_maturity(records: DataFrame) -> DataFrame:
    """Per month of start and month of landing: how many sequences were known, and how many labels still changed.

    A sequence belongs to the month of its last record's start date, and is left out when that
    can't be parsed.  A month's state is told by the changes since the month before, so the
    records are grouped once and never matched with every later month.
    """
    record = F.struct(S.LOAD_TS, parse_start_ts(S.DATE_COL).alias("start"), label_from_outcome(S.OUTCOME_COL).alias("label"))
    monthly = records.groupBy(S.SEQ_ID, month_of(S.LOAD_TS).alias("as_of_month")).agg(F.max(record).alias("_record"))
    in_order = Window.partitionBy(S.SEQ_ID).orderBy("as_of_month")
    final = F.last("_record").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    states = monthly.select("as_of_month", final.alias("_final"), F.col("_record.label").alias("_now"), F.lag("_record.label").over(in_order).alias("_before"))
    changed, was_wrong = ((F.col(c) != F.col("_final.label")).cast("int") for c in ("_now", "_before"))
    changes = (
        states.where("_final.start is not null")
        .groupBy(F.trunc(F.col("_final.start").cast("date"), "month").alias("start_month"), "as_of_month")
        .agg(F.count_if(F.col("_before").isNull()).alias("_new"), F.sum(changed - F.coalesce(was_wrong, F.lit(0))).alias("_wrong"))
    )
    # One row per pair of months from here on.
    month = Window.partitionBy("start_month")
    so_far = month.orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("_new").over(so_far)
    return changes.select(
        "start_month", "as_of_month", known.alias("n_known"),
        (known.cast("double") / F.sum("_new").over(month)).alias("share_known"), F.sum("_wrong").over(so_far).alias("n_to_change"),
    )
