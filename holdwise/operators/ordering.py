"""Global order without a single-partition window.

A window with no ``partitionBy`` sends every row to one task.  Gap-free positions are
built instead from Spark's range partitioning: rows are range-partitioned and sorted on
a unique order key, each row gets its partition number and its index inside the
partition, and the result is written once as a parquet table in the shared checkpoint
folder.  That cuts the lineage (a lost executor never renumbers rows) and keeps later
scans columnar, so column pruning and filter pushdown still apply.  Every partition's
offset is then added from a table with one row per partition; it is bounded by the
partition count, so broadcasting it is safe.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.session import ensure_checkpoint_dir

_PID = "_part"
_LOCAL = "_local"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str = S.ROW_POS,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order``, without gaps.

    ``order`` must be a unique key of ``df``; ties would be numbered arbitrarily.  The
    returned frame reads a table written once under the checkpoint folder, so positions
    never change when a lost partition is recomputed.
    """
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), "holdwise-ordered", uuid.uuid4().hex)
    n = _partitions(df, partitions)
    order = list(order)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id().cast("long")
    tagged = ranged.withColumn(_PID, pid).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID), 33)
    )
    tagged.write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = stored.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = stored.join(F.broadcast(offsets), _PID).withColumn(
        out_col, (F.col("_offset") + F.col(_LOCAL)).cast("long")
    )
    return out.select(*df.columns, out_col)


def split_point(n_rows: Column, test_size: float) -> Column:
    """Index of the first test row: ``floor(n * (1 - test_size))`` in double precision."""
    return F.floor(n_rows.cast("double") * F.lit(1.0 - float(test_size))).cast("long")


def label_split(positioned: DataFrame, test_size: float = 0.2, pos_col: str = S.ROW_POS) -> DataFrame:
    """Add ``split``: ``train`` for positions before the cut, ``test`` from it on.

    The row count is a one-row aggregate joined back as a broadcast, so nothing is
    collected on the Spark driver.
    """
    total = positioned.agg(F.count(F.lit(1)).alias("_n_rows"))
    cut = split_point(F.col("_n_rows"), test_size)
    return (
        positioned.crossJoin(F.broadcast(total))
        .withColumn(S.SPLIT, F.when(F.col(pos_col) < cut, F.lit("train")).otherwise(F.lit("test")))
        .drop("_n_rows")
    )


def split_boundary(rows: DataFrame, test_size: float = 0.2) -> tuple | None:
    """The (``start_ts``, ``SEQ_ID``) of the first test row in time order; None without one.

    Rows are counted per day, a table no longer than the calendar, and only the day that
    holds the cut is put in order.  ``rows`` is read twice and should be a stored table.
    """
    day = F.to_date(S.START_TS)
    per_day = rows.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    days = per_day.select(
        "_day", "_n", (F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_total")
    )
    cut = split_point(F.col("_total"), test_size)
    at = days.where((F.col("_before") <= cut) & (cut < F.col("_before") + F.col("_n"))).withColumn("_cut", cut).first()
    if at is None:
        return None
    of_day = with_positions(rows.where(day == F.lit(at["_day"])).select(S.START_TS, S.SEQ_ID), [S.START_TS, S.SEQ_ID], "_place")
    found = of_day.where(F.col("_place") == at["_cut"] - at["_before"]).first()
    return found[S.START_TS], found[S.SEQ_ID]


def split_at(rows: DataFrame, boundary: tuple | None) -> DataFrame:
    """Add ``split``: ``test`` from the boundary row on, ``train`` before it."""
    if boundary is None:
        return rows.withColumn(S.SPLIT, F.lit("train"))
    start = F.lit(boundary[0]).cast(rows.schema[S.START_TS].dataType)
    later = (F.col(S.START_TS) > start) | ((F.col(S.START_TS) == start) & (F.col(S.SEQ_ID) >= boundary[1]))
    return rows.withColumn(S.SPLIT, F.when(later, F.lit("test")).otherwise(F.lit("train")))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (Spark plans this as a per-partition top-k)."""
    return df.orderBy(*order).limit(int(k))
