"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, work: Callable[[list, list[str]], dict[str, list]], schema: str
) -> DataFrame:
    """Run ``work(ids, texts)`` over batches of whole texts; null texts arrive empty.

    Only the two named columns reach Python, so other columns of ``docs`` may have any
    name.  ``work`` returns one list per column of ``schema``, all equally long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            yield batch_of(work(ids.to_pylist(), [t or "" for t in texts.to_pylist()]), types)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    types = arrow_types(docs.sparkSession, schema)
    return narrow.mapInArrow(run, schema)


def send_few_texts(spark, most: int = 1_000) -> None:
    """Let the session send Python at most ``most`` rows at a time; a lower setting stays.

    Spark's default of 10,000 rows suits numbers.  With whole texts each batch takes tens of
    megabytes, several times over, beside the executor's heap.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= most:
        spark.conf.set(setting, most)


def arrow_types(spark, schema: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL string."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def batch_of(columns: dict[str, list], types: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in types], schema=types)


def number_rows(stored: DataFrame, cells: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: gap-free positions from 0, by ``cells`` first and ``order`` inside a cell.

    Cells should hold some ten thousand rows each.  Their counts are a small table, whose
    running sum gives each cell's start, so no task ever sorts more than its cells.
    ``stored`` is read twice and should be a stored table; its cells must not be null.
    """
    cells = list(cells)
    before = Window.orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy(*cells).agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*cells, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*cells).orderBy(*order))
    return stored.join(starts, cells).withColumn(out, F.col("_start") + inside - 1).drop("_start")


def map_few_texts(
    docs: DataFrame, id_col: str, text_col: str, work: Callable[[list, list[str]], dict[str, list]], schema: str,
    most: int = 500,
) -> DataFrame:
    """Like :func:`map_texts`, but ``work`` never gets more than ``most`` texts at a time.

    That bounds the memory of work whose arrays are many times as large as its texts,
    whatever batch size the session sends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, most):
                ids, texts = whole.slice(at, most).columns
                yield batch_of(work(ids.to_pylist(), [t or "" for t in texts.to_pylist()]), types)

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    types = arrow_types(docs.sparkSession, schema)
    return narrow.mapInArrow(run, schema)
