"""A stored table with one row per key, which changes are merged into.

Every merge writes the whole merged table to a new folder and then adds one line to the
table's log.  Readers follow the newest line, so they see the table before a merge or after
it, never between.  A merge that stops early leaves a folder that no line names; running it
again gives the same table, because the newest version of a key wins however often it is
merged.  Replaced folders stay until a retention rule clears them.  One job merges at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdwise.operators.dedupe import latest_by_key

LOG = "version long, folder string, merged_through long"


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The parquet table at ``path``; None if there is none.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def newest_version(spark: SparkSession, path: str) -> Row | None:
    log = read_if_stored(spark, os.path.join(path, "log"), LOG)
    return None if log is None else log.orderBy(F.col("version").desc()).first()


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as the last finished merge left it; None before the first one."""
    newest = newest_version(spark, path)
    return None if newest is None else spark.read.parquet(os.path.join(path, newest["folder"]))


def merge(changes: DataFrame, path: str, keys: Sequence[str], version: str | Sequence[str], merged_through: int = -1) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` and return it: the greatest ``version`` per key.

    The winner replaces the whole row.  Rows that tie on every version column must be
    identical.  ``merged_through`` is kept in the log for the caller, for example the last
    batch of a stream that has been merged.
    """
    spark = changes.sparkSession
    newest = newest_version(spark, path)
    if newest is not None:
        changes = spark.read.parquet(os.path.join(path, newest["folder"])).unionByName(changes)
    folder = f"data-{uuid.uuid4().hex}"
    latest_by_key(changes, keys, version).write.parquet(os.path.join(path, folder))
    line = (0 if newest is None else newest["version"] + 1, folder, merged_through)
    spark.createDataFrame([line], LOG).coalesce(1).write.mode("append").parquet(os.path.join(path, "log"))
    return spark.read.parquet(os.path.join(path, folder))
