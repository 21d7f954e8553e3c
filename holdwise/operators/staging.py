"""Store an intermediate table once so that several passes read it instead of its plan.

An exact statistic needs two passes over its input: one to choose balanced bucket
boundaries and one to run the bucketed windows.  Without a stored copy each pass would
recompute everything upstream (scans, joins, shuffles).  The copy is written as parquet
under the shared checkpoint folder, which also cuts the lineage: a lost executor re-reads
the stored files instead of recomputing the upstream plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from holdwise.session import ensure_checkpoint_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return the stored table."""
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), "holdwise-staged", label, uuid.uuid4().hex)
    df.write.parquet(folder)
    return spark.read.parquet(folder)
