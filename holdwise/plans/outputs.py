"""Where jobs write their tables, and the write-then-read pattern they use."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from holdwise.session import ensure_checkpoint_dir

OUTPUT_CONF = "spark.holdwise.outputDir"


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.holdwise.outputDir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "outputs")


def output_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)


def source_tag(base: str) -> str:
    """A short name for a folder of landed tables, to keep state apart that is built from it."""
    return hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]


def write_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table named ``name`` (replacing it) and return the stored table.

    Returning the stored copy means later steps read the written result instead of
    recomputing the plan, and the lineage ends at the table.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
