"""Readers of the landed tables.

Each table is a parquet dataset named ``<name>.parquet`` under a base folder.  Readers
return lazy DataFrames, so column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(base, name))


def trip_sequences(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trip_sequences")


def risk_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "risk_scores")


def hold_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hold_requests")


def risk_scenarios(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "risk_scenarios")


def cost_cases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cost_cases")


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_lines")
