"""Keep the current version of keyed records.

Landed tables carry exact re-deliveries and later corrections.  "Latest per key" is
computed as a grouped ``max`` over a struct whose first field is the version column, so
Spark combines partial results on the map side before the shuffle and never sorts or
buffers a whole key group.  When rows that tie on the version are identical (a table
promise), the pick is unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise import schema as S


def latest_by_key(df: DataFrame, keys: Sequence[str], version: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version``; other columns unchanged.

    Several version columns are compared in turn; a null is less than any value.

    Rows whose key equals another's and whose version ties must be identical, so the
    result does not depend on input order or partitioning.
    """
    keys = list(keys)
    versions = [version] if isinstance(version, str) else list(version)
    packed_cols = [*versions, *[c for c in df.columns if c not in keys and c not in versions]]
    packed = F.max(F.struct(*[F.col(c) for c in packed_cols])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in packed_cols]).select(
        *df.columns
    )


def current_sequences(trips: DataFrame) -> DataFrame:
    """The current record of every sequence: the latest delivery per ``SEQ_ID``."""
    return latest_by_key(trips, [S.SEQ_ID], S.LOAD_TS)


def usable_scores(scores: DataFrame) -> DataFrame:
    """Scores with a usable probability (not null, not NaN)."""
    p = F.col("p_spoilage")
    return scores.where(p.isNotNull() & ~F.isnan(p))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Newest usable score per (``SEQ_ID``, ``model_name``); unusable scores never win."""
    cols = ["SEQ_ID", "model_name", "scored_at", "p_spoilage"]
    return latest_by_key(usable_scores(scores).select(*cols), ["SEQ_ID", "model_name"], "scored_at")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; client retries repeat the whole row."""
    return requests.dropDuplicates(["request_id"])
