"""Shuffle documents into shards: uniformly at random, with exact shard sizes.

The rows lie in files.  How many rows each file sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle would follow; this matrix of
counts is all that one process sees.  Each file then permutes its own rows and deals them
out by its counts, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from holdwise.llm.tables import number_rows
from holdwise.operators.staging import stage

ROWS_PER_CELL = 50_000
# NumPy's own draw takes fewer rows than this.
NUMPY_BELOW = 1_000_000_000


def invert(chance: float, good: int, bad: int, taken: int) -> int:
    """The hypergeometric quantile of ``chance``: good rows among ``taken`` of ``good + bad``.

    Each count's probability follows from the one before, from the mode outwards.  What lies
    beyond 12 standard deviations and 50 rows is too unlikely for a double to tell.
    """
    total = good + bad
    share = good / total
    reach = 50 + int(12 * (taken * share * (1 - share) * (total - taken) / max(1, total - 1)) ** 0.5)
    mode = (taken + 1) * (good + 1) // (total + 2)
    least, most = max(0, taken - bad, mode - reach), min(good, taken, mode + reach)
    k = np.arange(least, most, dtype=np.float64)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return least + int(np.searchsorted(below[:-1], chance * below[-1], side="right"))


def _draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are good, by the hypergeometric law at every size."""
    if good + bad < NUMPY_BELOW:
        return int(rng.hypergeometric(good, bad, taken))
    return invert(rng.random(), good, bad, taken)


def communication_matrix(file_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each file sends to each shard; its margins are exactly the two arguments."""
    rng = np.random.default_rng(seed)
    free, matrix = list(shard_rows), []
    for rows in file_rows:
        total, row = sum(free), []
        for k, room in enumerate(free):
            total -= room
            row.append(_draw(rng, room, total, rows) if k + 1 < len(free) else rows)
            rows -= row[-1]
        free = [room - sent for room, sent in zip(free, row)]
        matrix.append(row)
    return matrix


def shard(
    docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its shard and its slot there, gap-free from 0.

    Shard sizes differ by one row at most (law ``rows``).  ``size`` is the text's length in
    UTF-8 bytes plus 1, a null text having none.  Rows are told apart by where they are
    stored, so null ids, repeated ids and equal rows are dealt like any other.  The same
    files give the same shards.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stage(
        docs.select(
            F.col(id_col).cast("long").alias(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "to-shard",
    )
    # A stored row's place: the number of its file, which doesn't change from run to run.
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = rows.select("*", file.alias("file"), F.col("_metadata.row_index").alias("at"))

    counts = sorted((r["file"], r["count"]) for r in placed.groupBy("file").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    ends = [(f, np.cumsum(row).tolist()) for (f, _), row in zip(counts, matrix)]
    plan = docs.sparkSession.createDataFrame(ends, "file long, ends array<long>")

    # First permutation, inside each file; then the exchange by the matrix.
    first = Window.partitionBy("file").orderBy(F.xxhash64(F.lit(seed), "file", "at"), "at")
    dealt = (
        placed.withColumn("turn", F.row_number().over(first))
        .join(plan, "file")
        .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("turn"))))
        .withColumn("lot", F.xxhash64(F.lit(seed + 1), "file", "at"))
        .withColumn("cell", F.pmod(F.shiftright("lot", 32), F.lit(total // shards // ROWS_PER_CELL + 1)))
        .drop("ends", "turn")
    )
    # Second permutation, inside each shard: by cells, which are drawn at random too.
    order = [F.col("lot"), F.col("file"), F.col("at")]
    numbered = number_rows(stage(dealt, "dealt"), ["shard", "cell"], order, "place")
    starts = F.array(*[F.lit(sum(sizes[:k])).cast("long") for k in range(shards)])
    return numbered.select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("place") - F.get(starts, F.col("shard"))).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
