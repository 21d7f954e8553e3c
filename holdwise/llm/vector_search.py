"""Exact top-k search by inner product over a bit-sliced index.

The index holds one bitmap per dimension and bit of the coarse component: bit r of a bitmap
belongs to row r.  A query's score is a weighted sum of components, so bitmap arithmetic adds
the slices for all rows at once and leaves the coarse scores as slices too.  Reading those
from the most significant one down finds the k-th best coarse score.  Rows that could still
reach it, given how much the dropped low bits can add, are resolved with exact components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from holdwise.llm.tables import arrow_types, batch_of

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 512
SLICES = 5
HITS = "query_id long, vec_id long, score long"


def _signed_digits(weight: int) -> list[tuple[int, int]]:
    """``weight`` as few signed powers of two: (power, sign) pairs."""
    digits, power = [], 0
    while weight:
        if weight & 1:
            sign = 2 - (weight & 3)
            digits.append((power, sign))
            weight -= sign
        weight >>= 1
        power += 1
    return digits


class BitSlicedIndex:
    """Slices of the top ``SLICES`` bits of each component of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        reach = int((vectors.max(axis=0) - self.low).max())
        self.drop = max(0, reach.bit_length() - SLICES)
        coarse = (vectors - self.low) >> self.drop
        words = -(-len(ids) // 64)
        self.slices = np.zeros((vectors.shape[1], SLICES, words), dtype=np.uint64)
        for bit in range(SLICES):
            packed = np.packbits(((coarse >> bit) & 1).astype(bool).T, axis=1, bitorder="little")
            self.slices[:, bit].view(np.uint8)[:, : packed.shape[1]] = packed
        self.rows = self.bitmap(np.ones(len(ids), dtype=bool))

    def bitmap(self, mask: np.ndarray) -> np.ndarray:
        out = np.zeros(self.slices.shape[2], dtype=np.uint64)
        packed = np.packbits(mask, bitorder="little")
        out.view(np.uint8)[: len(packed)] = packed
        return out

    def coarse_scores(self, query: list[int]) -> list[np.ndarray]:
        """Slices, lowest first, of each row's coarse score plus a constant of the query.

        A negative digit adds the complement of its bitmap, which shifts all rows alike.
        """
        levels: dict[int, list[np.ndarray]] = {}
        for dim, weight in enumerate(query):
            for power, sign in _signed_digits(weight):
                for bit in range(SLICES):
                    part = self.slices[dim, bit]
                    levels.setdefault(power + bit, []).append(part if sign > 0 else ~part)
        out, carried, level = [], [], 0
        while levels or carried:
            stack = np.array(levels.pop(level, []) + carried, dtype=np.uint64).reshape(-1, len(self.rows))
            carries = []
            while len(stack) > 1:  # full adders turn three bitmaps into a sum and a carry
                third = max(1, len(stack) // 3)
                a, b = stack[:third], stack[third : 2 * third]
                c = stack[2 * third : 3 * third] if len(stack) > 2 else np.zeros_like(a)
                half = a ^ b
                carries.extend((a & b) | (half & c))
                stack = np.concatenate((half ^ c, stack[3 * third :]))
            out.append(stack[0] if len(stack) else np.zeros_like(self.rows))
            carried, level = carries, level + 1
        return out

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows but the query's own; ties to smaller ids."""
        weights = query.tolist()
        open_rows = self.rows.copy()
        own = self.ids == query_id
        if own.any():
            open_rows &= ~self.bitmap(own)
        scores = self.coarse_scores(weights)
        # The k-th best coarse score, most significant slice first.
        tied, sure, floor = open_rows, 0, 0
        for level in range(len(scores) - 1, -1, -1):
            ones = tied & scores[level]
            n = int(np.bitwise_count(ones).sum())
            if sure + n >= k:
                tied, floor = ones, floor | 1 << level
            else:
                tied, sure = tied & ~scores[level], sure + n
        # What the dropped bits can change, in units of the coarse score.
        floor -= sum(map(abs, weights)) if self.drop else 0
        above, equal = np.zeros_like(open_rows), open_rows
        for level in range(len(scores) - 1, -1, -1) if floor > 0 else ():
            if floor >> level & 1:
                equal = equal & scores[level]
            else:
                above, equal = above | (equal & scores[level]), equal & ~scores[level]
        kept = np.unpackbits((above | equal).view(np.uint8), bitorder="little")[: len(self.ids)]
        near = np.flatnonzero(kept)
        exact = self.vectors[near] @ query
        best = np.lexsort((self.ids[near], -exact))[:k]
        return self.ids[near][best], exact[best]


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v): integer components of every usable vector, one row per id.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.  Of
    rows that share an id the smallest vector stands for all; rows without an id are left out.
    """
    value = F.col(vector_col).cast("array<double>")
    whole = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    numbers = F.transform(value, lambda x: F.floor(x * scale).cast("long"))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(value) > 0) & whole)
    return usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(numbers).alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), dtype=np.int64)
    if len(lists):
        out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def top_k(
    vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of highest integer inner product for each query row.

    Queries are the rows whose id is divisible by ``every``; candidates are all rows but the
    query's own.  Components are ``floor(scale * x)``.  Ties go to the smaller id, and fewer
    than ``k`` rows come back when there are no more.  Blocks of queries meet blocks of rows,
    each pair in a task of its own, and only the best ``k`` of a block leave it.
    """
    rows = quantised(vectors, id_col, vector_col, scale)
    count = vectors.count()
    blocks, groups = count // ROWS_PER_BLOCK + 1, count // every // QUERIES_PER_BLOCK + 1
    types = arrow_types(vectors.sparkSession, HITS)

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")
    indexed = rows.select("id", "v", block.alias("block"), numbers(groups).alias("group"))
    asked = rows.where(F.col("id") % every == 0).select("id", "v", group.alias("group"), numbers(blocks).alias("block"))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        hits = {name: [] for name in types.names}
        if index.num_rows and queries.num_rows:
            width = max(int(t["v"].combine_chunks().value_lengths().to_numpy().max()) for t in (index, queries))
            block = BitSlicedIndex(index["id"].to_numpy(), _matrix(index["v"], width))
            for query_id, query in zip(queries["id"].to_pylist(), _matrix(queries["v"], width)):
                ids, scores = block.top(query_id, query, k)
                hits["query_id"] += [query_id] * len(ids)
                hits["vec_id"] += ids.tolist()
                hits["score"] += scores.tolist()
        return pa.Table.from_batches([batch_of(hits, types)])

    pairs = indexed.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.applyInArrow(search, HITS).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
