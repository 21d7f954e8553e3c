"""L2 logistic regression by Newton's method, for a design with one very long category.

Gradient methods need hundreds of passes here, because the indicators of a category add up to
the intercept.  Newton's method needs about ten, but a matrix over all coefficients, which a
category of many values makes too large.  Given all other coefficients, however, the one of
such a value depends on its own rows alone.  So the rows are stored in blocks that hold each
value whole.  A pass finds those coefficients inside the blocks and returns the slope and
curvature of the loss in the remaining ones, with the long category already at its best.

Values with very many rows count as columns of the remaining design, and their rows are spread
over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.operators.staging import stage

BLOCK_ROWS = 16_384
# A value of the long category with more than this share of the rows (and half a block) gets a column.
FREQUENT = 1 / 500
GROUPS_AT_ONCE = 1_024
BLOCK = "x binary, place binary, label binary, weight binary, start binary, value binary"


def _to_block(table: pa.Table) -> pa.Table:
    """One row holding a block's training rows as arrays, ordered by long value; those without one come last."""
    value = table["_value"].to_numpy()
    order = np.argsort(np.where(value < 0, np.iinfo(np.int64).max, value), kind="stable")
    values, start = np.unique(value[order][: np.count_nonzero(value >= 0)], return_index=True)

    def packed(prefix: str, kind) -> bytes:
        return np.stack([table[c].to_numpy()[order] for c in table.column_names if c.startswith(prefix)]).astype(kind).tobytes()

    start = np.append(start, np.count_nonzero(value >= 0)).astype(np.int64)
    row = [packed("_x", float), packed("_place", np.int64), packed("_label", float), packed("_weight", float), start.tobytes(), values.tobytes()]
    return pa.table({f.split()[0]: [v] for f, v in zip(BLOCK.split(", "), row)})


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _own_coefficients(odds: np.ndarray, y: np.ndarray, c: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The best coefficient of each long value, given the log-odds of its rows without it."""
    first, size = start[:-1], np.diff(start)
    best = np.zeros(len(first))
    if not len(first):
        return best
    high = np.add.reduceat(c, first)
    low = -high
    for _ in range(100):
        p = _chance(odds + np.repeat(best, size))
        slope = best + np.add.reduceat(c * (p - y), first)
        low, high = np.where(slope < 0, best, low), np.where(slope > 0, best, high)
        new = best - slope / (1 + np.add.reduceat(c * p * (1 - p), first))
        new = np.where((new < low) | (new > high), (low + high) / 2, new)
        moved, best = np.abs(new - best).max(), new
        if moved < 1e-10:
            break
    return best


def _read(block: dict, width: int, beta: np.ndarray) -> tuple:
    """A block's arrays, the log-odds of its rows, and the coefficients of its long values."""
    y, c = np.frombuffer(block["label"]), np.frombuffer(block["weight"])
    x = np.frombuffer(block["x"]).reshape(width, -1)
    place = np.frombuffer(block["place"], np.int64).reshape(-1, len(y))
    start = np.frombuffer(block["start"], np.int64)
    odds = beta[:width] @ x
    for at in place:
        odds += beta[at]
    n = start[-1]
    own = _own_coefficients(odds[:n], y[:n], c[:n], start)
    odds[:n] += np.repeat(own, np.diff(start))
    return x, place, y, c, start, odds, own


def _slopes(block: dict, width: int, beta: np.ndarray) -> np.ndarray:
    """Loss, slope and curvature of one block, in one array; the last place of ``beta`` stands for no column."""
    x, place, y, c, start, odds, own = _read(block, width, beta)
    size, p = len(beta), _chance(odds)
    rest, bend = c * (p - y), c * p * (1 - p)
    bent = x * bend
    slope, diagonal, upper = np.zeros(size), np.zeros(size), np.zeros((size, size))
    slope[:width] = x @ rest
    for k, at in enumerate(place):
        slope += np.bincount(at, rest, size)
        diagonal += np.bincount(at, bend, size)
        for i in range(width):
            upper[i] += np.bincount(at, bent[i], size)
        for other in place[k + 1 :]:
            upper += np.bincount(at * size + other, bend, size * size).reshape(size, size)
    curve = upper + upper.T + np.diag(diagonal)
    curve[:width, :width] += x @ bent.T
    for a in range(0, len(own), GROUPS_AT_ONCE):
        at = start[a : a + GROUPS_AT_ONCE + 1]
        rows, n = slice(at[0], at[-1]), len(at) - 1
        group = np.repeat(np.arange(n) * size, np.diff(at))
        shared = np.zeros((n, size))
        for other in place:
            shared += np.bincount(group + other[rows], bend[rows], n * size).reshape(n, size)
        shared[:, :width] = np.add.reduceat(bent[:, rows], at[:-1] - at[0], axis=1).T
        curve -= shared.T @ (shared / (1 + np.add.reduceat(bend[rows], at[:-1] - at[0]))[:, None])
    loss = c @ (np.logaddexp(0, odds) - y * odds) + own @ own / 2
    return np.concatenate([[loss], slope, curve.ravel()])


def _summed(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in parts:
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def _measure(blocks: DataFrame, width: int, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Penalised loss of all rows at ``beta``, with its slope and curvature; the intercept is not penalised."""

    def of_blocks(batches):
        return _summed(_slopes(block, width, beta) for batch in batches for block in batch.to_pylist())

    def of_parts(batches):
        return _summed(np.frombuffer(s) for batch in batches for s in batch["sums"].to_pylist())

    # Summed in two steps, so that the Spark driver gets a few matrices however many tasks there are.
    parts = blocks.mapInArrow(of_blocks, "sums binary").repartition(4).mapInArrow(of_parts, "sums binary")
    sums = sum(np.frombuffer(r["sums"]) for r in parts.collect())
    size = len(beta)
    ridge = np.ones(size)
    ridge[0] = 0.0
    slope, curve = sums[1 : size + 1] + ridge * beta, sums[size + 1 :].reshape(size, size) + np.diag(ridge)
    # The last place is no column: its coefficient stays 0.
    slope[-1] = curve[-1, :-1] = curve[:-1, -1] = 0.0
    return sums[0] + ridge @ beta**2 / 2, slope, curve


def fit(
    rows: DataFrame, numeric: Sequence[str], indices: Sequence[str], sizes: Sequence[int], label: str, weight: str, n_rows: int,
    max_columns: int, max_iter: int, tol: float, key: Sequence[str] = (),
) -> tuple[float, np.ndarray] | None:
    """Intercept and coefficients that minimise ``|w|^2 / 2`` plus the weighted log loss.

    ``numeric`` are double columns and ``indices`` columns of category numbers below ``sizes``.
    Coefficients come in that order, one per category.  The search ends when a step can lower the
    loss by no more than its ``tol``-th part.  ``key`` are columns that tell rows apart (by default
    the design's own); the rows of a frequent value are spread by them.  None when the design
    without the longest category has more than ``max_columns`` columns.
    """
    width = len(numeric) + 1
    longest = max(range(len(sizes)), key=lambda i: sizes[i], default=None)
    short = [i for i in range(len(sizes)) if i != longest]
    if width + sum(sizes[i] for i in short) > max_columns:
        return None
    starts, size = {}, width
    for i in short:
        starts[i], size = size, size + sizes[i]
    frequent, value = [], F.lit(-1)
    if longest is not None:
        value = F.col(indices[longest]).cast("long")
        counts = rows.groupBy(value.alias("value")).count().where(F.col("count") > max(BLOCK_ROWS / 2, n_rows * FREQUENT))
        frequent = sorted(r["value"] for r in counts.collect())
    first, size = size, size + len(frequent)  # the place after the last column stands for none

    places = [F.when(F.col(indices[i]) < sizes[i], F.col(indices[i]) + starts[i]).otherwise(size) for i in short]
    common = F.array_position(F.array(*map(F.lit, frequent)), value) if frequent else F.lit(0)
    places.append(F.when(common > 0, common + (first - 1)).otherwise(size))
    n_blocks = -(-n_rows // BLOCK_ROWS)
    parts = min(n_blocks, max(-(-n_blocks // 16), 2 * rows.sparkSession.sparkContext.defaultParallelism))
    alone = F.when(common > 0, -1).otherwise(value).cast("long")
    # A hash of every column would make the generated code too long for the JVM to compile.
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in key or (*numeric, *indices)])
    cut = rows.select(
        F.lit(1.0).alias("_x"), *[F.col(f"`{c}`").alias(f"_x{i}") for i, c in enumerate(numeric)],
        *[p.cast("long").alias(f"_place{i}") for i, p in enumerate(places)],
        F.col(label).alias("_label"), F.col(weight).alias("_weight"), alone.alias("_value"),
        F.pmod(F.when(alone < 0, spread).otherwise(F.xxhash64(alone)), F.lit(n_blocks)).alias("block"),
    )
    blocks = stage(cut.repartition(parts, "block").groupBy("block").applyInArrow(_to_block, BLOCK), "design-blocks")

    beta = np.zeros(size + 1)
    loss, slope, curve = _measure(blocks, width, beta)
    for _ in range(max_iter):
        step = np.linalg.solve(curve, -slope)
        gain, share = -slope @ step, 1.0
        if gain / 2 <= tol * loss:
            beta = beta + step
            break
        while True:
            new = _measure(blocks, width, beta + share * step)
            if new[0] <= loss - 1e-4 * share * gain or share < 1e-6:
                break
            share /= 2
        beta, (loss, slope, curve) = beta + share * step, new

    def own(batches):
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"value": np.frombuffer(block["value"], np.int64), "w": _read(block, width, beta)[-1]})

    found = {i: beta[starts[i] : starts[i] + sizes[i]] for i in short}
    if longest is not None:
        found[longest] = np.zeros(sizes[longest])
        alone = blocks.mapInArrow(own, "value long, w double").toArrow()
        found[longest][alone["value"].to_numpy()] = alone["w"].to_numpy()
        found[longest][frequent] = beta[first:size]
    return float(beta[0]), np.concatenate([beta[1:width], *[found[i] for i in range(len(sizes))]])
