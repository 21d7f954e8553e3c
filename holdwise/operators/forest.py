"""Random forest on a design of numerics and category indicators, grown level by level.

Spark's own trees hold every design column of a row in a dense array, which one column per
category value makes thousands of numbers long.  A row has one value per category, however, so
here it is kept as one code per feature.  The splits are those of the full design: a numeric at
one of its bin borders, or one category value against all others.

The rows are stored in blocks that hold each value of the longest category whole, unless it has
very many rows.  For each level every block is read once: it finds the open node of its rows in
every tree and counts the classes on each column that the node may split on.  A node draws few of
many columns, and only rows that lie on a drawn one are led through the tree: the classes of the
whole node are known from its parent's split.  The counts are summed and the best splits chosen by
node, on all machines; only the splits reach the Spark driver.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.operators.staging import stage
from holdwise.session import ensure_checkpoint_dir

BLOCK_ROWS = 65_536
BATCH_ROWS = 100_000
COUNTS = pa.schema([("node", pa.int64()), ("column", pa.int64()), ("bin", pa.int64()), ("n0", pa.int64()), ("n1", pa.int64())])
SPLITS = pa.schema([*list(COUNTS)[:3], ("gain", pa.float64()), ("right0", pa.int64()), ("right1", pa.int64())])
# How often a row is drawn for a tree: Poisson with mean 1, looked up by 16 random bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


def bin_borders(rows: DataFrame, numeric: Sequence[str], bins: int) -> list[list[float]]:
    """At most ``bins - 1`` values of each numeric to split at, evenly spaced by rank; all values if they are few."""
    if not numeric:
        return []
    found = rows.approxQuantile(list(numeric), [i / 1000 for i in range(1001)], 1e-4)
    borders = []
    for values in found:
        known = np.unique(values)[:-1]
        if len(known) >= bins:
            known = np.unique(np.asarray(values)[np.linspace(0, len(values) - 1, bins + 1).astype(int)[1:-1]])
        borders.append(known[known < values[-1]].tolist())
    return borders


def _store_blocks(rows: DataFrame, numeric: Sequence[str], indices: Sequence[str], sizes: Sequence[int], label: str, n_rows: int, borders: list[list[float]]) -> DataFrame:
    """Blocks of rows as (block, codes, label): per numeric its bin, per category its design column."""
    n_blocks = -(-n_rows // BLOCK_ROWS)
    width, starts = len(numeric), np.cumsum([len(numeric), *sizes]).tolist()
    codes = [F.col(f"`{c}`").alias(f"_code{i}") for i, c in enumerate(numeric)]
    for i, (c, start, size) in enumerate(zip(indices, starts, sizes)):
        place = F.when(F.col(f"`{c}`") < size, F.col(f"`{c}`") + start).otherwise(starts[-1])  # after the last column: none
        codes.append(place.alias(f"_code{width + i}"))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in (*numeric, *indices)])
    if sizes:
        value = F.col(f"`{indices[int(np.argmax(sizes))]}`")
        many = [r[0] for r in rows.groupBy(value).count().where(F.col("count") > BLOCK_ROWS / 8).select(value).collect()]
        spread = F.when(value.isin(many), spread).otherwise(F.xxhash64(value)) if many else F.xxhash64(value)

    def to_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in table.column_names])  # a row's draws depend on its place
        found = [table[f"_code{i}"].to_numpy() for i in range(width + len(sizes))]
        found[:width] = [np.searchsorted(b, x) for b, x in zip(borders, found)]
        return pa.table({"block": [key[0].as_py()], "codes": [np.stack(found).astype(np.int32).tobytes()], "label": [table["_label"].to_numpy().astype(np.uint8).tobytes()]})

    cut = rows.select(*codes, F.col(label).alias("_label"), F.pmod(spread, F.lit(n_blocks)).alias("block"))
    return stage(cut.repartition(n_blocks, "block").groupBy("block").applyInArrow(to_block, "block long, codes binary, label binary"), "forest-blocks")


def _summed(keys: np.ndarray, drawn: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, and how many rows of each class were drawn for them."""
    known, at = np.unique(keys, return_inverse=True)
    n = np.bincount(2 * at + label, drawn, 2 * len(known)).astype(np.int64)
    return known, n[::2], n[1::2]


class Trees:
    """The nodes of all trees so far; those of a level follow each other, by tree."""

    def __init__(self, n_trees: int):
        self.tree = np.arange(n_trees)
        self.depth = np.zeros(n_trees, np.int64)
        self.open = np.ones(n_trees, bool)
        self.left = np.full(n_trees, -1)  # the right child follows the left one
        self.feature, self.low, self.high = (np.zeros(n_trees, np.int64) for _ in range(3))  # codes over low, up to high go right
        self.column, self.gain = np.full(n_trees, -1), np.full(n_trees, -1.0)
        self.n = np.zeros((n_trees, 2), np.int64)

    def grow(self, splits: pa.Table, feature_of: np.ndarray, width: int, max_depth: int, min_leaf: int) -> None:
        """Split the open nodes as ``splits`` says; children that can't be split again are closed."""
        s = {c: splits[c].to_numpy() for c in splits.column_names}
        order = np.argsort(s["node"])
        s = {c: v[order] for c, v in s.items()}
        self.open[:] = False
        node, column, first = s["node"], s["column"], len(self.tree)
        self.left[node] = first + 2 * np.arange(len(node))
        self.feature[node], self.column[node], self.gain[node] = feature_of[column], column, s["gain"]
        self.low[node] = np.where(column < width, s["bin"], column - 1)
        self.high[node] = np.where(column < width, np.iinfo(np.int32).max, column)
        right = np.stack([s["right0"], s["right1"]], 1)
        n = np.stack([self.n[node] - right, right], 1).reshape(-1, 2)
        depth = np.repeat(self.depth[node] + 1, 2)
        more = {"tree": np.repeat(self.tree[node], 2), "depth": depth, "n": n}
        more["open"] = (depth < max_depth) & (n.min(1, initial=np.iinfo(np.int64).max) > 0) & (n.sum(1) >= 2 * min_leaf)
        for name, old in list(vars(self).items()):
            fill = -1 if name in ("left", "column", "gain") else 0
            setattr(self, name, np.concatenate([old, more.get(name, np.full(len(depth), fill, old.dtype))]))

    def prune(self, weights: np.ndarray) -> None:
        """Join leaves that predict the same class with their parent, as Spark's own trees do."""
        predicted, kept = (self.n * weights).argmax(1), np.ones(len(self.tree), bool)
        for depth in range(self.depth[-1] - 1, -1, -1):
            node = np.flatnonzero((self.depth == depth) & (self.left >= 0))
            left = self.left[node]
            same = (self.left[left] < 0) & (self.left[left + 1] < 0) & (predicted[left] == predicted[left + 1])
            kept[left[same]] = kept[left[same] + 1] = False
            self.left[node[same]] = self.column[node[same]] = -1
            self.gain[node[same]] = -1.0
        self.left = np.where(self.left >= 0, (np.cumsum(kept) - 1)[self.left], -1)
        for name, old in list(vars(self).items()):
            setattr(self, name, old[kept])


def _as_batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=COUNTS)


def _draws(block: dict, tree: int, bootstrap: bool, seed: int) -> Callable[[np.ndarray | slice], np.ndarray]:
    """How often the tree draws given rows of the block."""
    size = len(block["label"])
    if not bootstrap:
        return np.ones(size, np.uint8).__getitem__
    bits = np.random.default_rng([seed, tree, block["block"]]).integers(0, 65_536, size, np.uint16)
    return lambda rows: DRAWS[bits[rows]]


def _count_roots(block: dict, n_trees: int, bootstrap: bool, seed: int) -> pa.RecordBatch:
    """How many of a block's rows each tree draws, by class."""
    label = np.frombuffer(block["label"], np.uint8)
    n = np.array([np.bincount(label, _draws(block, tree, bootstrap, seed)(slice(None)), 2) for tree in range(n_trees)]).astype(np.int64)
    return pa.RecordBatch.from_pydict({"tree": np.arange(n_trees), "n0": n[:, 0], "n1": n[:, 1]})


def _count(block: dict, trees: Trees, n_trees: int, width: int, n_columns: int, wanted: int, bootstrap: bool, seed: int) -> Iterator[pa.RecordBatch]:
    """Classes of a block's rows by open node, on each of the ``wanted`` columns drawn for the node."""
    label = np.frombuffer(block["label"], np.uint8).astype(np.int64)
    size = len(label)
    codes = np.frombuffer(block["codes"], np.int32)
    categories = codes.reshape(-1, size)[width:]
    by_column = np.argsort(categories, axis=None, kind="stable")
    begins = np.searchsorted(categories.ravel()[by_column], np.arange(n_columns + 2))
    by_column %= size
    found = []
    level, stride = trees.depth[-1], n_columns + 1
    start = np.searchsorted(trees.depth, level)
    edges = start + np.searchsorted(trees.tree[start:], np.arange(n_trees + 1))
    for tree in range(n_trees):
        first, last = edges[tree], edges[tree + 1]
        if not trees.open[first:last].any():
            continue
        draw = np.random.default_rng([seed, tree, level, 1])
        chosen = np.zeros((last - first, stride), bool)
        for i in np.flatnonzero(trees.open[first:last]):
            chosen[i, draw.choice(n_columns, wanted, replace=False, shuffle=False)] = True
        columns = np.flatnonzero(chosen.any(0))
        numeric = columns[columns < width]
        n = begins[columns + 1] - begins[columns]
        on = np.zeros(size, bool)
        on[by_column[np.arange(n.sum()) + np.repeat(begins[columns] - np.cumsum(n) + n, n)]] = True
        rows = np.arange(size) if len(numeric) else np.flatnonzero(on)
        times = _draws(block, tree, bootstrap, seed)(rows)
        rows, times = rows[times > 0], times[times > 0]
        node = np.full(len(rows), tree)
        for _ in range(level):
            left = trees.left[node]
            if left.min(initial=0) < 0:
                kept = np.flatnonzero(left >= 0)
                rows, times, node, left = rows[kept], times[kept], node[kept], left[kept]
            code = codes[trees.feature[node] * size + rows]
            node = left + ((code > trees.low[node]) & (code <= trees.high[node]))
        kept = np.flatnonzero(trees.open[node])
        rows, times, node = rows[kept], times[kept], node[kept] - first
        classes = label[rows]

        for column in numeric:
            at = np.flatnonzero(chosen[:, column][node])
            keys, n0, n1 = _summed(node[at] * 65_536 + codes[column * size + rows[at]], times[at], classes[at])
            found.append((keys // 65_536 + first, np.full_like(keys, column), keys % 65_536, n0, n1))
        if len(numeric):
            kept = np.flatnonzero(on[rows])
            rows, times, node, classes = rows[kept], times[kept], node[kept], classes[kept]
        keys = (node * stride + categories[:, rows]).ravel()
        at = np.flatnonzero(chosen.ravel()[keys])
        keys, n0, n1 = _summed(keys[at], times[at % len(rows)], classes[at % len(rows)])
        found.append((keys // stride + first, keys % stride, np.zeros_like(keys), n0, n1))
        if sum(len(f[0]) for f in found) > BATCH_ROWS:
            yield _as_batch(found)
            found.clear()
    if found:
        yield _as_batch(found)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first does."""
    return np.diff(values, prepend=values[:1] - 1) != 0


def _best_splits(counts: pa.Table, totals: np.ndarray, width: int, weights: np.ndarray, min_leaf: int) -> pa.Table:
    """The best split of each node that has one which lowers the impurity; ``totals`` are the classes by node."""
    counts = counts.group_by(["node", "column", "bin"]).aggregate([("n0", "sum"), ("n1", "sum")])
    node, column, cut = (counts[c].to_numpy() for c in ("node", "column", "bin"))
    order = np.lexsort((cut, column, node))
    node, column, cut = node[order], column[order], cut[order]
    n = np.stack([counts[c].to_numpy()[order] for c in ("n0_sum", "n1_sum")], 1)
    total = totals[node]
    # A numeric's rows up to a bin go left; a category's rows go right.
    begins = _changes(node) | _changes(column)
    so_far = np.cumsum(n, 0)
    left = so_far - (so_far - n)[np.flatnonzero(begins)][np.cumsum(begins) - 1]
    right = np.where((column < width)[:, None], total - left, n)

    def impurity(n: np.ndarray) -> np.ndarray:
        """Gini impurity times weight."""
        w = n * weights
        return 2 * w[:, 0] * w[:, 1] / np.maximum(w.sum(1), 1e-300)

    gain = (impurity(total) - impurity(right) - impurity(total - right)) / (total @ weights)
    fits = np.flatnonzero((np.minimum(right.sum(1), (total - right).sum(1)) >= min_leaf) & (gain > 1e-12))
    best = fits[np.lexsort((fits, -gain[fits], node[fits]))]
    best = best[_changes(node[best])]
    return pa.table([node[best], column[best], cut[best], gain[best], *right[best].T], schema=SPLITS)


def _as_model(rows: DataFrame, trees: Trees, estimator: RandomForestClassifier, borders: list[list[float]], n_columns: int, weights: np.ndarray) -> RandomForestClassificationModel:
    """The trees as a Spark model: that of two empty rows, stored, with its nodes replaced."""
    spark = rows.sparkSession
    ends = [(y, 1.0, Vectors.sparse(n_columns, [], [])) for y in (0.0, 1.0)]
    empty = spark.createDataFrame(ends, [estimator.getLabelCol(), estimator.getWeightCol(), estimator.getFeaturesCol()])
    folder = os.path.join(ensure_checkpoint_dir(spark), "holdwise-staged", "forest", uuid.uuid4().hex)
    estimator.fit(empty).save(folder)

    order = np.argsort(trees.tree, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order)) - np.searchsorted(trees.tree[order], trees.tree[order])
    inner = trees.left >= 0
    stats = trees.n * weights
    share = stats / stats.sum(1, keepdims=True)
    threshold = np.full(len(order), 0.5)
    for i, border in enumerate(borders):
        at = np.flatnonzero(trees.column == i)
        threshold[at] = np.asarray(border)[trees.low[at]]
    flat = pa.table({
        "tree": trees.tree, "id": place, "prediction": stats.argmax(1).astype(float), "impurity": 1 - (share**2).sum(1), "w0": stats[:, 0], "w1": stats[:, 1],
        "n": trees.n.sum(1), "gain": trees.gain, "left": np.where(inner, place[trees.left], -1), "right": np.where(inner, place[trees.left + inner], -1),
        "column": trees.column, "threshold": threshold,
    })
    stored = spark.read.parquet(os.path.join(folder, "data")).schema
    border = F.when(F.col("column") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct("column", border, F.lit(-1))
    node = F.struct("id", "prediction", "impurity", F.array("w0", "w1"), "n", "gain", "left", "right", split)
    nodes = spark.createDataFrame(flat).select(F.col("tree").cast("int").alias("treeID"), node.cast(stored["nodeData"].dataType).alias("nodeData"))
    nodes.write.mode("overwrite").parquet(os.path.join(folder, "data"))
    return RandomForestClassificationModel.load(folder)


def fit(
    rows: DataFrame, numeric: Sequence[str], indices: Sequence[str], sizes: Sequence[int], label: str, n_rows: int,
    weights: Sequence[float], estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """The forest that ``estimator`` describes, for two classes with ``weights``.

    ``numeric`` are double columns without nulls and ``indices`` columns of category numbers below
    ``sizes``.  The design has them in that order, one column per category.  Each node may split on
    columns drawn anew: the square root of their number, or all.
    """
    width, n_columns, n_trees = len(numeric), len(numeric) + sum(sizes), estimator.getNumTrees()
    weights, seed, min_leaf = np.asarray(weights, float), estimator.getSeed(), estimator.getMinInstancesPerNode()
    wanted = {"sqrt": math.ceil(math.sqrt(n_columns)), "all": n_columns}[estimator.getFeatureSubsetStrategy()]
    bootstrap = estimator.getBootstrap()
    borders = bin_borders(rows, numeric, estimator.getMaxBins())
    blocks = _store_blocks(rows, numeric, indices, sizes, label, n_rows, borders)
    feature_of = np.repeat(np.arange(width + len(sizes)), [1] * width + list(sizes))
    trees = Trees(n_trees)

    def count_roots(batches):
        for batch in batches:
            for block in batch.to_pylist():
                yield _count_roots(block, n_trees, bootstrap, seed)

    roots = blocks.mapInArrow(count_roots, "tree long, n0 long, n1 long").groupBy("tree").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    trees.n[roots["tree"].to_numpy()] = np.stack([roots["n0"].to_numpy(), roots["n1"].to_numpy()], 1)
    while trees.open.any():

        def count(batches):
            for batch in batches:
                for block in batch.to_pylist():
                    yield from _count(block, trees, n_trees, width, n_columns, wanted, bootstrap, seed)

        def choose(batches):
            if parts := list(batches):
                yield from _best_splits(pa.Table.from_batches(parts), trees.n, width, weights, min_leaf).to_batches()

        counts = blocks.mapInArrow(count, "node long, column long, bin long, n0 long, n1 long")
        kinds = "node long, column long, bin long, gain double, right0 long, right1 long"
        splits = counts.repartition("node").mapInArrow(choose, kinds).toArrow()
        trees.grow(splits, feature_of, width, estimator.getMaxDepth(), min_leaf)
    trees.prune(weights)
    return _as_model(rows, trees, estimator, borders, n_columns, weights)
