"""Remove passages that occur more than once, to the byte, by merging the suffix orders of shards.

A passage is removed where a string of ``length`` bytes starts anywhere else too.

1. Each window of that length belongs to the place of its smallest gram hash.  Neighbouring
   windows mostly share one, so a text falls into a few spans.  Equal windows have equal grams;
   spans whose gram occurs once can be left alone.
2. Where a gram's spans all have the same bytes, they are repeated as a whole.  Where they
   differ, each different one is cut from its text, with its count, and dealt by gram into cells.
3. A cell's spans form shards.  Each shard's suffixes are sorted alone and give its
   Burrows-Wheeler transform, over symbols of ``SYMBOL`` bytes.  The transforms are merged by
   refining how their rows interleave: each round reads them in the present order and sorts
   by one symbol more.  Where a round finds a difference, a common prefix ends.  After
   ``length / SYMBOL`` rounds, the rows between two such ends are the places of one string.
4. A gram in very many surroundings, such as the edge of a notice that every page carries, is
   not merged in one task: its windows are dealt by their own hash and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.phrases import _mix
from holdwise.llm.tables import arrow_types, batch_of
from holdwise.operators.staging import stage

GRAM = 50
SYMBOL = 50
CELL_BYTES = 300_000
SHARD_BYTES = 150_000
MOST_BODIES = 4_000
BYTES_AT_ONCE = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))


class Hashes:
    """64-bit hashes of any substrings of ``data``, from running sums."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        power = np.full(size, _BASE, dtype=np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        self.sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(_BYTES[data] * power[:-1], out=self.sums[1:], dtype=np.uint64)
        back = np.full(size, _INVERSE, dtype=np.uint64)
        back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return _mix((self.sums[starts + length] - self.sums[starts]) * self.back[starts])

    def of_all(self, length: int) -> np.ndarray:
        return _mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length])


def cut_spans(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Spans of windows that share their smallest gram: text, start, windows, gram and body hash."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    windows = np.maximum(sizes - length + 1, 0)
    which = np.repeat(np.arange(len(texts)), windows)
    if not len(which):
        return {name: np.zeros(0, dtype=np.int64) for name in ("text", "start", "windows", "gram", "body")}
    hashes = Hashes(data)
    least = hashes.of_all(GRAM) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    reach = 1
    while reach < length - GRAM + 1:
        step = min(reach, length - GRAM + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[which]
    place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(which, prepend=-1) != 0))
    count = np.diff(np.append(first, len(which)))
    return {
        "text": which[first],
        "start": starts[first] - begins[which[first]],
        "windows": count,
        "gram": hashes.of(place[first], GRAM).view(np.int64),
        "body": hashes.of(starts[first], count + length - 1).view(np.int64),
    }


def stable_order(numbers: np.ndarray) -> np.ndarray:
    """Positions of small numbers in rising order, equal ones as they stand.

    Sorting each number together with its position is several times as fast as ``argsort``.
    """
    bits = np.int64(len(numbers).bit_length())
    return np.sort(numbers << bits | np.arange(len(numbers))) & ((np.int64(1) << bits) - 1)


def sort_shard(symbols: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of a shard in the order of their first ``length // SYMBOL`` symbols.

    ``symbols`` holds at each byte the symbol that starts there, 0 where the text ends before;
    ``left`` tells how many bytes of the text are left.
    """
    rank, reach = symbols, SYMBOL
    while True:
        order = stable_order(rank)
        if reach >= length:
            return order
        dense = np.empty(len(rank), dtype=np.int64)
        dense[order] = np.cumsum(np.diff(rank[order], prepend=rank[order[:1]]) != 0)
        follow = np.zeros(len(dense), dtype=np.int64)
        going = np.flatnonzero(left >= reach)
        follow[going] = dense[going + reach] + 1
        rank = dense * (len(dense) + 2) + follow
        reach *= 2


def merge_shards(shards: list[tuple[np.ndarray, np.ndarray]], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms: which shard each merged row comes from, and the block of equal strings it is in.

    A shard is its rows' preceding symbols (0 at the start of a text), in suffix order.  A
    shard's rows keep their order, so the merge is told by shard numbers alone.
    """
    sizes = [len(before) for before in shards]
    origin = np.repeat(np.arange(len(shards), dtype=np.int32), sizes)
    block = np.zeros(len(origin), dtype=np.int64)
    symbol = np.empty(len(origin), dtype=np.int64)
    for _ in range(rounds):
        for k, before in enumerate(shards):
            symbol[origin == k] = before
        order = stable_order(symbol)
        origin, sorted_symbols, earlier = origin[order], symbol[order], block[order]
        ends = (np.diff(sorted_symbols, prepend=sorted_symbols[:1]) != 0) | (np.diff(earlier, prepend=earlier[:1]) != 0)
        block = np.cumsum(ends)
    return origin, block


def repeated_windows(bodies: list[bytes], counts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each body, which of its windows occur twice or more among all; a body counts ``counts`` times."""
    # Every body is followed by room for its SYMBOL last, empty suffixes.
    sizes = np.array([len(b) + 1 for b in bodies], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join(bodies) + b"\0", dtype=np.uint8)
    left = np.repeat(ends, sizes) - 1 - np.arange(len(data))
    symbols = np.zeros(len(data), dtype=np.int64)
    full = np.flatnonzero(left >= SYMBOL)
    # Equal symbols get equal numbers from 1; their order doesn't matter.
    symbols[full] = np.unique(Hashes(data).of(full, SYMBOL), return_inverse=True)[1] + 1
    inside = np.repeat(ends - sizes, sizes)
    before = np.zeros(len(data), dtype=np.int64)
    later = np.flatnonzero(np.arange(len(data)) - inside >= SYMBOL)
    before[later] = symbols[later - SYMBOL]

    cuts, at = [0], 0
    for end in ends.tolist():
        if end - at >= SHARD_BYTES or end == len(data):
            cuts.append(end)
            at = end
    orders = [sort_shard(symbols[a:b], left[a:b], length) + a for a, b in pairwise(cuts)]
    origin, block = merge_shards([before[order] for order in orders], length // SYMBOL)
    suffix = np.empty(len(data), dtype=np.int64)
    for k, order in enumerate(orders):
        suffix[origin == k] = order
    weight = np.repeat(counts, sizes)[suffix]
    total = np.bincount(block, weights=weight)
    twice = np.zeros(len(data), dtype=bool)
    twice[suffix] = total[block] >= 2
    return [twice[end - size : end - length] for end, size in zip(ends.tolist(), sizes.tolist())]


def ranges(flags: np.ndarray) -> list[dict[str, int]]:
    """Maximal stretches of true flags as ``since`` and ``until``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"since": int(a), "until": int(b)} for a, b in zip(edges[::2], edges[1::2])]


RANGES = "array<struct<since: long, until: long>>"


def _spans(texts: DataFrame, length: int) -> DataFrame:
    schema = "row long, start long, windows long, gram long, body long"
    types = arrow_types(texts.sparkSession, schema)

    def flush(rows: list[int], some: list[bytes]) -> pa.RecordBatch:
        out = cut_spans(some, length)
        out["row"] = np.array(rows, dtype=np.int64)[out.pop("text")]
        return batch_of(out, types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, some, size = [], [], 0
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(row)
                some.append(text.as_py().encode())
                size += len(some[-1])
                if size > BYTES_AT_ONCE:
                    yield flush(rows, some)
                    rows, some, size = [], [], 0
            yield flush(rows, some)

    return texts.select("row", "text").mapInArrow(run, schema)


def _surroundings(texts: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """``mixed`` spans by gram and body: how many there are, and their bytes, cut from one text each."""
    one = F.min(F.struct("row", "start", "windows")).alias("one")
    bodies = mixed.groupBy("gram", "body").agg(F.count(F.lit(1)).alias("n"), one)
    size = (F.col("one.windows") + length - 1).alias("size")
    span = F.struct(F.col("one.start").alias("start"), size, "gram", "body", "n")
    wanted = bodies.select("one.row", span.alias("span")).groupBy("row").agg(F.collect_list("span").alias("spans"))
    # Equal texts have one row number, and one of them is enough.
    held = texts.groupBy("row").agg(F.min("text").alias("text")).join(wanted, "row")
    cut = F.expr("substring(data, cast(span.start + 1 as int), cast(span.size as int))")
    spans = held.select(F.encode("text", "UTF-8").alias("data"), F.explode("spans").alias("span"))
    return spans.select("span.gram", "span.body", "span.n", "span.size", cut.alias("bytes"))


def _merge_cells(bodies: DataFrame, length: int) -> DataFrame:
    cells = int((bodies.agg(F.sum("size")).first()[0] or 0) // CELL_BYTES) + 1

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_windows(cell["bytes"].map(bytes).tolist(), cell["n"].to_numpy(), length)
        return pd.DataFrame({"gram": cell["gram"], "body": cell["body"], "found": [ranges(f) for f in flags]})

    keyed = bodies.select("gram", "body", "n", "bytes", F.pmod("gram", F.lit(cells)).alias("cell"))
    return keyed.groupBy("cell").applyInPandas(compare, f"gram long, body long, found {RANGES}")


def _count_windows(bodies: DataFrame, length: int) -> DataFrame:
    places = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - length)).alias("at")
    window = F.sha2(F.expr(f"substring(bytes, cast(at + 1 as int), {length})"), 256).alias("window")
    single = bodies.select("gram", "body", "n", "bytes", places).select("gram", "body", "n", "at", window)
    twice = single.groupBy("window").agg(F.sum("n").alias("places")).where("places > 1")
    at = F.struct(F.col("at").alias("since"), (F.col("at") + 1).alias("until"))
    return single.join(twice, "window", "left_semi").groupBy("gram", "body").agg(F.collect_list(at).alias("found"))


def find_repeated(texts: DataFrame, length: int) -> DataFrame:
    """``row`` and ``found``: ranges of bytes whose window of ``length`` occurs elsewhere too.

    ``texts`` has ``text`` and ``row``, a number that equal texts share and others don't.
    """
    of_gram = Window.partitionBy("gram")
    seen = _spans(texts, length).select(
        "*", F.count(F.lit(1)).over(of_gram).alias("places"),
        (F.min("body").over(of_gram) != F.max("body").over(of_gram)).alias("mixed"),
    )
    shared = stage(seen.where("places > 1").drop("places"), "shared-spans")
    bodies = stage(_surroundings(texts, shared.where("mixed"), length), "surroundings")
    crowded = bodies.groupBy("gram").agg(F.count(F.lit(1)).alias("bodies")).where(F.col("bodies") > MOST_BODIES)
    merged = _merge_cells(bodies.join(crowded, "gram", "left_anti"), length)
    counted = _count_windows(bodies.join(crowded, "gram", "left_semi"), length)
    found = merged.unionByName(counted).where(F.size("found") > 0)

    whole = F.array(F.struct(F.lit(0).cast("long").alias("since"), F.col("windows").alias("until"))).alias("found")
    alike = shared.where("not mixed").select("row", "start", whole)
    hits = alike.unionByName(shared.where("mixed").join(found, ["gram", "body"]).select("row", "start", "found"))
    moved = F.transform("found", lambda r: F.struct((r["since"] + F.col("start")).alias("since"), (r["until"] + F.col("start") + length - 1).alias("until")))
    return hits.groupBy("row").agg(F.flatten(F.collect_set(moved)).alias("found"))


def remove_repeated(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that a string of ``length`` bytes covers which also starts elsewhere.

    Texts are compared as UTF-8 bytes, with one another and with themselves; matches may
    overlap, never cross texts, and are judged on the input.  ``length`` is ``SYMBOL`` bytes
    times a power of two, and longer than a gram.  Returns one row per row of ``docs``: the id,
    ``n_bytes``, ``spans`` (removed stretches of bytes, ``since`` and ``until``) and ``kept``,
    the remaining bytes.  A null text counts as empty.  Rows with null or repeated ids are
    texts of their own, so repeated rows lose their long passages all.
    """
    if length <= GRAM or length % SYMBOL or (length // SYMBOL) & (length // SYMBOL - 1):
        raise ValueError(f"length must be {SYMBOL} times a power of two, and more than {GRAM}")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("text"))
    joined = texts.join(find_repeated(texts, length), "row", "left").select("id", "text", "found")
    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, n_bytes long, spans {RANGES}, kept binary"
    types = arrow_types(docs.sparkSession, schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                ids, texts, found = whole.slice(at, 500).columns
                out = {id_col: ids.to_pylist(), "n_bytes": [], "spans": [], "kept": []}
                for text, some in zip(texts.to_pylist(), found.to_pylist()):
                    data = np.frombuffer(text.encode(), dtype=np.uint8)
                    gone = np.zeros(len(data), dtype=bool)
                    for r in some or ():
                        gone[r["since"] : r["until"]] = True
                    out["n_bytes"].append(len(data))
                    out["spans"].append(ranges(gone) if some else [])
                    out["kept"].append(data[~gone].tobytes())
                yield batch_of(out, types)

    return joined.mapInArrow(cut, schema)
