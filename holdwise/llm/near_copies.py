"""Find near copies: documents whose sets of word shingles are alike.

1. Documents with equal sets are grouped by a digest of the set; one of each group goes on.
2. MinHash values make two small collections of half keys.  Each pair of half keys, one from
   either collection, is the key of one hash table, so m * m tables cost 2 * m half keys.
   Alike documents share a key in some table with near certainty.  Rows are dealt by the
   first half, which serves m tables at once, and their second halves are compared there.
3. Within a table's bucket, a short sketch of the MinHash values drops pairs that only met by
   chance.  What is left connects documents into candidate clusters.
4. Each cluster's links are confirmed on the full sets, and the confirmed links alone decide
   the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.phrases import _mix
from holdwise.llm.tables import arrow_types, batch_of, map_texts
from holdwise.operators.staging import stage

HALF_KEYS = 8
VALUES_PER_KEY = 2
# Four bits of each MinHash value; alike documents differ in few of the 32 values.
MOST_DIFFERENT = 16
SHINGLES_PER_BLOCK = 2_000_000
FILTER_BITS = 1 << 25

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = _mix(np.arange(1, 2 * HALF_KEYS * VALUES_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of the whole text.

    Words end at ASCII white space, and A-Z count as a-z.  A text of fewer words has them
    all as its one shingle; a text without words has none.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_LOWER), dtype=np.uint8)
    inner = np.flatnonzero(~_SPACE[data])
    if not len(inner):
        return np.zeros(0, dtype=np.uint64)
    starts = np.flatnonzero(np.diff(inner, prepend=-2) > 1)
    lengths = np.diff(np.append(starts, len(inner)))
    place = np.arange(len(inner), dtype=np.uint64) - np.repeat(starts, lengths).astype(np.uint64)
    words = _mix(np.add.reduceat(_mix(data[inner] + place * np.uint64(256)), starts))
    count = min(width, len(words))
    total = np.full(len(words) - count + 1, count, dtype=np.uint64)
    for k in range(count):
        total = (total + words[k : len(words) - count + 1 + k]) * _ODD
    return np.unique(_mix(total))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    best = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        best = np.minimum(best, (shingles[at : at + 4096] * _FACTORS[:, None]).min(axis=1))
    return _mix(best)


def half_keys(values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Two collections of half keys, and the sketch as two integers."""
    keys = _mix(values[::2] + values[1::2] * _ODD).view(np.int64).tolist()
    nibbles = (values & np.uint64(15)).reshape(2, 16) << (4 * np.arange(16, dtype=np.uint64))
    return keys[:HALF_KEYS], keys[HALF_KEYS:], np.bitwise_or.reduce(nibbles, axis=1).view(np.int64).tolist()


def signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_key, left, right, sketch); the last four are null without words."""

    def work(ids: list, texts: list[str]) -> dict[str, list]:
        out = {"id": ids, "n_shingles": [], "set_key": [], "left": [], "right": [], "sketch": []}
        for text in texts:
            shingles = shingle_set(text, width)
            out["n_shingles"].append(len(shingles))
            parts = half_keys(min_hashes(shingles)) if len(shingles) else (None,) * 3
            for name, part in zip(("left", "right", "sketch"), parts):
                out[name].append(part)
            out["set_key"].append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
        return out

    schema = "id long, n_shingles long, set_key binary, left array<long>, right array<long>, sketch array<long>"
    return map_texts(docs, id_col, text_col, work, schema)


def _different(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the sketched values differ between rows of ``a`` and ``b``."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    return np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=-1)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows (second half keys, sketch) share a table key and have alike sketches."""
    near = _different(a[..., HALF_KEYS:], b[..., HALF_KEYS:]) <= MOST_DIFFERENT
    return near & (a[..., :HALF_KEYS] == b[..., :HALF_KEYS]).any(axis=-1)


def bucket_links(ids: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all alike rows of a bucket, directly or by others.

    A search from row to row: each row is compared with those not reached yet, so a bucket
    of alike documents takes one comparison each.
    """
    left = np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            near = _alike(rows[left], rows[row])
            if near.any():
                yield np.full(int(near.sum()), ids[row]), ids[left[near]]
                reached.extend(left[near].tolist())
                left = left[~near]


def candidate_links(signed: DataFrame) -> DataFrame:
    """(a, b) links between ids that share a table key and have alike sketches."""
    types = arrow_types(signed.sparkSession, "a long, b long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []  # rows of the last key so far; it may go on in the next batch

        def links(rows: np.ndarray) -> pa.RecordBatch:
            """Link the buckets of ``rows`` (key, id, second half keys, sketch), sorted by key."""
            starts = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
            sizes = np.diff(np.append(starts, len(rows)))
            head = np.repeat(starts, sizes)
            alike = _alike(rows[:, 2:], rows[head, 2:])
            others = np.flatnonzero(alike & (head != np.arange(len(rows))))
            found = [(rows[head[others], 1], rows[others, 1])]
            # Buckets whose first row isn't like all the others need the full search.
            for k in np.flatnonzero(~np.logical_and.reduceat(alike, starts) & (sizes > 2)):
                part = rows[starts[k] : starts[k] + sizes[k]]
                found.extend(bucket_links(part[:, 1], part[:, 2:]))
            a, b = (np.concatenate([f[k] for f in found]).view(np.int64) for k in (0, 1))
            pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), axis=1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=types)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns], axis=1)
            last = int(np.argmax(rows[:, 0] == rows[-1, 0]))
            if last or (kept and kept[0][0, 0] != rows[0, 0]):
                yield links(np.concatenate([*kept, rows[:last]]))
                kept = []
            kept.append(rows[last:])
        if kept:
            yield links(np.concatenate(kept))

    dealt = signed.select("id", "right", "sketch", F.posexplode("left").alias("table", "half"))
    rows = dealt.select(
        F.xxhash64("table", "half").alias("key"), "id",
        *[F.get("right", F.lit(k)).alias(f"right{k}") for k in range(HALF_KEYS)],
        *[F.get("sketch", F.lit(k)).alias(f"sketch{k}") for k in range(2)],
    )
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    Each round takes the smallest label among neighbours, then the label of that label, so
    long chains halve.  Rounds are stored, which keeps plans short and survives lost executors.
    """
    links = stage(links.select("a", "b").distinct(), "links")
    back, own = links.select(F.col("b").alias("a"), F.col("a").alias("b")), F.explode(F.array("a", "b"))
    both = links.union(back).union(links.select(own.alias("a")).distinct().select("a", F.col("a").alias("b")))
    both = stage(both, "links")
    labels, total = stage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")), "labels"), None
    while True:
        # Labels only ever fall, so an unchanged sum means that none has changed.
        before, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        jump = near.join(labels, F.col("near") == F.col("id"))
        labels = stage(jump.select(F.col("a").alias("id"), "component"), "labels")


def exact_links(ids: list[int], sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join documents into the components of all pairs at ``similarity`` or more.

    A document is compared with all others at once through the list of documents of each of
    its shingles.  The one with the commonest shingles comes first, since it links to most.
    Once those not compared yet all lie in one component, no link can join anything more.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    frequency = np.bincount(code)
    holders = owner[np.argsort(code, kind="stable")]
    ends = np.cumsum(frequency)
    group = np.arange(len(sets))
    order = np.argsort(-np.bincount(owner, weights=frequency[code]) / sizes, kind="stable")
    starts, waiting, links = np.cumsum(sizes) - sizes, np.ones(len(sets), dtype=bool), []
    percent = round(100 * similarity)
    while True:
        open_groups = np.bincount(group[waiting])
        if np.count_nonzero(open_groups) < 2:
            return links
        largest = open_groups.argmax() if open_groups.max() > 1 else -1
        d = order[waiting[order] & (group[order] != largest)][0]
        waiting[d] = False
        own = code[starts[d] : starts[d] + sizes[d]]
        common = np.bincount(np.concatenate([holders[ends[c] - frequency[c] : ends[c]] for c in own]), minlength=len(sets))
        for x in np.flatnonzero((100 * common >= percent * (sizes + sizes[d] - common)) & (group != group[d])):
            if group[x] != group[d]:
                links.append((ids[d], ids[x]))
                group[group == group[x]] = group[d]


def only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` (id, text) without most rows whose id isn't in ``members``.

    A bitmap of fixed size, with a bit set for each member's hash, goes to the documents.  A
    few others pass it, and the join that follows drops them.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = members.select(bit.alias("bit")).selectExpr("bit div 64 as word", "shiftleft(1L, int(bit % 64)) as bits")
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(2).to_numpy()
            yield batch.filter(pa.array((bitmap[bits >> 6] >> (bits & 63) & 1).astype(bool))).select([0, 1])

    return docs.select("id", "text", bit.alias("bit")).mapInArrow(run, "id long, text string")


def confirmed_links(docs: DataFrame, clusters: DataFrame, width: int, similarity: float) -> DataFrame:
    """(a, b) links inside ``clusters`` (id, component, n_shingles) that hold on the full sets.

    A cluster too large for one task is cut into blocks, and each pair of blocks is a task, so
    that every two of its documents meet.  Only clustered documents' texts are moved.
    """
    types = arrow_types(docs.sparkSession, "a long, b long")

    def run(table: pa.Table) -> pa.Table:
        sets = [shingle_set(t, width) for t in table["text"].to_pylist()]
        links = exact_links(table["id"].to_pylist(), sets, similarity)
        return pa.Table.from_batches([batch_of({"a": [a for a, _ in links], "b": [b for _, b in links]}, types)])

    sizes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("shingles"))
    blocks = (F.col("shingles") / SHINGLES_PER_BLOCK).cast("int") + 1
    placed = clusters.select("id", "component").join(sizes.select("component", blocks.alias("blocks")), "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(own))))
    placed = placed.select("id", "component", own.alias("own"), other.alias("other"))
    placed = placed.select("id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    met = only_members(docs, clusters).join(placed, "id").groupBy("component", "low", "high")
    return met.applyInArrow(run, "a long, b long")


def find_near_copies(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the component of near copies that its whole text is in.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``similarity`` (in whole percent) or more.  ``component_id`` is the smallest
    id reachable over links, ``n_shingles`` the size of the set, and ``kept`` marks the
    document that stands for its component.  A null or empty text, or one without words, is
    linked with nothing.  A row without an id is its own component, null, and is kept.  Rows
    that share an id count as one document.
    """
    signed = stage(signatures(docs, width, id_col, text_col), "signatures")
    usable = signed.where("set_key is not null and id is not null")
    # One document of each group of equal sets is compared; the smallest id stands for it.
    equal = usable.groupBy("set_key").agg(F.min("id").alias("first"))
    named = usable.join(equal, "set_key").select("id", "first")
    single = usable.join(equal.select(F.col("first").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
    clusters = components(candidate_links(single.dropDuplicates(["id", "set_key"])))
    clusters = stage(clusters.join(single.select("id", "n_shingles"), "id"), "clusters")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    links = confirmed_links(texts.where("id is not null"), clusters, width, similarity)
    copies = named.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    found = components(links.unionByName(copies).distinct())
    joined = signed.where("id is not null").select("id", "n_shingles").join(found, "id", "left")
    rows = joined.unionByName(signed.where("id is null").select("id", "n_shingles"), allowMissingColumns=True)
    component = F.coalesce("component", "id")
    return rows.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
