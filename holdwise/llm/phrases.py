"""Fingerprint texts by locally consistent parsing.

A text is parsed into phrases whose ends depend only on nearby characters.  Deterministic
coin tossing shrinks each symbol, by how it differs from the one before it, to one of a few
labels, and a phrase begins where the labels have a local peak.  Each phrase gets a name,
the names are parsed in turn, and so phrases grow from level to level.  Equal passages have
equal phrases inside, wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import arrow_types, batch_of

DOCS_PER_RANGE = 2_000
MOST_RANGES = 2_048
CHARS_AT_ONCE = 50_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _toss(labels: np.ndarray, heads: np.ndarray) -> np.ndarray:
    one = labels.dtype.type(1)
    bits = labels[1:] ^ labels[:-1]
    place = np.bitwise_count((bits & (~bits + one)) - one).astype(np.uint8)
    out = np.empty(len(labels), dtype=np.uint8)
    out[1:] = place + place + ((labels[1:] >> place) & one).astype(np.uint8)
    out[heads] = labels[heads] & one
    return out


def parse(symbols: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that ``symbols`` falls into.

    Several texts are parsed at once, each by itself: ``heads`` has the places where they
    begin, in ``symbols`` and then in the names.
    """
    # A run of equal symbols becomes one symbol, so that neighbours always differ.
    change = np.ones(len(symbols), dtype=bool)
    np.not_equal(symbols[1:], symbols[:-1], out=change[1:])
    change[heads] = True
    first = np.flatnonzero(change)
    length = np.diff(first, append=len(symbols))
    symbols, heads = symbols[first], np.searchsorted(first, heads)
    runs = np.flatnonzero(length > 1)
    symbols[runs] = _mix(symbols[runs] + length[runs].astype(np.uint64))
    # Coin tossing: the lowest bit that differs from the symbol before, and its value.  The
    # first toss leaves labels below 128, so the other tosses work on single bytes.
    labels = symbols
    for _ in range(4):
        labels = _toss(labels, heads)
    start = np.zeros(len(symbols), dtype=bool)
    start[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    start[heads[1:] - 1] = False  # the last symbol of a text has no neighbour to exceed
    start[heads] = True
    start = np.flatnonzero(start)
    inside = np.arange(len(symbols)) - np.repeat(start, np.diff(start, append=len(symbols)))
    names = np.add.reduceat(_mix(symbols + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), start)
    return _mix(names), np.searchsorted(start, heads)


def _fingerprints(texts: list[str], size: int, skip: int, levels: int) -> list[str]:
    """Fingerprints of texts that aren't empty."""
    names = _mix(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64))
    heads = np.cumsum([0, *map(len, texts[:-1])])
    found = []
    for level in range(levels):
        names, heads = parse(names, heads)
        if level >= skip:
            owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(heads, append=len(names)))
            found.append(owner << np.uint64(32) | names >> np.uint64(32))
    found = np.sort(np.concatenate(found))
    found = found[np.concatenate(([True], found[1:] != found[:-1]))]
    ends = np.searchsorted(found, np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    starts = np.concatenate(([0], ends[:-1]))
    low = found.astype(np.uint32).astype(">u4")
    return [low[a : min(a + size, b)].tobytes().hex() for a, b in zip(starts.tolist(), ends.tolist())]


def fingerprints(texts: list[str], size: int = 64, skip: int = 1, levels: int = 4) -> list[str]:
    """For each text its ``size`` smallest phrase names, as 8 hex digits each, in order.

    The first ``skip`` levels have phrases of a few characters, which any two texts share,
    and are left out.  An empty text has an empty fingerprint.  Short texts are parsed many
    at once, since most of the time for one of them would go into starting array operations.
    """
    out, group, length = [""] * len(texts), [], 0
    for k, text in enumerate(texts):
        if text:
            group.append(k)
            length += len(text)
        if group and (length >= CHARS_AT_ONCE or k == len(texts) - 1):
            for i, found in zip(group, _fingerprints([texts[i] for i in group], size, skip, levels)):
                out[i] = found
            group, length = [], 0
    return out


def likeness(a: str, b: str, size: int = 64) -> float:
    """Share of phrases that two texts have in common, from 0 to 1, by their fingerprints.

    The smallest names of the two together are a sample of all their phrases.
    """
    if a == b:
        return 1.0
    x, y = ({f[i : i + 8] for i in range(0, len(f), 8)} for f in (a, b))
    sample = sorted(x | y)[:size]
    common = sum(s in x and s in y for s in sample)
    return 2 * common / (len(sample) + common)


def _below(bounds: list[int], value: Column) -> Column:
    """How many of the ascending ``bounds`` are less than ``value``, by blocks of them."""
    width = int(len(bounds) ** 0.5) + 1
    blocks = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    last = F.array(*[F.lit(b[-1]) for b in blocks])
    block = F.size(F.filter(last, lambda b: b < value))
    inside = F.get(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), block)
    return block * width + F.coalesce(F.size(F.filter(inside, lambda b: b < value)), F.lit(0))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) dealt so that each row is followed by the next, by falling id.

    Rows are cut into ranges at ids that occur.  The row at a cut is copied (``copy``) to the
    end of the range above it, and the very first row to the end of the last range.  So each
    range can be read in order by itself, and a text is moved once.
    """
    count, *_ = docs.agg(F.count("id")).first()
    parts = min(MOST_RANGES, count // DOCS_PER_RANGE + 1)
    cuts = F.percentile_approx("id", [(k + 1) / parts for k in range(parts)], 10_000)
    bounds = sorted(set(docs.agg(cuts).first()[0] or [0]))
    own = F.coalesce(_below(bounds, F.col("id")), F.lit(0))
    cut_here = F.get(F.array(*map(F.lit, bounds)), own) == F.col("id")
    after = F.when(F.col("id") == bounds[-1], 0).when(cut_here, own + 1)
    places = F.filter(F.array(F.struct(own.alias("part"), F.lit(False).alias("copy")),
                              F.struct(after.alias("part"), F.lit(True).alias("copy"))), lambda p: p["part"].isNotNull())
    dealt = docs.select("id", "text", F.explode(places).alias("place")).select("id", "text", "place.*")
    return dealt.repartition("part").sortWithinPartitions("part", "copy", F.desc_nulls_last("id"), "text")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: fingerprints of its whole text and of an edited text.

    The edited text has its second half replaced by the first half's length of the next
    document, by falling id; after the last comes the first.  ``near_edited`` and
    ``near_next`` tell how alike the text is to the edited one and to the next document.
    A null text counts as empty.  Rows without an id come last; those that share one follow
    each other by text.
    """
    schema = (
        f"{id_col} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    types = arrow_types(docs.sparkSession, schema)

    def compare(pairs: list[tuple[tuple, tuple]]) -> dict[str, list]:
        """Columns for rows (id, text, fingerprint, ...), each with the row that follows it."""
        edited = [text[: len(text) - len(text) // 2] + then[: len(text) // 2] for (_, text, *_), (_, then, *_) in pairs]
        others = fingerprints(edited)
        return {
            id_col: [row[0] for row, _ in pairs],
            "n_chars": [len(row[1]) for row, _ in pairs],
            "edited_sha256": [hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited],
            "fingerprint": [row[2] for row, _ in pairs],
            "edited_fingerprint": others,
            "near_edited": [likeness(row[2], other) for (row, _), other in zip(pairs, others)],
            "near_next": [likeness(row[2], then[2]) for row, then in pairs],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []  # the row before, which waits for its next document
        for batch in batches:
            ids, texts, parts, copies = (c.to_pylist() for c in batch.columns)
            rows = last + list(zip(ids, texts, fingerprints(texts), parts, copies))
            yield batch_of(compare([(a, b) for a, b in zip(rows, rows[1:]) if a[3] == b[3] and not a[4]]), types)
            last = rows[-1:]

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    return with_next(narrow).mapInArrow(run, schema)
