"""Find personal data in texts, and words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  Other words
can reveal such an entity too: a user name that only ever occurs in texts with one address tells
the address.  How much a word tells is measured over the whole corpus, as the share of the entity's
information content that their mutual information covers.  Words beyond a threshold are
disclosing, and are generalised or removed wherever they stand: in a text without the entity
they tell the most.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import arrow_types, batch_of, map_texts
from holdwise.operators.staging import stage

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so the look-behind saves no match.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+(?:[.'_-]\w+)*")


@dataclass(frozen=True)
class Disclosure:
    """When a word gives an entity away.

    All words of the texts with an entity are weighed.  A word is disclosing when it covers at
    least ``share`` of the entity's information, in at least ``contexts`` texts where the
    ``near`` words around it or around the entity differ; copies of one passage count once.
    """

    near: int = 5
    share: float = 0.9
    contexts: int = 3


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Go from one ``@`` to the next, which keeps long words without one cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all personal data by form, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def surroundings(text: str, found: list[tuple[int, int, int]], near: int) -> tuple[list[dict], list[dict]]:
    """Hashes of the text's entities and of its words, each with that of its first surrounding."""
    words = list(_WORD.finditer(text))
    starts, names = [m.start() for m in words], [m[0].lower() for m in words]
    places = [(text[start:end], bisect_left(starts, start), bisect_left(starts, end)) for start, _, end in found]
    plain = names.copy()  # other entities don't tell surroundings apart
    for _, first, last in places:
        plain[first:last] = [""] * (last - first)

    def listed(places: Iterator[tuple[str, int, int]], name: str) -> list[dict]:
        firsts: dict[str, tuple[int, int]] = {}
        for value, first, last in places:
            firsts.setdefault(value, (first, last))
        return [
            {name: _hash(v), f"{name}_around": _hash(" ".join(plain[max(0, a - near) : a] + plain[b : b + near]))}
            for v, (a, b) in firsts.items()
        ]

    return listed(iter(places), "entity"), listed(((w, k, k + 1) for k, w in enumerate(names)), "term")


def _distinct_words(text: str) -> set[str]:
    if text.isascii():  # beyond ASCII, lower case can depend on what stands around a word
        return set(_WORD.findall(text.lower()))
    return {w.lower() for w in set(_WORD.findall(text))}


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(term, docs): in how many texts each word occurs, summed per batch before the shuffle."""
    types = arrow_types(docs.sparkSession, "term long, docs long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(_distinct_words(text or ""))
            yield batch_of({"term": [_hash(w) for w in counts], "docs": list(counts.values())}, types)

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "term long, docs long")
    return counts.groupBy("term").agg(F.sum("docs").alias("docs"))


def disclosing_terms(rows: DataFrame, docs: DataFrame, text_col: str, rule: Disclosure) -> DataFrame:
    """(entity, term) pairs where the term gives the entity away.

    With p(t, e), p(t) and p(e) as shares of texts, the pair's mutual information is
    log p(t, e) / (p(t) p(e)), and the entity's own information is -log p(e).
    """
    rows = rows.where("entities is not null")
    # Copies of a text are counted, but their words are paired once.
    held = rows.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.first("entities").alias("entities"))
    held = stage(held.select("text_key", "copies", F.inline("entities")), "entities")
    entities = held.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count(F.lit(1)).alias("texts"))
    held = stage(held.join(entities.where(F.col("texts") >= rule.contexts), "entity"), "repeated-entities")
    words = rows.select("text_key", "words").join(held.select("text_key").distinct(), "text_key", "left_semi")
    words = words.dropDuplicates(["text_key"]).select("text_key", F.inline("words"))
    pairs = words.join(held, "text_key").groupBy("entity", "term", "with_entity").agg(
        F.sum("copies").alias("both"), F.countDistinct("entity_around", "term_around").alias("contexts")
    )
    pairs = stage(pairs.where(F.col("contexts") >= rule.contexts), "word-pairs")
    n = F.lit(float(docs.count()))
    told = F.log(F.col("both") * n / (F.col("docs") * F.col("with_entity")))
    pairs = pairs.join(word_counts(docs, text_col), "term")
    return pairs.where((F.col("with_entity") < n) & (told >= rule.share * F.log(n / F.col("with_entity"))))


_CELLS = 1 << 18


def _bits_of(terms: DataFrame) -> np.ndarray:
    """A bit set for each term, in 2 MB whatever their number; other words can share a bit."""
    cell, bit = F.expr(f"shiftright(term, 6) & {_CELLS - 1}L"), F.expr("shiftleft(1L, int(term & 63L))")
    found = terms.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(_CELLS, np.int64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bits


def places_of(terms: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """(text_key, terms): where the words in ``terms`` stand in each text that has any.

    Words inside an entity are left to it.  The bits keep nearly all other words out of the
    join, which then decides.
    """
    schema = "text_key long, term long, start int, end int"
    bits, types = _bits_of(terms), arrow_types(docs.sparkSession, schema)

    def places(text: str, seen: set[str], maybe: dict[str, int]) -> Iterator[tuple[int, int, int, int]]:
        words = set(_WORD.findall(text))
        if new := list(words - seen):
            seen.update(new)
            hashes = np.array([_hash(w.lower()) for w in new], np.int64)
            hits = np.flatnonzero(bits[(hashes >> 6) & (_CELLS - 1)] >> (hashes & 63) & 1)
            maybe.update((new[k], int(hashes[k])) for k in hits)
        if not words.isdisjoint(maybe):
            key, inside = _hash(text), bytearray(len(text))
            for start, _, end in entities(text):
                inside[start:end] = b"\1" * (end - start)
            for m in _WORD.finditer(text):
                if m[0] in maybe and 1 not in inside[m.start() : m.end()]:
                    yield key, maybe[m[0]], m.start(), m.end()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, maybe = set(), {}
            found = [p for text in batch.column(0).to_pylist() if text for p in places(text, seen, maybe)]
            yield batch_of({name: [p[k] for p in found] for k, name in enumerate(types.names)}, types)

    texts = docs if bits.any() else docs.limit(0)
    found = texts.select(F.col(text_col).cast("string")).mapInArrow(run, schema).join(terms, "term", "left_semi")
    found = found.select("text_key", "start", F.lit(len(KINDS)).alias("kind"), "end").distinct()
    return found.groupBy("text_key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("terms"))


def find_private(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rule: Disclosure = Disclosure()
) -> DataFrame:
    """One row per row of ``docs``: the personal data in its whole text.

    ``n_<kind>`` counts each kind found by form, and ``base_sha256`` is the digest of their
    list as ``kind:start:end`` in code points.  ``spans`` also lists, as ``term``, the words
    that disclose an entity of any text.  A null or empty text has no spans; null and
    repeated ids are passed on.
    """
    span = "array<struct<start: int, kind: int, end: int>>"
    hashes = "entities array<struct<entity: long, entity_around: long>>, words array<struct<term: long, term_around: long>>"
    counts = "".join(f"n_{kind} long, " for kind in KINDS)

    def work(ids: list, texts: list[str]) -> dict[str, list]:
        found = [entities(t) for t in texts]
        around = [surroundings(t, f, rule.near) if f else (None, None) for t, f in zip(texts, found)]
        listed = [",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in f) for f in found]
        return {
            id_col: ids,
            **{f"n_{kind}": [sum(s[1] == k for s in f) for f in found] for k, kind in enumerate(KINDS)},
            "base_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in listed],
            "base": [[{"start": s, "kind": k, "end": e} for s, k, e in f] for f in found],
            "text_key": [_hash(t) for t in texts],
            "entities": [e for e, _ in around],
            "words": [w for _, w in around],
        }

    schema = f"{id_col} long, {counts}base_sha256 string, base {span}, text_key long, {hashes}"
    rows = stage(map_texts(docs, id_col, text_col, work, schema), "private-data")
    told = stage(disclosing_terms(rows, docs, text_col, rule).select("term").distinct(), "disclosing-words")
    joined = rows.join(stage(places_of(told, docs, text_col), "disclosing-places"), "text_key", "left")
    names = F.array(*map(F.lit, (*KINDS, TERM)))
    every = F.array_sort(F.concat("base", F.coalesce("terms", F.array().cast(span))))
    text = F.transform(every, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return joined.select(id_col, *[f"n_{k}" for k in KINDS], "base_sha256", F.array_join(text, ",").alias("spans"))


def sanitise(docs: DataFrame, text_col: str = "text", rule: Disclosure = Disclosure(), remove: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the personal data and disclosing words in its texts replaced by their kind in brackets.

    Kinds in ``remove``, such as ``term``, are cut out instead of generalised.  Rows are told
    apart by a number of their own, so each comes out once, whatever its other columns hold.
    Null texts stay null.
    """
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered")
    texts = numbered.select("number", F.col("row")[text_col].alias("text"))
    spans = find_private(texts, "number", "text", rule).where("spans != ''").select("number", "spans")

    def clean(text: str, listed: str) -> str:
        done, out = 0, []
        for kind, start, end in (s.split(":") for s in listed.split(",")):
            if int(start) >= done:
                out += [text[done : int(start)], "" if kind in remove else f"[{kind}]"]
            done = max(done, int(end))
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, texts, listed = (c.to_pylist() for c in batch.columns)
            yield batch_of({"number": numbers, "text": [clean(t, s) for t, s in zip(texts, listed)]}, types)

    types = arrow_types(docs.sparkSession, "number long, text string")
    cleaned = texts.join(spans, "number").mapInArrow(run, "number long, text string").withColumnRenamed("text", "cleaned")
    text = F.coalesce("cleaned", F.col("row")[text_col]).alias(text_col)
    columns = [text if name == text_col else F.col("row")[name].alias(name) for name in docs.columns]
    return numbered.join(cleaned, "number", "left").select(*columns)
