"""Repeated passages, periodic runs and spelling variants against plain versions on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from holdwise.llm import periodic_runs, repeated_passages, spelling


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 3)):
            words = [rng.randrange(3) for _ in range(rng.randint(0, 50))]
            start, period = rng.randrange(len(words) + 1), rng.randint(1, 7)
            texts.append([words[start + (i - start) % period] if start + period <= len(words) and i > start else w for i, w in enumerate(words)])
        sizes = np.array([len(t) for t in texts])
        stops = np.cumsum(sizes)
        got = periodic_runs.find_in_codes(np.array(sum(texts, []), dtype=np.int64), np.repeat(stops, sizes))
        want = [(int(stop - size) + i, n, q) for t, stop, size in zip(texts, stops, sizes) for i, n, q in plain_runs(t)]
        assert got == want


ODD = [(1, "go " * 5_000, 0), (1, "a b a b a b a b c", 0), (2, None, 0), (None, "", 0), (3, "one", None), (3, "one", None)]


@pytest.fixture(scope="module")
def odd(spark):
    # ``row``, ``runs`` and ``found`` clash with names that the operators use inside.
    table = spark.createDataFrame(ODD, "doc_id long, text string, row int")
    return table.selectExpr("*", "row as runs", "row as found")


def test_runs_of_odd_rows(odd):
    rows = periodic_runs.collapse_runs(odd).collect()
    assert sorted((r["doc_id"] or 0, r["collapsed"]) for r in rows) == [(0, ""), (1, "a b c"), (1, "go"), (2, ""), (3, "one"), (3, "one")]
    assert periodic_runs.collapse_runs(odd.limit(0)).count() == 0


def test_windows_are_merged_across_shards(monkeypatch):
    rng = random.Random(2)
    shared = bytes(rng.choices(b"abcdefgh ", k=900))
    for size in (300, 2_000, 50_000):
        monkeypatch.setattr(repeated_passages, "SHARD_BYTES", size)
        bodies = []
        for _ in range(25):
            at = rng.randrange(600)
            bodies.append(bytes(rng.choices(b"abc ", k=120)) + shared[at : at + rng.randint(150, 300)] + bytes(rng.choices(b"abc ", k=60)))
        counts = np.array([rng.choice([1, 1, 2]) for _ in bodies])
        total = Counter()
        for body, n in zip(bodies, counts):
            for i in range(len(body) - 199):
                total[body[i : i + 200]] += n
        for body, flags in zip(bodies, repeated_passages.repeated_windows(bodies, counts, 200)):
            assert flags.tolist() == [total[body[i : i + 200]] > 1 for i in range(len(body) - 199)]


@pytest.mark.parametrize("crowded", [4_000, 1])
def test_repeated_passages_match_a_plain_search(spark, odd, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "MOST_BODIES", crowded)
    rng = random.Random(3)
    notice = "".join(rng.choices("abcdefgh é", k=260))
    texts = ["".join(rng.choices("xyz ü", k=rng.randint(0, 300))) + notice[rng.randrange(40) :] + "".join(rng.choices("uvw", k=90)) for _ in range(12)]
    texts += [texts[0], notice + "-" + notice, "ab" * 300, None, "", "short"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    total = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs).collect()}
    for k, d in enumerate(data):
        gone = {j for i in range(len(d) - 199) if total[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(got[k]["kept"]) == bytes(b for j, b in enumerate(d) if j not in gone)
    assert repeated_passages.remove_repeated(odd).count() == len(ODD)


def test_variants_match_a_plain_search(spark, odd, monkeypatch):
    # Small blocks, so that one cell is compared in several tasks.
    monkeypatch.setattr(spelling, "WORDS_PER_BLOCK", 20)
    rng = random.Random(4)
    counts = {"".join(rng.choices("abcé", k=rng.randint(5, 7))): int(10 ** rng.uniform(0, 4)) for _ in range(500)}
    letters = "abcé"

    def near(word):
        found = {word[:i] + a + word[i + 1 :] for i in range(len(word)) for a in ("", *letters)}
        found |= {word[:i] + a + word[i:] for i in range(len(word) + 1) for a in letters}
        return sorted((found & counts.keys()) - {word}, key=lambda w: (-counts[w], w))

    best = {w: near(w) for w in counts}
    form = {w: some[0] if some and counts[some[0]] >= 10 * counts[w] else None for w, some in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.group_variants(words).collect()}
    assert got == {(w, form[w], root(w), n, len(best[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling.group_variants(spelling.count_words(odd)).count() == 0


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Éclairs éclairs ECLAIRS",), ("eclairs, Éclairs short",), (None,)], "text string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("Éclairs", 2), ("eclairs", 2)}
