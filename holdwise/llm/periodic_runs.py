"""Find stretches of a text that repeat themselves word by word, and cut them to one round.

Generated pages and broken crawls hold lists, menus and loops that say the same words over
and over.  Such a run with period q is a pair of suffixes q words apart that share all words
up to the run's end and have different words before them: a maximal pair.

1. The suffixes of each text are sorted by prefix doubling; after the first rounds only
   suffixes that begin like another one of their text are sorted further.
2. The LCP-interval tree over them is walked from its deepest nodes upward.  A node keeps
   its suffixes in text order, each with the class of its left word.
3. When two children meet, suffixes of different left classes form the node's maximal pairs.
   One whose distance is at most a third of the shared words is a run as it stands; nothing
   has to be extended.  Such a pair's suffixes are neighbours in the node's order: another
   start between them would give the run a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from holdwise.llm.tables import map_few_texts

ROUNDS = 4
LEAST_WORDS = 6


def sort_suffixes(codes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``least`` words or more with a neighbour in suffix order.

    ``codes`` are the words of several texts in a row, and ``ends`` holds for each word where
    its text ends; suffixes of different texts share nothing.  Returns the suffixes in order
    and how many words each shares with the next one (0 where that is under ``least``).
    """
    n = len(codes)
    key = ends.astype(np.int64) * (int(codes.max(initial=0)) + 1) + codes
    rank = np.full(n + 1, -1, dtype=np.int64)
    active, width, levels, chosen = np.arange(n), 1, [], np.arange(n)
    group = np.zeros(n, dtype=np.int64)
    while len(active):
        order = np.argsort(key)
        active, key, group = active[order], key[order], group[order]
        place = np.arange(len(active))
        first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        sizes = np.diff(np.append(first, len(active)))
        # Members of a group lie together, so a part's rank is its group's plus its place there.
        head = np.flatnonzero(np.diff(group, prepend=-1))
        group_start = np.repeat(head, np.diff(np.append(head, len(active))))
        new = group + np.repeat(first, sizes) - group_start
        rank = rank.copy()
        rank[active] = new
        levels.append((width, rank))
        tied = np.repeat(sizes > 1, sizes)
        active, group = active[tied], new[tied]
        if width <= least:
            chosen = active
        follow = active + width
        key = group * (n + 1) + np.where(follow < ends[active], rank[np.minimum(follow, n)], -1) + 1
        width *= 2
    order = chosen[np.argsort(rank[chosen])]
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), dtype=np.int64)
    for width, rank in reversed(levels):
        same = (rank[left] == rank[right]) * width
        left, right, shared = left + same, right + same, shared + same
    return order, np.append(np.where(shared < least, 0, shared), 0)[: len(order)]


def join(large: list[int], small: list[int], shared: int, before: np.ndarray, found: dict, rounds: int, least: int) -> list[int]:
    """Join two children of a node that share ``shared`` words, noting the runs among their pairs."""
    if len(large) < len(small):
        large, small = small, large
    for at in small:
        k = bisect_left(large, at)
        for other in large[max(k - 1, 0) : k + 1]:
            start, period = min(at, other), abs(at - other)
            length = shared + period
            if length >= rounds * period and length >= least and before[at] != before[other]:
                if period < found.get((start, length), length):
                    found[start, length] = period
    if len(small) * 50 < len(large):
        for at in small:
            insort(large, at)
    else:
        large = sorted(large + small)
    return large


def find_in_codes(codes: np.ndarray, ends: np.ndarray, rounds: int = ROUNDS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in texts of word ``codes``, by start, then period."""
    # A run of q-word rounds shares all but q of its words with itself q words on.
    fewest = min(max(least, rounds * q) - q for q in range(1, least + 1))
    order, shared = sort_suffixes(codes, ends, fewest)
    before = np.append(-1, codes[:-1])
    before[np.flatnonzero(np.diff(ends, prepend=-1))] = -1
    found: dict[tuple[int, int], int] = {}
    open_nodes: list[tuple[list[int], int]] = []
    for at, depth in zip(order.tolist(), shared.tolist()):
        node = [at]
        while open_nodes and open_nodes[-1][1] >= depth:
            other, deeper = open_nodes.pop()
            node = join(other, node, deeper, before, found, rounds, least)
        if depth:
            open_nodes.append((node, depth))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapse_runs(
    docs: DataFrame, rounds: int = ROUNDS, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text's runs, and its words without their repetitions.

    A run is a stretch of at least ``rounds`` periods and ``least`` words that no neighbouring
    word prolongs; its period is the smallest one.  Words end at ASCII white space and are
    compared as they stand.  Returns one row per row of ``docs``: the id, ``runs`` (start,
    length and period in words, by start, then period) and ``collapsed``, the words joined by
    one space, less those after the first period of a run.  A null or empty text has no runs
    and an empty ``collapsed``; null and repeated ids are kept as they are.
    """
    if rounds < 3:
        raise ValueError("runs need at least three rounds")

    def work(ids: list, texts: list[str]) -> dict[str, list]:
        split = [t.encode().split() for t in texts]
        sizes = np.array([len(words) for words in split], dtype=np.int64)
        stops = np.cumsum(sizes)
        starts = stops - sizes
        words = np.empty(int(sizes.sum()), dtype=object)
        words[:] = [w for some in split for w in some]
        codes = pd.factorize(words)[0].astype(np.int64)
        kept, runs = np.ones(len(words), dtype=bool), [[] for _ in texts]
        for start, length, period in find_in_codes(codes, np.repeat(stops, sizes), rounds, least):
            kept[start + period : start + length] = False
            text = int(np.searchsorted(stops, start, side="right"))
            runs[text].append({"start": start - int(starts[text]), "length": length, "period": period})
        for k, found in enumerate(runs):
            if found:
                split[k] = words[starts[k] : stops[k]][kept[starts[k] : stops[k]]].tolist()
        return {id_col: ids, "runs": runs, "collapsed": [b" ".join(some).decode() for some in split]}

    schema = f"{id_col} long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_few_texts(docs, id_col, text_col, work, schema)
