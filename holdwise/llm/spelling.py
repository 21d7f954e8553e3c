"""Group spelling variants: words one letter apart, led by the form that is far more common.

Two words are near when one letter inserted, deleted or replaced turns one into the other.
Near words of at most m letters share either their first m // 2 letters or their last
m - m // 2, so each word joins a small cell for either end and is compared there alone.

Inside a cell the words are indexed by bits: for each position and letter, the set of words
with that letter there.  A word is looked up letter by letter against all of them at once.
Four sets are carried along, each updated by a few bitwise operations: the words equal so
far, those with one letter replaced, those that lag by a letter and those ahead by one; the
last two read the index one position earlier or later.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import arrow_types, batch_of
from holdwise.operators.staging import stage

LETTERS = "A-Za-zÀ-ÿ"
WORDS_PER_CELL = 5_000
WORDS_PER_BLOCK = 10_000
WORDS_AT_ONCE = 500_000


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word of ``shortest`` letters or more occurs in all texts.

    Words are runs of Latin letters with A-Z lower-cased; those that occur less than
    ``fewest`` times are left out.  Null and empty texts have no words.
    """
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def flush(counts: Counter) -> pa.RecordBatch:
        return batch_of({"word": list(counts), "n": list(counts.values())}, types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find(text.as_py() or ""))
                if len(counts) > WORDS_AT_ONCE:
                    yield flush(counts)
                    counts.clear()
        yield flush(counts)

    types = arrow_types(docs.sparkSession, "word string, n long")
    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counts = found.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= fewest)


class BitIndex:
    """Sets of words by position and letter, one bit a word, for words of up to ``longest`` letters."""

    def __init__(self, words: list[str], longest: int):
        self.longest = longest
        codes = np.array(words, dtype=f"U{longest}").view(np.uint32).reshape(len(words), longest)
        self.letters = np.unique(codes)
        places = np.searchsorted(self.letters, codes)
        known = np.arange(len(self.letters))[:, None]
        # The last row is the empty set, for letters that no word of the index has.
        nothing = np.zeros((1, (len(words) + 7) // 8), dtype=np.uint8)
        self.sets = [np.vstack([np.packbits(places[:, i] == known, axis=1), nothing]) for i in range(longest)]
        lengths = np.char.str_len(np.array(words, dtype=f"U{longest}"))
        self.of_length = {n: np.packbits(lengths == n) for n in (longest - 1, longest)}

    def near(self, words: list[str], length: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
        """Near words of each of ``words``, all of ``length`` letters: bits with and without a shared beginning.

        Words as long as the index's longest are met by equally long and shorter words, those
        one letter shorter by longer words only.
        """
        codes = np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)
        rows = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        rows = np.where(self.letters[rows] == codes, rows, len(self.letters))
        width = self.sets[0].shape[1]
        equal = np.full((len(words), width), 255, dtype=np.uint8)
        replaced, behind, ahead = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal)
        begins = equal
        for i in range(length):
            if i == shared:
                begins = equal
            here = self.sets[i][rows[:, i]]
            if length == self.longest:
                replaced = (replaced & here) | (equal & ~here)
                behind = (behind & self.sets[i - 1][rows[:, i]]) | equal if i else equal
            else:
                ahead = (ahead | equal) & self.sets[i + 1][rows[:, i]]
            equal = equal & here
        if shared >= length:
            begins = equal
        if length == self.longest:
            met = (replaced & self.of_length[length]) | (behind & self.of_length[length - 1])
        else:
            met = (ahead | equal) & self.of_length[length + 1]
        return met & begins, met & ~begins


def near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the commonest of them, for the words of a cell that ask."""
    longest, side = int(cell["longest"].iloc[0]), int(cell["side"].iloc[0])
    stored = cell[cell["stored"]].sort_values(["n", "word"], ascending=[False, True])
    names, counts = stored["word"].to_numpy(dtype=object), stored["n"].to_numpy()
    out = []
    if len(names):
        index = BitIndex(names.tolist(), longest)
        asking = cell.loc[cell["asks"], "word"]
        for length, words in asking.groupby(asking.str.len()):
            words = words.tolist()
            at_once = max(1, 40_000_000 // len(names))
            for at in range(0, len(words), at_once):
                some = words[at : at + at_once]
                bits = np.unpackbits(index.near(some, int(length), longest // 2)[side], axis=1, count=len(names))
                total, first = bits.sum(axis=1, dtype=np.int64), bits.argmax(axis=1)
                for k in np.flatnonzero(total).tolist():
                    out.append((some[k], int(total[k]), int(counts[first[k]]), names[first[k]]))
    return pd.DataFrame(out, columns=["word", "n_near", "near_n", "near_word"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the commonest near word (``form``, ``form_n``) of words that have one.

    ``words`` has distinct words of two letters or more and their counts ``n``, and is read
    several times.  A cell too large for one task is compared block by block.
    """
    cells = words.count() // WORDS_PER_CELL + 1
    size = F.length("word")

    def end(longest, side):
        half = F.floor(longest / 2).cast("int")
        part = F.right("word", longest - half) if side else F.left("word", half)
        bucket = F.pmod(F.xxhash64(part), F.lit(cells))
        return F.struct(longest.alias("longest"), F.lit(side).alias("side"), bucket.alias("bucket"))

    ends = F.array(*[end(longest, side) for longest in (size, size + 1) for side in (0, 1)])
    keys = ["longest", "side", "bucket"]
    placed = words.select("word", "n", F.inline(ends))
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / WORDS_PER_BLOCK).cast("int").alias("blocks"))
    home = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    both = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(True).alias("asks"), F.lit(True).alias("stored")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    asks = F.transform(every, lambda k: F.struct(home.alias("i"), k.alias("j"), F.lit(True).alias("asks"), F.lit(False).alias("stored")))
    stored = F.transform(every, lambda k: F.struct(k.alias("i"), home.alias("j"), F.lit(False).alias("asks"), F.lit(True).alias("stored")))
    roles = F.when(F.col("blocks") == 1, both).otherwise(F.concat(asks, stored))
    dealt = placed.join(blocks, keys).select("word", "n", *keys, F.inline(roles))
    found = dealt.groupBy(*keys, "i", "j").applyInPandas(near_in_cell, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with the form it is a variant of and the root at the end of the forms.

    ``words`` has distinct words and their counts ``n``.  A word's ``form`` is its commonest
    near word (the first in code-point order on ties) if that is at least ``times`` as common,
    else null.  ``root`` follows the forms to the last one and is the word itself without a
    form.  ``n_near`` counts near words, 0 if there are none, and ``form_n`` is the form's
    count.  An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common")
    stored = stage(words.select("word", "n"), "words")
    joined = stored.join(near_words(stored), "word", "left")
    leads = F.col("form_n") >= times * F.col("n")
    formed = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n"),
    )
    formed = stage(formed, "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step up multiplies the count, which bounds the steps; each join doubles those taken.
    most, taken = formed.agg(F.max("form_n")).first()[0] or 1, 1
    while times**taken < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        taken *= 2
    out = formed.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
