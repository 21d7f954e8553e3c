"""Pack documents into training sequences whose lengths are powers of two.

A document of n tokens is cut by the binary digits of n: as many pieces of the full length
as fit, then one piece for each remaining power of two.  Every piece is a sequence of its
own, so none crosses documents and none needs padding.  Sequences of equal length are
numbered one after another, ready to be batched together.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdwise.llm.tables import arrow_types, batch_of, number_rows
from holdwise.operators.staging import stage

PIECES_PER_CELL = 50_000
# Lower-case letters of Latin-1, and the tokenizer's own cut of a lower-cased text in it.
LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff".encode("latin-1")
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe".encode("latin-1")
LATIN_WORDS = re.compile(
    b"[%b]+|[%b]|'(?:s|t|re|ve|m|ll|d)|[^%b%b\t-\r \x85\xa0]+" % (LETTERS, NUMBERS, LETTERS, NUMBERS)
)
LOWER = bytes(i + 32 if 65 <= i <= 90 or 0xC0 <= i <= 0xDE and i != 0xD7 else i for i in range(256))


def latin_words(text: str) -> list[bytes] | None:
    """The words that the tokenizer cuts ``text`` into, as Latin-1; None for a text with other characters."""
    try:
        return LATIN_WORDS.findall(text.encode("latin-1").translate(LOWER))
    except UnicodeEncodeError:
        return None


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers.

    The tokenizer drops white space and looks at each word alone, so a text's ids are those
    of its words in a row, and each different word is tokenized once.  Latin-1 texts are cut
    into the tokenizer's words, held as bytes; others at blanks, held as strings.  Starting
    anew at ``most`` words bounds the memory.
    """

    def __init__(self, tokenizer: str, most: int = 1_200_000):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        # How the vocabulary spells the letters that it does not hold as they are.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelt = {ord(c): spell(c)[0][0] for c in map(chr, range(0x80, 0x100)) if c.isalpha()}

    def learn(self, words: set[bytes | str]) -> None:
        """Tokenize new words: those of Latin letters by the model alone, which is faster."""
        if len(self) > self.most:
            self.clear()
        new = words - self.keys()
        cut = {w: latin_words(w) for w in new if isinstance(w, str)}
        built = {w: parts for w, parts in cut.items() if parts is not None}
        parts = new.difference(cut).union(*built.values()) - self.keys()
        letters = [w for w in parts if w.isalpha() or chr(w[0]).isalpha()]
        tokens = self.tokenizer.model.tokenize
        found = [tokens(w.decode() if w.isascii() else w.decode("latin-1").translate(self.spelt)) for w in letters]
        ids = np.array([t.id for word in found for t in word], dtype="<u4")
        self._keep(letters, ids, np.cumsum([len(word) for word in found], dtype=np.int64))
        others = [*parts.difference(letters), *(cut.keys() - built.keys())]
        for at in range(0, len(others), 20_000):
            some = others[at : at + 20_000]
            plain = [w if isinstance(w, str) else w.decode("latin-1") for w in some]
            found = self.tokenizer.encode(plain, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(some)), "right")
            self._keep(some, np.array(found.ids, dtype="<u4"), ends)
        self.update((w, b"".join([self[p] for p in parts])) for w, parts in built.items())

    def _keep(self, words: list[bytes | str], ids: np.ndarray, ends: np.ndarray) -> None:
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        self.update((w, packed[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = map(latin_words, texts)
        words = [t.replace("\n", " ").split(" ") if w is None else w for t, w in zip(texts, cut)]
        self.learn(set().union(*words))
        return [b"".join(map(self.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def word_ids(tokenizer: str, most: int) -> WordIds:
    return WordIds(tokenizer, most)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """A tokenizer file's JSON text (a few MB), from a local path or any that Spark reads."""
    if "://" not in path and os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


def cut(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: full ones, then falling powers of two."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start, power = n - n % longest, longest // 2
    while start < n:
        if n - start >= power:
            pieces.append((start, power))
            start += power
        power //= 2
    return pieces


def pack(
    docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1, with_ids: bool = True,
    id_col: str = "doc_id", text_col: str = "text", known_words: int = 1_200_000, texts_at_once: int = 1_000,
) -> DataFrame:
    """One row per piece: where it lies in its document and which sequence it fills.

    Each document is its text's ids and ``end_id``, so a null or empty text gives one piece
    of one token.  ``longest`` is a power of two.  ``sequence_id`` counts from 0 without
    gaps, shorter sequences first; a sequence holds one piece, at offset 0.  With
    ``with_ids`` the rows also hold the piece's ids.  Rows with null or repeated ids are
    packed like any other.  ``known_words`` and ``texts_at_once`` bound the memory of a Python
    worker, at about 200 bytes a word; fewer words take longer and give the same result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    schema = f"{id_col} long, start long, length long, ids_crc32 long, doc_tokens long, cell int"
    schema += ", ids array<int>" if with_ids else ""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker may hold on to memory that earlier jobs have freed.
        pa.default_memory_pool().release_unused()
        words, turn = word_ids(tokenizer, known_words), count()
        for whole in batches:
            for at in range(0, whole.num_rows, texts_at_once):
                ids, texts = whole.slice(at, texts_at_once).columns
                out = {f.name: [] for f in types}
                for doc_id, packed in zip(ids.to_pylist(), words.encode([t or "" for t in texts.to_pylist()])):
                    packed += end
                    pieces = cut(len(packed) // 4, longest)
                    parts = [packed[4 * start : 4 * (start + length)] for start, length in pieces]
                    out[id_col] += [doc_id] * len(pieces)
                    out["start"] += [start for start, _ in pieces]
                    out["length"] += [length for _, length in pieces]
                    out["ids_crc32"] += map(zlib.crc32, parts)
                    out["doc_tokens"] += [len(packed) // 4] * len(pieces)
                    out["cell"] += [next(turn) % cells for _ in pieces]
                    if with_ids:
                        out["ids"] += [np.frombuffer(p, "<i4") for p in parts]
                yield batch_of(out, types)

    spark = docs.sparkSession
    types = arrow_types(spark, schema)
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    cells = docs.count() // PIECES_PER_CELL + 1
    pieces = stage(narrow.mapInArrow(run, schema), "pieces")
    order = [F.col(id_col), F.col("start"), F.col("ids_crc32")]
    numbered = number_rows(pieces, ["length", "cell"], order, "sequence_id")
    return numbered.withColumn("offset", F.lit(0).cast("long")).drop("cell")
