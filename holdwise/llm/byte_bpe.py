"""Byte-level BPE: encode whole texts to token ids and decode them again.

Encoding looks a pre-token up in two tiers.  A minimal perfect hash holds the vocabulary:
two short tables give each token its own slot, so one probe and one comparison tell whether
a pre-token is a token as it stands.  The others are merged: their bytes form a linked list,
and a heap always yields the leftmost pair of lowest rank.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from dataclasses import dataclass
from functools import lru_cache

import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from holdwise.llm.tables import map_texts

# How the vocabularies of this family cut a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class PerfectHash:
    """A slot for each of ``tokens`` and no slot left over.

    ``shift[h % len(shift)]`` moves a token's hash to its slot.  A token alone in its bucket
    takes any slot that is left, named by a negative shift.
    """

    shift: list[int]
    tokens: list[bytes]
    ids: list[int]

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> PerfectHash:
        """Place the fullest buckets first; each takes the first shift that suits all in it."""
        n = len(ranks)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(n // 2 + 1)]
        for token in ranks:
            h = xxhash.xxh3_64_intdigest(token)
            buckets[h % len(buckets)].append((h, token))
        shift, tokens, ids = [0] * len(buckets), [None] * n, [0] * n
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in (b for b in order if len(buckets[b]) > 1):
            k = 0
            while True:
                slots = [_slot(h, k, n) for h, _ in buckets[b]]
                if len(set(slots)) == len(slots) and all(tokens[s] is None for s in slots):
                    break
                k += 1
            shift[b] = k
            for s, (_, token) in zip(slots, buckets[b]):
                tokens[s], ids[s] = token, ranks[token]
        left = (s for s in range(n) if tokens[s] is None)
        for b in (b for b in order if len(buckets[b]) == 1):
            s, token = next(left), buckets[b][0][1]
            shift[b], tokens[s], ids[s] = -1 - s, token, ranks[token]
        return cls(shift, tokens, ids)

    def get(self, token: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(token)
        slot = _slot(h, self.shift[h % len(self.shift)], len(self.tokens))
        return self.ids[slot] if self.tokens[slot] == token else None


def _slot(h: int, shift: int, n: int) -> int:
    return -1 - shift if shift < 0 else ((h >> 32) + (shift + 1) * (h & 0xFFFFFFFF) + shift**3) % n


class Encoder(dict):
    """Maps a pre-token to its ids as little-endian 32-bit integers, and keeps them.

    At ``most`` kept pre-tokens it starts anew, which bounds its memory and changes nothing
    in the result.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 1_500_000):
        super().__init__()
        self.most = most
        self.known = PerfectHash.of(ranks)
        self.ranks = ranks
        self.token_of = {i: t for t, i in ranks.items()}
        self.split = regex.compile(PRE_TOKENS).findall

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        data = pre_token.encode("utf-8", "replace")
        whole = self.known.get(data)
        ids = self.merge(data) if whole is None else [whole]
        packed = self[pre_token] = b"".join(i.to_bytes(4, "little") for i in ids)
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        n, rank = len(data), self.ranks.get
        end = list(range(1, n + 2))  # of the part that starts here; 0 once it is merged away
        before = list(range(-1, n))
        heap = []
        for i in range(n - 1):
            r = rank(data[i : i + 2])
            if r is not None:
                heap.append((r, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                r = rank(data[i : end[stop]])
                if r is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i:
                r = rank(data[before[i] : stop])
                if r is not None:
                    heapq.heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i : end[i]]])
            i = end[i]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_of.__getitem__, memoryview(ids).cast("I")))


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file: on each line a token in base 64 and its id.

    A local path is read by this process, any other by Spark; a vocabulary has some
    ten thousand tokens.
    """
    if "://" not in path and os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return "\n".join(r[0] for r in spark.read.text(path).collect()).encode()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder of a rank file, built once in each Python worker."""
    return Encoder({base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)})


def round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its whole text encoded, and the ids decoded again.

    ``n_tokens`` counts the ids, ``ids_sha256`` is the digest of the ids as little-endian
    32-bit integers and ``decoded_sha256`` that of the decoded bytes, which are the text's
    own.  A null text counts as empty; null and repeated ids are passed on.
    """

    def work(ids: list, texts: list[str]) -> dict[str, list]:
        bpe = encoder(ranks)
        packed = [bpe.encode(t) for t in texts]
        return {
            id_col: ids,
            "n_tokens": [len(p) // 4 for p in packed],
            "ids_sha256": [hashlib.sha256(p).hexdigest() for p in packed],
            "decoded_sha256": [hashlib.sha256(bpe.decode(p)).hexdigest() for p in packed],
        }

    schema = f"{id_col} long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, id_col, text_col, work, schema)
