"""The corpus operators' own methods against plain versions, without Spark."""

from __future__ import annotations

import base64
import math
import os
import random
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from holdwise.llm import byte_bpe, captures, near_copies, packing, phrases, private_data, secrets, sharding, vector_search


def test_automaton_agrees_with_expressions():
    # Made-up credentials, some of which touch or hide one another.
    parts = ["password: ", "Token=", "abcdefgh1", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef" * 2, " ", "é", '"', "ghp_", "x" * 36]
    parts += ["token", "😀", "\n", ",", "xoxb-"]
    rnd = random.Random(3)
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(24)))
        plain = [
            (m.start(), k, m.end()) for k, r in enumerate(secrets.RULES) for m in re.finditer(r.span, text)
            if m.end(r.group) - m.start(r.group) >= r.least
        ]
        assert secrets.spans(text) == sorted(plain)
    assert secrets.mask("my password: hunter2hunter2 !") == "my [assign] !"


def test_private_keys_are_masked_whole():
    # Made-up keys.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEpAIB" * 8, "q+/Zx09b" * 8, "Qk9+aw=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    for ends in ("\n", "\r\n", "\\n", "\\\\n", " ", '\\n" +\n  "', "\n> "):
        for body in (lines, headers + lines):
            assert secrets.mask("a " + ends.join([begin, *body, end]) + " b") == "a [private_key] b"
            assert secrets.mask("a " + ends.join([begin, *body])) == "a [private_key]"
            assert secrets.mask("a " + ends.join([begin, *body]) + "\n\nAll is well, she said.") == "a [private_key]\n\nAll is well, she said."
    cut = "\n".join([begin, *lines[:2], "Qk9w"])
    assert secrets.mask(cut) == "[private_key]"
    assert secrets.mask(cut + "\n\nNot a key.\n" + cut + "\n" + end + " b") == "[private_key]\n\nNot a key.\n[private_key] b"
    assert secrets.mask(f"A key starts with {begin} and more.") == "A key starts with [private_key] and more."


def test_bpe_agrees_with_tiktoken():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(t): int(i) for t, i in (line.split() for line in raw.splitlines())}
    own, other = byte_bpe.encoder(raw), tiktoken.Encoding("t", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(5)
    texts = ["", "a" * 3000, " \n\n x", *("".join(chr(rnd.choice([rnd.randrange(32, 126), rnd.randrange(160, 0xD7FF), 32])) for _ in range(50)) for _ in range(300))]
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_pieces_are_powers_of_two_without_gaps():
    for n in (1, 2, 7, 2047, 2048, 2049, 10_000):
        pieces = packing.cut(n, 2048)
        assert [start for start, _ in pieces] == np.cumsum([0, *(length for _, length in pieces)])[:-1].tolist()
        assert sum(length for _, length in pieces) == n and all(length & (length - 1) == 0 for _, length in pieces)


def test_known_words_give_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        raw = f.read()
    words, plain = packing.WordIds(raw), Tokenizer.from_str(raw)
    plain.encode_special_tokens = True
    rnd = random.Random(7)
    # Made-up texts, within Latin-1 and beyond.
    latin = [*map(chr, range(9, 256)), *"    ''''stldm", "<|endoftext|>"]
    texts = ["", " ", *("".join(rnd.choices(latin + more, k=80)) for more in ([], [*"Σİſ中́’"]) for _ in range(500))]
    assert words.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    words.clear()
    words.encode(["Été été. ÉTÉ!! Day day, day. DAY!!"])
    assert len(words) == 5  # neither capitals nor marks make another word



def test_communication_matrix_keeps_both_margins():
    matrix = sharding.communication_matrix([10, 0, 25, 7], [11, 11, 10, 10], seed=1)
    assert [sum(r) for r in matrix] == [10, 0, 25, 7] and [sum(c) for c in zip(*matrix)] == [11, 11, 10, 10]
    big = sharding.communication_matrix([3 * 10**9, 10**9], [2 * 10**9, 2 * 10**9], seed=1)
    assert [sum(c) for c in zip(*big)] == [2 * 10**9, 2 * 10**9]


def test_hypergeometric_quantiles():
    for good, bad, taken in ((7, 12, 9), (30, 4, 20), (5, 5, 10), (3, 0, 2), (6, 9, 0)):
        ways = [math.comb(good, k) * math.comb(bad, taken - k) if k <= taken else 0 for k in range(good + 1)]
        below = 0
        for k, w in enumerate(ways):
            if w:
                assert sharding.invert((below + w / 2) / sum(ways), good, bad, taken) == k
            below += w
    # Beyond a billion rows: the median is the mean, and 97.7 percent lie below two standard deviations more.
    middle, high = (sharding.invert(c, 10**11, 7 * 10**11, 10**6) for c in (0.5, 0.97725))
    assert abs(middle - 125_000) <= 1 and abs(high - middle - 2 * 330.7) < 3


def test_loser_tree_merges_runs():
    rnd = random.Random(2)
    for k in range(6):
        runs = [
            sorted(({"url_key": rnd.choice("abc"), "captured_at": str(rnd.randrange(3)), "page_id": rnd.randrange(9), "record_offset": 0}
                    for _ in range(rnd.randrange(8))), key=captures.order_of) for _ in range(k)
        ]
        merged = [captures.order_of(r) for r in captures.merge(runs)]
        assert merged == sorted(captures.order_of(r) for run in runs for r in run)


def test_bit_sliced_search_is_exact():
    rng = np.random.default_rng(4)
    for scale in (3, 300, 70_000):
        vectors = rng.integers(-scale, scale, size=(500, 12))
        vectors[100:200] = vectors[0]  # a large group of equal rows
        index = vector_search.BitSlicedIndex(np.arange(500), vectors)
        for q in range(0, 500, 25):
            scores = vectors @ vectors[q]
            best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
            ids, found = index.top(q, vectors[q], 5)
            assert ids.tolist() == best and found.tolist() == scores[best].tolist()


def test_personal_data_by_form():
    # Made-up addresses and numbers.
    text = "mail a.b@c.example.org or x@y, ip 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111, call +1 (599) 555-0100."
    kinds = [(private_data.KINDS[k], text[a:b]) for a, k, b in private_data.entities(text)]
    assert kinds == [("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (599) 555-0100")]


def test_equal_passages_share_phrases():
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(900)]
    a, b, c = (" ".join(words[i : i + 300]) for i in (0, 300, 600))
    first, second, one, three = phrases.fingerprints([a + " " + b, "xyz " + b + " " + c, a, c])
    assert phrases.likeness(first, second) > 0.25 > phrases.likeness(one, three)
    assert phrases.fingerprints([""]) == [""] and phrases.likeness("", "") == 1.0


def test_fingerprints_do_not_depend_on_other_texts():
    rnd = random.Random(6)
    texts = ["", "a", "aa", "ab", "a" * 70_000, *("".join(rnd.choices("aab \U0001f600", k=rnd.randrange(400))) for _ in range(500))]
    alone = [phrases.fingerprints([t])[0] for t in texts]
    assert phrases.fingerprints(texts) == alone and phrases.fingerprints(texts[::-1]) == alone[::-1]


def test_exact_links_find_all_components():
    rng = np.random.default_rng(8)
    for _ in range(30):
        base = rng.integers(0, 60, size=40)
        sets = [np.unique(np.where(rng.random(40) < 0.1, rng.integers(0, 90, 40), base)).astype(np.uint64) for _ in range(12)]
        group = list(range(12))
        for i in range(12):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                    group = [group[i] if g == group[j] else g for g in group]
        assert len(near_copies.exact_links(list(range(12)), sets, 0.8)) == 12 - len(set(group))
