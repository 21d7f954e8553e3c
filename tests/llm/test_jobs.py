"""The corpus operators as Spark jobs on small rows with nulls, ties, repeats and clashing names."""

from __future__ import annotations

from collections import Counter

import pytest

from holdwise.llm import captures, near_copies, phrases, private_data, secrets, sharding, site_quality, vector_search

LONG = " ".join(f"word{k}" for k in range(400))
ROWS = [
    (1, LONG, "x"), (2, LONG + " more", "x"), (2, LONG + " more", "x"), (3, None, None), (None, "lost id", "x"),
    (4, "", "x"), (5, "short", None), (6, "a " * 60_000, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # ``id``, ``row`` and ``bucket`` clash with names that operators use inside.
    return spark.createDataFrame(
        [(i, t, s, "en", 0, "a", "b") for i, t, s in ROWS], "doc_id long, text string, source string, lang string, id int, row string, bucket string"
    )


@pytest.mark.parametrize(
    "work", [secrets.find_secrets, private_data.find_private, phrases.compare_edited, near_copies.find_near_copies, sharding.shard]
)
def test_every_row_gets_a_result(docs, work):
    assert work(docs).count() == len(ROWS)
    assert work(docs.limit(0)).count() == 0


def test_near_copies(docs):
    found = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_copies.find_near_copies(docs).collect()}
    assert found == {1: (1, True), 2: (1, False), 3: (3, True), None: (None, True), 4: (4, True), 5: (5, True), 6: (6, True)}


def test_words_beside_one_address_are_disclosing(spark):
    # Made-up people and addresses.
    rows = [(k, f"note {k} says zorblax uses zor@mail.example for item{k}") for k in range(6)]
    rows += [(k, f"note {k} says nothing for item{k}") for k in range(6, 60)]
    spans = {r[0]: r[1] for r in private_data.find_private(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "spans").collect()}
    assert "term:12:19" in spans[0] and "term:0:4" not in spans[0] and spans[30] == ""


def test_disclosing_words_are_found_in_all_texts(spark):
    # Made-up people and addresses; the name stands far from the address, or without it.
    fill = " ".join(f"w{k}" for k in range(300))
    rows = [(k, f"zorblax wrote part {k + 50}\n\n{fill}\n\nask zor@mail.example on day {k + 50}") for k in range(6)]
    rows += [(6, "Here is Zorblax, and zorblax again"), (7, "Here is Zorblax, and zorblax again"), (None, "zorblax")]
    rows += [(k, f"who wrote part {k} or has to ask on a day is not known, {fill}") for k in range(8, 2000)]
    found = private_data.find_private(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "spans").collect()
    spans = {r[0]: r[1] for r in found}
    at = rows[0][1].index("zor@")
    assert len(found) == len(rows) and spans[0] == f"term:0:7,email:{at}:{at + 16}"
    assert spans[6] == spans[7] == "term:8:15,term:21:28" and spans[None] == "term:0:7" and spans[8] == ""


def test_sanitised_rows_come_out_once(spark):
    # Made-up people and addresses.
    rows = [(k // 2, f"note {k} says zorblax uses zor@mail.example for item{k}") for k in range(6)]
    rows += [(7, "the same"), (7, "the same"), (None, "call +1 555 010 0199 now"), (None, None), (8, "")]
    rows += [(k, f"note {k} says nothing for item{k}") for k in range(9, 60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "number long, text string, spans string")
    hidden = private_data.sanitise(docs)
    assert hidden.columns == docs.columns
    texts = Counter(r["text"] for r in hidden.collect())
    expected = [None if t is None else t.replace("zorblax", "[term]").replace("zor@mail.example", "[email]") for _, t in rows]
    expected = [t and t.replace("uses", "[term]").replace("+1 555 010 0199", "[phone]") for t in expected]
    assert texts == Counter(expected)
    removed = {r["text"] for r in private_data.sanitise(docs, remove=("term",)).collect()}
    assert "note 0 says   [email] for item0" in removed


def test_quality_without_labels_keeps_all(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert site_quality.judge(docs, labels).where("kept").count() == len(ROWS)


def test_quality_learns_from_labels(spark):
    # Made-up texts: good ones, and bad ones that repeat a few words; null and empty texts beside them.
    good = [(k, f"the river {k} runs past a quiet mill and its old stone bridge", "a") for k in range(60)]
    bad = [(k, f"buy cheap pills buy cheap pills {k} $$$ !!!", None) for k in range(60, 120)]
    docs = spark.createDataFrame([*good, *bad, (None, None, "a"), (200, "", "a")], "doc_id long, text string, source string").selectExpr("*", "'en' as lang", "1 as scores")
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(0, 120, 2)], "doc_id long, quality int, toxic int")
    judged = site_quality.judge(docs, labels)
    kept = {r[0] for r in judged.where("kept").select("row.doc_id").collect()}
    assert judged.count() == 122 and kept - {None, 200} == set(range(60))


def test_quality_knows_new_forms_of_a_bad_word(spark):
    # Made-up insults: each toxic text has a form of "grumbl" that no other text has.
    plain = "the river {} runs past a quiet mill and its old stone bridge"
    docs = [(k, plain.format(k) + (f" grumbl{k}x" if k % 3 == 0 else ""), "a", "en") for k in range(120)]
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(60)], "doc_id long, quality int, toxic int")
    judged = site_quality.judge(spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"), labels)
    assert {r[0] for r in judged.where("not kept").select("row.doc_id").collect()} == set(range(0, 120, 3))


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [0.5, 0.5]), (None, [9.0, 9.0])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("rank")
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.collect()] == [(1, 1, 49152), (2, 5, 49152)]


def test_archives_round_trip(spark):
    page = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://www.b.example/x", page), (2, None, page), (3, "http://a.example/", None), (None, "bad\r\nurl", page), (4, "http://a.example/", "hi")]
    found = captures.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found} == {
        (1, 1600, "revisit", 2), (2, 1600, "response", None), (3, 0, "response", None), (None, 1600, "response", None), (4, 2, "response", None)
    }


def test_labels_may_have_clashing_columns(docs, spark):
    labels = spark.createDataFrame([(1, None, None, 5, "x")], "doc_id long, quality int, toxic int, id long, text string")
    assert site_quality.judge(docs, labels).where("kept").count() == len(ROWS)
