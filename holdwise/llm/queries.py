"""The corpus jobs over landed tables: each takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import (
    byte_bpe, captures, near_copies, packing, phrases, private_data, repeated_passages, secrets, sharding, site_quality,
    vector_search,
)
from holdwise.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut into power-of-two sequences of at most 2048 tokens."""
    tokenizer = packing.read_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(read_table(spark, base, "documents"), tokenizer, with_ids=False)


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary, and decoded."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip(read_table(spark, base, "documents"), ranks)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, found in one pass for all rules."""
    return secrets.find_secrets(read_table(spark, base, "documents"))


def uniform_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight uniformly shuffled shards."""
    return sharding.shard(read_table(spark, base, "documents"))


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """Every page archived as a WARC record, read back and indexed by address and time."""
    return captures.archive_pages(read_table(spark, base, "pages"))


def edited_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return phrases.compare_edited(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    return vector_search.top_k(read_table(spark, base, "embeddings"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, and the words that give it away."""
    return private_data.find_private(read_table(spark, base, "documents"))


def near_copy_components(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_copies.find_near_copies(read_table(spark, base, "documents"), width=4)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Whether each document is good enough to train on, by its text and its site."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    judged = site_quality.judge(docs, labels, carry=("doc_id",))
    return judged.select("row.doc_id", "quality", "toxic", "kept")


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that also stand elsewhere."""
    cut = repeated_passages.remove_repeated(read_table(spark, base, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, r: total + r["until"] - r["since"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
