"""Turn raw documents into packed training sequences, stage by stage.

Each stage works on all documents that the one before it left, and its result is stored
before the next begins, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import near_copies, packing, secrets, site_quality
from holdwise.llm.queries import tokenizer_file
from holdwise.operators.staging import stage
from holdwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are of low quality or toxic, judged by text and site."""
    return site_quality.judge(docs, read_table(spark, base, "labels")).where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies keep one document, whatever its id.

    Rows are told apart by a number of their own, so shared, repeated and missing ids neither
    lose a text nor keep a copy.
    """
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "numbered")
    found = near_copies.find_near_copies(numbered.select("number", "doc.text"), id_col="number")
    return numbered.join(found.where("not kept").select("number"), "number", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace passwords, keys and tokens by their kind; ``n_chars`` follows the new text."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the documents' token ids into power-of-two sequences of at most 2048."""
    tokenizer = packing.read_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(docs, tokenizer, known_words=200_000, texts_at_once=100)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = read_table(spark, base, "documents")
    for name, work in STAGES:
        docs = stage(work(spark, docs, base), name)
    return docs
