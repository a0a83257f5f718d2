"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, documents,
tables_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next step's documents.  All steps but the last return the columns
of ``documents`` (``doc_id, text, lang, source, n_chars``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import line_dedup, packing, secret_scan, simhash, toxicity, word_tokens
from eventflow.llm.queries import SEQUENCE_LENGTH, WORD_TOKENIZER, tokenizer_path
from eventflow.operators.combine import lookup
from eventflow.session import run_dir
from eventflow.sources import read_table

TOXIC_FROM = 0.7


def _with_text(documents: DataFrame, text) -> DataFrame:
    """``documents`` with another text and its length; the length of a null text stays as it is."""
    changed = documents.withColumn("text", text)
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model of the labelled ones."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(documents, labels, "doc_id", "text", "toxic")
    return documents.where(toxicity.toxicity_score(spark, "text", model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier line of the corpus matches."""
    cleaned = line_dedup.remove_repeated_lines(documents, "doc_id", "text").drop("removed_lines")
    return _with_text(cleaned, F.col("text"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(documents.select("doc_id", "text"), "doc_id", "text", shingle=3, distance=3)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return lookup(documents, others, "doc_id", "left_anti", materialize=True)


def hide_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    words = secret_scan.common_words(tokenizer_path(WORD_TOKENIZER))
    return _with_text(documents, F.when(F.col("text").isNotNull(), secret_scan.redact_secrets(spark, "text", words)))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of 2048 ids."""
    ids = word_tokens.token_ids(spark, "text", tokenizer_path(WORD_TOKENIZER), end_id=0)
    pieces = packing.cut_pieces(documents.select("doc_id", ids.alias("ids")), "ids", SEQUENCE_LENGTH)
    return packing.pack(pieces, "length", SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is kept below the shared checkpoint folder."""
    folder, documents = run_dir(spark, "corpus_pipeline"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
