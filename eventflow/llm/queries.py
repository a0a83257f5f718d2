"""The text operators applied to stored tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns one
digest row per document, vector or conversation.  Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names, unless the
caller gives another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import run_dir
from eventflow.sources import read_table

from . import (
    byte_bpe, chat_format, exact_dedup, lexical_search, line_dedup, packing, periodic_runs, quality_rules, secret_scan,
    simhash, token_files, toxicity, vector_dedup, word_tokens,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_LENGTH = 2048


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The secrets of every document: counts by form, all spans, and a digest of the known forms."""
    words = secret_scan.common_words(tokenizer_path(WORD_TOKENIZER, tokenizers))
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", secret_scan.secret_spans(spark, "text", words).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    known = F.filter("found", lambda s: s.kind != secret_scan.GUESS)
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.FORMS],
                        F.sha2(_spans_text(known), 256).alias("base_sha256"),
                        _spans_text(F.col("found")).alias("spans"))


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    ranks = tokenizer_path(BYTE_RANKS, tokenizers)
    encoded = read_table(spark, tables_dir, "documents").select(
        "doc_id", byte_bpe.byte_bpe_encode(spark, "text", ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.byte_bpe_decode(spark, "ids", ranks), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids, each document ended by id 0."""
    ids = word_tokens.token_ids(spark, "text", tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=0)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", ids.alias("ids"))
    pieces = packing.cut_pieces(documents, "ids", SEQUENCE_LENGTH).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, "length", SEQUENCE_LENGTH)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files, each document ended by id 1, and read them back."""
    short = word_tokens.SHORT_ID_TYPE  # the vocabulary has fewer than 65,536 entries
    ids = word_tokens.token_ids(spark, "text", tokenizer_path(WORD_TOKENIZER, tokenizers), end_id=1, id_type=short)
    folder = run_dir(spark, "token_files")
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents").select("doc_id", ids.alias("ids")), folder, "doc_id", "ids", short)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels.

    Documents whose CRC-32 of the id leaves 1 when divided by 3 are held out:
    their labels are never read, so they measure the model.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train(documents, labels, "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              toxicity.toxicity_score(spark, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of documents within 3 bits."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(documents, "doc_id", "text", shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links to others of its label with a cosine of 0.98 or more, and its group."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    return vector_dedup.near_vectors(vectors, "vec_id", "embedding", "label", 0.98).drop("embedding", "label")


def formatted_conversations(log: DataFrame) -> DataFrame:
    """Digests of all conversations of an event log, read back from their rendered text and loss mask."""
    rendered = chat_format.render(chat_format.fold_events(log)).withColumns({
        "turns": chat_format.read_turns("formatted"),
        "loss": chat_format.read_loss_text("formatted", "loss_spans")})
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return rendered.select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                           F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                           F.length("loss").cast("long").alias("loss_chars"),
                           F.sha2(F.col("loss"), 256).alias("loss_sha256"),
                           F.length("formatted").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over every document and whether it is kept.

    Very short and very repetitive documents fail outright.  The others are
    judged by one score of all rules, with a cutoff from the labelled documents
    of the same language.
    """
    language = F.coalesce("lang", F.lit("")).alias("lang")
    path = f"{run_dir(spark, 'quality')}/counts"
    quality_rules.text_counts(read_table(spark, tables_dir, "documents").select("doc_id", language, "text"),
                              "text").write.parquet(path)
    counted = spark.read.parquet(path)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    judged = quality_rules.judge(counted, counted.where(~failed).join(labels, "doc_id"), "doc_id", "lang", "quality")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus, exactly or nearly."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents, "doc_id", "text")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text, its longest one, and the text without their repeats, as digests."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("_found")).select(
        "doc_id", "_found.runs", "_found.collapsed")
    # of the longest runs the first, and of those the one with the smallest period
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("faster"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.faster")).alias("period"),
        F.expr("1000 * longest.length div -longest.faster").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, letter case of A to Z aside; the newest of a group stays."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # the complement of an id orders the other way round
    documents = read_table(spark, tables_dir, "documents").select(
        F.bitwise_not("doc_id").alias("age"), F.translate("text", letters, letters.lower()).alias("text"))
    found = exact_dedup.exact_duplicates(documents, "age", "text")
    return found.select(F.bitwise_not("age").alias("doc_id"), F.bitwise_not("owner").alias("keep_id"),
                        "group_size", "kept", "text_sha256")


def benchmark_matches(spark: SparkSession, tables_dir: str, most: int = 50) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return lexical_search.ranked_search(read_table(spark, tables_dir, "documents"), "doc_id", "text",
                                        read_table(spark, tables_dir, "benchmark"), "item_id", "text", most)
