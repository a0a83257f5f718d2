"""Ranked search by shared terms: accumulators for rare terms, skipping over frequent ones.

Documents are indexed once: each keeps its length and how often it holds each
term that any query asks for.  Tasks then turn their documents into posting
lists, block by block, and answer every query on each block:

1. The short lists of a query are added up, term at a time, into accumulators.
   From then on these are one more list, with a bound of its own.
2. That list and the long ones are read document at a time, in groups of
   neighbouring documents.  A list whose documents cannot reach the lowest
   score still ranked, even together with all lists of lesser bounds, brings up
   no candidates: it is only looked into for candidates of other lists, and
   only while they can still make it.

The lowest ranked score of a query carries over from block to block.  Every
task returns its best documents, from which the overall best follow.  Queries
are taken in sets of bounded size, so that their terms fit into memory.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import run_dir

from .texts import text_function

# bytes of query text that are searched for in one pass over the documents
QUERY_BYTES = 16 << 20
# most documents and postings in one block of posting lists
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 16, 4_000_000
# documents that are scored together; lists that together hold fewer than one in SHORT_SHARE documents are short
GROUP, SHORT_SHARE = 1 << 12, 8
_PLAIN = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_TERM_BYTES = bytes(b if b > 127 or b in _PLAIN else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and non-ASCII characters, A to Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


def _term_counts(spark: SparkSession, text: str | Column, numbers: dict[bytes, int]) -> Column:
    """The number of terms of a text, and the number and count of each one that ``numbers`` lists."""
    shared = spark.sparkContext.broadcast(numbers)

    def prepare():
        known = shared.value

        def work(texts: list[str]) -> pa.Array:
            sizes, found, offsets = [], [], [0]
            for text in texts:
                counts = Counter(terms(text))
                sizes.append(counts.total())
                found.extend((known[t], counts[t]) for t in counts.keys() & known.keys())
                offsets.append(len(found))
            pairs = np.array(found, np.int32).reshape(-1, 2)
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pairs[:, i])) for i in (0, 1)]
            return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["size", "terms", "counts"])

        return work

    # so marked, Spark runs the function once, however often its fields are used
    return text_function("struct<size: bigint, terms: array<int>, counts: array<int>>", prepare
                         ).asNondeterministic()(text)


class _Best:
    """The ``most`` best documents of one query so far; equal scores go by ascending identifier."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.documents = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to have a chance."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def offer(self, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = np.concatenate((self.scores, scores)), np.concatenate((self.documents, documents))
        order = np.lexsort((documents, -scores))[:self.most]
        self.scores, self.documents = scores[order], documents[order]


class _Block:
    """Posting lists of neighbouring documents: places in the block, and the worth of the term there."""

    def __init__(self, documents, sizes, offsets, terms, counts, total_documents: int, total_terms: int):
        self.documents = documents
        # long documents are damped; all of it in whole numbers
        damping = 50 + (50 * sizes * total_documents) // total_terms
        place = np.repeat(np.arange(len(documents)), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        counts = counts.astype(np.int64)
        worth = (1_000_000_000 * counts) // (1000 * counts + 20 * damping[place])
        self.places, self.worth, terms = place[order], worth[order], terms[order]
        self.present, starts = np.unique(terms, return_index=True)
        self.ends = np.append(starts[1:], len(terms))
        self.starts = starts
        self.most = np.maximum.reduceat(self.worth, starts) if len(terms) else self.worth

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Places, scores and highest score of each query term that the block holds, shortest first."""
        at = np.searchsorted(self.present, terms)
        at[at == len(self.present)] = 0
        held = np.flatnonzero(self.present[at] == terms) if len(self.present) else []
        found = [(slice(self.starts[i], self.ends[i]), w, w * self.most[i]) for i, w in zip(at[held], weights[held])]
        return sorted(((self.places[s], self.worth[s] * w, int(b)) for s, w, b in found if b > 0),
                      key=lambda x: len(x[0]))


def _search(block: _Block, terms: np.ndarray, weights: np.ndarray, best: _Best) -> None:
    """Offer all documents of a block to ``best`` that can be among the best for a query."""
    lists, number = block.lists(terms, weights), len(block.documents)
    # term at a time: the short lists become accumulators, and so one list
    short, room = 0, number // SHORT_SHARE
    while short < len(lists) and len(lists[short][0]) <= room:
        room -= len(lists[short][0])
        short += 1
    if short > 1:
        sums = np.zeros(number, np.int64)
        for places, scores, _ in lists[:short]:
            sums[places] += scores
        places = np.flatnonzero(sums)
        lists[:short] = [(places, sums[places], int(sums.max()))]
    # document at a time, from the list with the least bound to the one with the greatest
    lists.sort(key=lambda x: x[2])
    reach = np.cumsum([bound for _, _, bound in lists])
    for first in range(0, number, GROUP):
        # lists before this one cannot bring up a document by themselves
        leading = int(np.searchsorted(reach, best.least))
        if leading == len(lists):
            return
        scores = np.zeros(min(GROUP, number - first), np.int64)
        for places, worth, _ in lists[leading:]:
            start, end = np.searchsorted(places, (first, first + GROUP))
            scores[places[start:end] - first] += worth[start:end]
        candidates = np.flatnonzero(scores)
        scores = scores[candidates]
        for i in range(leading - 1, -1, -1):
            able = scores + reach[i] >= best.least
            candidates, scores = candidates[able], scores[able]
            if not len(candidates):
                break
            places, worth, _ = lists[i]
            at = np.searchsorted(places, candidates + first)
            at[at == len(places)] = 0
            scores = scores + np.where(places[at] == candidates + first, worth[at], 0)
        able = scores >= best.least
        if able.any():
            best.offer(scores[able], block.documents[candidates[able] + first])


def _best_of_task(queries: list[tuple[int, np.ndarray, np.ndarray]], total_documents: int, total_terms: int,
                  most: int):
    """Answer ``queries`` on the indexed documents of a task."""
    def run(batches):
        best = {query: _Best(most) for query, _, _ in queries}

        def answer(parts):
            columns = [np.concatenate(c) for c in zip(*parts)]
            documents, sizes, lengths, terms, counts = columns
            block = _Block(documents, sizes, np.append(0, np.cumsum(lengths)), terms, counts,
                           total_documents, total_terms)
            for query, wanted, weights in queries:
                _search(block, wanted, weights, best[query])

        parts, documents, postings = [], 0, 0
        for batch in batches:
            lists = [batch.column(i).flatten().to_numpy() for i in (2, 3)]
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            parts.append([batch.column(0).to_numpy(), batch.column(1).to_numpy(), lengths, *lists])
            documents, postings = documents + len(lengths), postings + len(lists[0])
            if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                answer(parts)
                parts, documents, postings = [], 0, 0
        if parts:
            answer(parts)
        for query, found in best.items():
            if len(found.scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.scores), query)), pa.array(found.documents), pa.array(found.scores)],
                    ["query", "document", "score"])

    return run


def _search_set(index_folder: str, documents: DataFrame, document_id: str, text: str, queries: DataFrame,
                most: int) -> DataFrame:
    """``query`` (a number of ``queries``), ``document`` and ``score`` of each task's best documents."""
    spark = documents.sparkSession
    asked = [(r["_number"], set(terms(r["_text"]))) for r in queries.collect()]
    numbers = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(t for _, t in asked))))}
    (documents.select(F.col(document_id).cast("long").alias("document"),
                      _term_counts(spark, text, numbers).alias("_counts"))
     .select("document", "_counts.*").where("size > 0").write.parquet(index_folder))
    index = spark.read.parquet(index_folder)
    total_documents, total_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total_documents + 2) / (2 * held + 1)))
                        for held in holding.tolist()], np.int64)
    plans = []
    for query, wanted in asked:
        ids = np.array(sorted(numbers[t] for t in wanted), np.int64)
        plans.append((query, ids, weights[ids]))
    return index.where("document IS NOT NULL").mapInArrow(_best_of_task(plans, total_documents, total_terms, most),
                            "query long, document long, score long")


def ranked_search(documents: DataFrame, document_id: str, text: str, queries: DataFrame, query_id: str,
                  query_text: str, most: int) -> DataFrame:
    """``query_id``, ``rank``, ``document_id`` and ``score`` of the best ``most`` documents of each query.

    A document scores for each different term that it shares with the query:
    more for a rare term and for one that makes up much of the document.
    Equal scores rank by ascending identifier, an integer.  Only scores above 0
    rank.  A null text, like one without terms, finds nothing and is not found,
    and does not count as a document.  One without an identifier counts, but does
    not rank.  Rows that repeat an identifier rank one
    by one; so do queries, of which only repeated rows with the same identifier
    and text are answered once.  The index is written once below the shared
    checkpoint folder for each set of queries.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "lexical_search")
    asked = queries.select(F.col(query_id).alias("_id"), F.coalesce(query_text, F.lit("")).alias("_text")).distinct()
    asked.withColumn("_number", F.monotonically_increasing_id()).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    sets = 1 + (asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // QUERY_BYTES
    for i in range(sets):
        some = asked.where(F.pmod(F.xxhash64("_number"), F.lit(sets)) == i)
        _search_set(f"{folder}/index/{i}", documents, document_id, text, some, most).write.parquet(
            f"{folder}/best/set={i}")
    # every task's best are few; the overall ranking drops most of them before they are shuffled
    order = Window.partitionBy("query").orderBy(F.desc("score"), "document")
    ranked = spark.read.parquet(f"{folder}/best").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most)
    return ranked.join(asked.drop("_text"), F.col("query") == F.col("_number")).select(
        F.col("_id").alias(query_id), "rank", F.col("document").alias(document_id), "score")
