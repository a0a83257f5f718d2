"""Removing lines that repeat, exactly or nearly, across a whole corpus.

A line's tokens are its five-word shingles, and two lines match if the Jaccard
similarity of their token sets reaches a limit.  Lines too short for a shingle
match if their words are the same.  This is an exact set-similarity join, all
inside Spark:

1. Equal lines collapse to their first occurrence.
2. Tokens are ordered by rarity.  The counts come from all lines, folded into a
   fixed number of counters; any order that is the same for all lines gives
   right results, and a rare-first one gives few candidates.  There are enough
   counters, and their scale is fine enough, to tell the tokens of a passage
   that many lines quote from those of one line, in a corpus of any size.
3. Similar lines share a token among their rarest ones (prefix filter).  Shared
   tokens whose positions and line lengths leave too little room for the
   needed overlap are skipped (positional and length filters).
4. Lines that share a rare token also get a small bitmap of their tokens.  Two
   bitmaps show how many tokens the lines surely do not share, so most pairs
   that only have a passage in common are dropped before any token set moves.
5. Each line is compared with the first line that has the same token.  Only
   lines that this does not settle are compared with the other earlier ones, so
   a large group of similar lines costs one comparison per line and token.

A line goes if an earlier one matches it; the earliest of its kind stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.combine import lookup
from eventflow.session import run_dir

from .texts import without
from .words import let, window_hashes, windows, words

SHINGLE = 5
COUNTERS = 1 << 16
# steps of the counters' logarithmic scale for each doubling
STEPS = 4
# similarity limit as a fraction, so that all bounds are whole numbers
SIMILAR = (4, 5)


# a token is the size of its counter above this bit, and a hash below it
HASH_BITS = 55


def _tokens(found: str, sizes: Column) -> Column:
    """The distinct shingles of a column of words as numbers, rarest first."""
    size = lambda t: F.get(sizes, t.bitwiseAND(F.lit(COUNTERS - 1)).cast("int"))
    ranked = lambda t: F.shiftleft(size(t), HASH_BITS).bitwiseOR(t.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))
    return F.sort_array(F.array_distinct(F.transform(window_hashes(F.col(found), SHINGLE), ranked)))


def _lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``line`` and ``words`` of all lines."""
    return (documents.where(F.col(key).isNotNull())
            .select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "text"))
            .select("doc", "line", words(F.lower("text")).alias("words")))


def _counter_sizes(lines: DataFrame) -> Column:
    """A constant array with the size of each counter on a logarithmic scale, over the tokens of all lines."""
    slot = F.xxhash64("token").bitwiseAND(F.lit(COUNTERS - 1)).alias("slot")
    counts = (lines.select(F.explode(windows(F.col("words"), SHINGLE)).alias("token"))
              .groupBy(slot).agg(F.count(F.lit(1)).alias("n")))
    size = F.floor(F.log2(F.coalesce("n", F.lit(1))) * STEPS)
    every = lines.sparkSession.range(COUNTERS).join(counts, F.col("id") == F.col("slot"), "left").select("id", size.alias("size"))
    # one value: at most three digits a counter
    listed = every.agg(F.array_sort(F.collect_list(F.struct("id", "size"))).alias("all")).select(
        F.array_join(F.transform("all", lambda c: c["size"]), ",")).first()[0]
    return F.split(F.lit(listed), ",").cast("array<bigint>")


def _could_match(n: Column, i: Column, m: Column, j: Column) -> Column:
    """Length and positional filter for sets of ``n`` and ``m`` tokens that share their ``i``-th and ``j``-th."""
    part, whole = SIMILAR
    room = F.least(n - i, m - j)
    return (F.least(n, m) * whole >= F.greatest(n, m) * part) & (room * (part + whole) >= (n + m) * part)


def _bitmap(tokens: Column) -> Column:
    """A set's tokens in 256 bits, as four numbers."""
    def quarter(q: int) -> Column:
        bit = lambda t: F.when(F.shiftright(t, 6).bitwiseAND(F.lit(3)) == q, F.call_function(
            "shiftleft", F.lit(1).cast("long"), t.bitwiseAND(F.lit(63)).cast("int"))).otherwise(F.lit(0).cast("long"))
        return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseOR(bit(t)))

    return F.struct(*[quarter(q).alias(f"b{q}") for q in range(4)])


def _may_overlap(n: Column, a: Column, m: Column, b: Column) -> Column:
    """Whether sets of ``n`` and ``m`` tokens with these bitmaps can still be similar."""
    part, whole = SIMILAR
    # every bit that only one set has stands for at least one token that the other lacks
    only = lambda x, y: sum(F.bit_count(x[f"b{q}"].bitwiseAND(F.bitwise_not(y[f"b{q}"]))) for q in range(4))
    return F.least(n - only(a, b), m - only(b, a)) * (part + whole) >= (n + m) * part


def repeated_lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The lines to remove: ``doc`` and ``line`` (from 0).

    Lines follow each other by document key and then by position.  Blank lines
    always stay, and so do those of documents without a key.  Words are parted
    by ASCII white space and compared in lower case.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "line_dedup")
    part, whole = SIMILAR

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines, sizes = _lines(documents, key, text), _counter_sizes(_lines(documents, key, text))
    prefix = lambda t: F.struct(F.size(t).alias("n"), F.slice(
        t, 1, F.size(t) - F.ceil(F.size(t) * part / whole - 1e-9).cast("int") + 1).alias("tokens"),
        F.size("words").alias("length"))
    # short lines have no tokens: they only take part in the search for equal lines
    all_lines = stored(lines.select(
        "doc", "line", F.struct(F.xxhash64("words"), F.xxhash64(F.lit(1), "words")).alias("said"),
        F.inline(F.array(let(_tokens("words", sizes), prefix)))).where("length > 0").drop("length"), "lines")

    first = F.min(F.struct("doc", "line", "n", "tokens")).alias("first")
    firsts = stored(all_lines.groupBy("said").agg(first).select("first.*"), "firsts")
    copies = all_lines.select("doc", "line").join(firsts.select("doc", "line"), ["doc", "line"], "left_anti")

    rows = firsts.select("doc", "line", "n", F.posexplode("tokens").alias("i", "token"))
    # most tokens occur in one line only; counting moves nothing but the tokens themselves
    common = stored(rows.groupBy("token").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("token"),
                    "common")
    sharing_rows = stored(lookup(rows, common, "token", "inner", max_broadcast_rows=2_000_000), "sharing_rows")
    # full token sets, only for lines that share a rare token with another one
    sharing = stored(sharing_rows.select("doc", "line").distinct(), "sharing")
    tokens = lookup(lines, sharing, ["doc", "line"], "left_semi").select(
        "doc", "line", _tokens("words", sizes).alias("tokens"))
    sets = stored(tokens.select("*", let(F.col("tokens"), _bitmap).alias("bits")), "sets")
    marked = stored(sharing_rows.join(sets.select("doc", "line", "bits"), ["doc", "line"]), "marked")
    leaders = marked.groupBy("token").agg(F.min(F.struct("doc", "line", "n", "i", "bits")).alias("lead"))
    shared = marked.join(leaders, "token").where(F.struct("doc", "line") > F.struct("lead.doc", "lead.line"))

    def matching(pairs: DataFrame, name: str) -> DataFrame:
        """Lines of ``pairs`` that match the earlier line beside them."""
        pairs = stored(pairs.distinct(), name)
        compared = pairs.select("doc", "line").union(pairs.select("doc2", "line2")).distinct()
        some = stored(lookup(sets.select("doc", "line", "tokens"), compared, ["doc", "line"], "left_semi",
                             materialize=True), f"{name}_sets")
        earlier = some.select(F.col("doc").alias("doc2"), F.col("line").alias("line2"), F.col("tokens").alias("other"))
        both = F.size(F.array_intersect("tokens", "other"))
        return (pairs.join(some, ["doc", "line"]).join(earlier, ["doc2", "line2"])
                .where(both * (part + whole) >= (F.size("tokens") + F.size("other")) * part)
                .select("doc", "line").distinct())

    first_tries = shared.where(_could_match(F.col("n"), F.col("i"), F.col("lead.n"), F.col("lead.i"))
                               & _may_overlap(F.col("n"), F.col("bits"), F.col("lead.n"), F.col("lead.bits")))
    settled = stored(matching(first_tries.select(
        "doc", "line", F.col("lead.doc").alias("doc2"), F.col("lead.line").alias("line2")), "tries"), "settled")
    followers = shared.select("doc", "line", "n", "i", "bits", "token")
    open_rows = followers.join(settled, ["doc", "line"], "left_anti")
    others = followers.select(F.col("doc").alias("doc2"), F.col("line").alias("line2"), F.col("n").alias("m"),
                              F.col("i").alias("j"), F.col("bits").alias("bits2"), "token")
    more = open_rows.join(others, "token").where(
        (F.struct("doc", "line") > F.struct("doc2", "line2"))
        & _could_match(F.col("n"), F.col("i"), F.col("m"), F.col("j"))
        & _may_overlap(F.col("n"), F.col("bits"), F.col("m"), F.col("bits2")))
    return copies.union(settled).union(matching(more.select("doc", "line", "doc2", "line2"), "more"))


def remove_repeated_lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` with the repeated lines cut out of the text, and their number as ``removed_lines``.

    A text that loses all its lines becomes empty; null texts stay null.
    """
    gone = repeated_lines(documents, key, text).groupBy(F.col("doc").alias(key)).agg(F.collect_set("line").alias("_gone"))
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i)), "\n"))
    found = lookup(without(documents, "removed_lines", "_gone"), gone, key, materialize=True)
    return (found.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
            .withColumn("removed_lines", F.coalesce(F.size("_gone"), F.lit(0)).cast("long")).drop("_gone"))
