"""Quality rules whose thresholds keep the share of wrongly rejected texts under control.

Every rule measures a share of a text (symbols, repeated lines, ...).  One score
weighs them together, and texts are rejected from some score on.  The weights
come from a part of the labelled documents, of all strata.  The rest are the
holdout: in each stratum a cutoff is allowed only if an exact binomial test
shows, at the given confidence, that it rejects no more than the allowed share
of good texts.  Cutoffs are tested from the mildest on, so one test level serves
them all; it is divided by the number of strata (Bonferroni).  Of the allowed
cutoffs the one that tells bad from good texts best is taken, or none.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.combine import lookup

from .texts import without
from .words import let, window_hashes, words

STEPS = 1000  # cutoffs of the score are multiples of one thousandth


def repeated_words(hashes: Column, size: int) -> Column:
    """How many words lie in windows of ``size`` words whose hash occurs twice or more."""
    def covered(found: Column) -> Column:
        at = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.sort_array(F.filter(F.transform(s, lambda x, k: F.when(
            (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h), x.i)), lambda i: i.isNotNull()))
        # each repeated window adds the words up to the next one
        added = lambda p: F.aggregate(F.transform(p, lambda i, k: F.coalesce(
            F.least(F.get(p, k + 1) - i, F.lit(size)), F.lit(size))), F.lit(0), lambda a, b: a + b)
        return let(let(at, twice), added)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_counts(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with counts over each whole text instead of the text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in repeated 5-word windows) and ``n_loud``
    (capitals A to Z and exclamation marks).  Null counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(whole, f"[^{kept}]+", ""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(whole), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(window_hashes(w, 5), 5).alias("n_repeat_words")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_loud")
    counted = without(documents, *names, "_counts").withColumn("_counts", F.array(F.struct(
        of_words.alias("w"), only("#*$%&|<>").alias("n_symbols"), only("A-Z!").alias("n_loud"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))))
    # a generator keeps Spark from computing the counts again for each column
    counted = counted.select("*", F.inline("_counts")).select("*", "w.*")
    kept = [c for c in documents.columns if c.lower() not in (text.lower(), *names)]
    return counted.select(*kept, *[F.col(n).cast("long").alias(n) for n in names])


def rule_shares() -> dict[str, Column]:
    """The rules: what share of a text each one measures, 0 for texts without words."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return {"symbols": share("n_symbols", "word_chars"), "loud": share("n_loud", "word_chars"),
            "repeated_words": share("n_repeat_words", "n_words"), "repeated_lines": share("n_dup_lines", "n_words")}


def most_failures(n: Column, share: float, level: Column) -> Column:
    """The most failures among ``n`` trials that still prove a failure rate below ``share``.

    The largest k with P(X <= k) <= ``level`` for a binomial X with ``n``
    trials and rate ``share``; -1 if there is none.
    """
    start = F.struct((n * log(1 - share)).alias("term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("most"))

    def step(seen: Column, k: Column) -> Column:
        total = seen["sum"] + F.exp(seen["term"])
        following = seen["term"] + F.log((n - k) / (k + 1)) + log(share / (1 - share))
        return F.struct(following.alias("term"), total.alias("sum"),
                        F.when(total <= level, k).otherwise(seen["most"]).alias("most"))

    trials = F.sequence(F.lit(0).cast("long"), F.floor(n * share).cast("long"))
    return F.aggregate(trials, start, step, lambda seen: seen["most"])


def learn_score(counted: DataFrame, good: str) -> Column:
    """A score from 0 to 1 out of all rules, higher for worse texts.

    ``counted`` has the counts of labelled texts; ``good`` is 1 for good ones and
    0 for bad ones.  A rule weighs more the further its mean for bad texts lies
    above that for good ones, measured by its variance (a linear discriminant
    without correlations).  A typical bad text scores one half.  If one kind of
    text is missing or no rule tells them apart, all score 0.
    """
    rules = rule_shares()
    of = lambda found, share, label: found(F.when(F.col(good) == label, share))
    found = counted.agg(*[F.struct(
        of(F.avg, share, 0).alias("bad"), of(F.avg, share, 1).alias("good"),
        (of(F.var_pop, share, 0) + of(F.var_pop, share, 1)).alias("variance")).alias(name)
        for name, share in rules.items()]).first()
    weights = {name: max(0.0, r.bad - r.good) / (r.variance + 1e-6)
               for name, r in found.asDict().items() if r.bad is not None and r.good is not None}
    typical = sum(w * found[name].bad for name, w in weights.items())
    parts = [rules[name] * (w / typical / 2) for name, w in weights.items() if w > 0]
    return F.least(sum(parts, F.lit(0.0)), F.lit(1.0))


def choose_cutoffs(counted: DataFrame, stratum: str, good: str, score: Column, most_rejected: float = 0.02,
                   confidence: float = 0.95) -> DataFrame:
    """One row ``stratum, cutoff`` for each stratum with a proven cutoff: the least rejected step of ``score``.

    ``counted`` has the counts of labelled texts that ``score`` was not learnt
    from; ``good`` is 1 for good ones and 0 for bad ones.  Rows without a label
    or a stratum do not count.
    """
    histogram = (counted.where(F.col(good).isin(0, 1) & F.col(stratum).isNotNull())
                 .groupBy(F.col(stratum).alias("stratum"), F.floor(score * STEPS).cast("int").alias("step"))
                 .agg(F.count_if(F.col(good) == 1).alias("good"), F.count_if(F.col(good) == 0).alias("bad")))
    # at most one row per stratum and step from here on
    whole = Window.partitionBy("stratum")
    from_top = whole.orderBy(F.desc("step"))
    seen = histogram.select("stratum", "step", F.sum("good").over(from_top).alias("good"),
                            F.sum("bad").over(from_top).alias("bad"), F.sum("good").over(whole).alias("all_good"),
                            F.sum("bad").over(whole).alias("all_bad"))
    strata = histogram.agg(F.count_distinct("stratum").alias("strata"))
    sizes = histogram.groupBy("stratum").agg(F.sum("good").alias("n")).join(F.broadcast(strata), F.lit(True))
    limits = sizes.select("stratum", most_failures(
        F.col("n"), most_rejected, (1 - confidence) / F.col("strata")).alias("most"))
    # unknown, and so never chosen, where good or bad texts are missing
    gain = F.try_divide("bad", "all_bad") - 5 * F.try_divide("good", "all_good")
    return (seen.join(limits, "stratum").where((F.col("good") <= F.col("most")) & (F.col("step") > 0) & (gain > 0))
            .groupBy("stratum").agg(F.max_by("step", F.struct(gain, "step")).alias("cutoff")))


def judge(counted: DataFrame, labelled: DataFrame, key: str, stratum: str, good: str, most_rejected: float = 0.02,
          confidence: float = 0.95) -> DataFrame:
    """``counted`` with ``accepted``: false from the cutoff of the row's stratum on.

    ``labelled`` has the counts of labelled texts, their ``key`` and ``good``.
    A fifth of them, by a hash of the key, teaches the score; the others test the
    cutoffs.  Rows whose stratum is null or has no proven cutoff are accepted.
    Equal rows are judged alike.  A column named ``accepted`` is replaced.
    """
    teaches = F.pmod(F.xxhash64(key), F.lit(5)) == 0
    score = learn_score(labelled.where(teaches), good)
    cutoffs = choose_cutoffs(labelled.where(~teaches), stratum, good, score, most_rejected, confidence)
    small = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    rows = without(counted, "accepted", "_stratum", "_cutoff")
    judged = lookup(rows, small, F.col(stratum) == F.col("_stratum"), materialize=True)
    return judged.select(*rows.columns, F.coalesce(F.floor(score * STEPS) < F.col("_cutoff"), F.lit(True)).alias("accepted"))
