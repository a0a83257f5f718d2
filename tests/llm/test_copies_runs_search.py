"""Exact duplicates, periodic runs and ranked search against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.llm import exact_dedup, lexical_search, periodic_runs, queries


# --- exact duplicates ---------------------------------------------------------------------

def brute_groups(rows):
    groups = defaultdict(list)
    for identifier, text in rows:
        groups[text or ""].append(identifier)
    known = {t: [i for i in ids if i is not None] for t, ids in groups.items()}
    return sorted(((i, sha256(t.encode()).hexdigest(), min(known[t], default=None), len(ids),
                    i == min(known[t], default=None)) for t, ids in groups.items() for i in ids), key=repr)


@pytest.mark.parametrize("room", [exact_dedup.ROOM, 2_000])
def test_exact_duplicates(spark, room):
    # made-up texts: many copies, common beginnings, one very long, null and empty ones
    pick = random.Random(5)
    texts = ["", None, "a", "ab", "abc", "ä", "ab" * 50_000, "ab" * 50_000 + "c"]
    texts += [f"{'the same beginning ' * pick.randrange(4)}{pick.randrange(60)}" for _ in range(300)] + ["hot"] * 200
    rows = [(None if i % 97 == 0 else i, t) for i, t in enumerate(texts)] + [(3, "ab"), (3, "ab")]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "id long, text string, Owner string, lang string")
    found = exact_dedup.exact_duplicates(df.repartition(5), "id", "text", room=room)
    assert found.columns == ["id", "lang", "text_sha256", "owner", "group_size", "kept"]
    assert sorted((tuple(r) for r in found.drop("lang").collect()), key=repr) == brute_groups(rows)


def test_exact_duplicates_of_nothing(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0


@given(st.lists(st.tuples(st.binary(max_size=6), st.integers(0, 9)), max_size=60))
@settings(deadline=None, max_examples=200)
def test_trie_gives_back_its_texts(rows):
    trie, expected = exact_dedup.Trie(), defaultdict(list)
    for text, identifier in rows:
        trie.add(text, identifier)
        expected[text].append(identifier)
    assert {t: (i, n) for t, i, n in trie.texts()} == {t: (min(i), len(i)) for t, i in expected.items()}


# --- periodic runs ------------------------------------------------------------------------

def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def runs_of(texts):
    return [[tuple(r) for r in runs.tolist()] for runs in periodic_runs.find_runs(texts)]


# pieces repeated several times, one after the other, over few words: runs meet, overlap and nest
PIECES = st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=30),
                            st.integers(1, 7)), max_size=6)


@given(st.lists(PIECES, min_size=1, max_size=4))
@settings(deadline=None, max_examples=400)
def test_runs_equal_brute_force(texts):
    texts = [[w for piece, times in pieces for w in piece * times] for pieces in texts]
    assert runs_of(texts) == [brute_runs(words) for words in texts]


def test_long_periods_and_long_texts():
    pick = random.Random(3)
    words = [str(pick.randrange(50)).encode() for _ in range(3_000)]
    # 700 words, five times over with a word missing at the end; a word 100,000 times; no run at all
    texts = [words[:40] + words[100:800] * 5 + [b"end"], [b"again"] * 100_000, words, []]
    found = runs_of(texts)
    assert (40, 3500, 700) in found[0] and found[1:] == [[(0, 100_000, 1)], brute_runs(words), []]


def test_periodic_runs_column(spark):
    rows = [(1, "x " + "no no " * 4 + "yes"), (2, None), (3, " \n "), (4, "one\ttwo"), (4, "one\ttwo")]
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, runs string")
    found = df.select("doc_id", "runs", periodic_runs.periodic_runs("text").alias("r")).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["runs"], [tuple(x) for x in r["r"]["runs"]], r["r"]["collapsed"]) for r in found] == [
        (1, "kept", [(1, 8, 1)], "x no yes"), (2, "kept", [], ""), (3, "kept", [], ""),
        (4, "kept", [], "one two"), (4, "kept", [], "one two")]
    digest = queries.repeated_stretches(df).where("doc_id < 3").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in digest] == [
        (1, 1, 8, 1, 8000, sha256(b"1,8,1\n").hexdigest(), sha256(b"x no yes").hexdigest()),
        (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())]


# --- ranked search ------------------------------------------------------------------------

def brute_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in found]


def brute_search(documents, asked, most):
    held = [(i, Counter(brute_terms(t))) for i, t in documents]
    held = [(i, c) for i, c in held if c]
    number, total = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    result = []
    for query, text in asked:
        weights = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) for t in brute_terms(text)}
        scores = []
        for i, counts in held:
            damping = 50 + 50 * counts.total() * number // total
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * damping)) for t, w in weights.items())
            if score > 0 and i is not None:
                scores.append((-score, i))
        result += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(result)


def made_up_documents(number, seed=1):
    """Texts over 200 terms, some in nearly all of them and some rare."""
    pick = random.Random(seed)
    terms = [f"Térm{i}" for i in range(200)]
    weights = [1 / (1 + i) for i in range(200)]
    return [(i, "-".join(pick.choices(terms, weights, k=pick.randrange(1, 60)))) for i in range(number)]


def test_ranked_search(spark):
    documents = made_up_documents(400) + [(900, None), (901, " .. "), (902, "TéRM0 " * 5_000), (903, "Térm5"),
                                          (904, "Térm5"), (None, "Térm5")]
    asked = [(1, "térm0 Térm5 Térm7! térm150"), (2, None), (3, "unknown"), (4, "Térm0"), (4, "Térm0")]
    df = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, rank int").repartition(3)
    found = lexical_search.ranked_search(df, "doc_id", "text", spark.createDataFrame(asked, "item long, text string"),
                                         "item", "text", 20)
    assert found.columns == ["item", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_search(documents, sorted(set(asked), key=repr), 20)


def test_ranked_search_of_nothing(spark):
    none, one = spark.createDataFrame([], "id long, text string"), spark.createDataFrame([(1, "a")], "id long, text string")
    for documents, asked in ((none, one), (one, none), (none, none)):
        assert lexical_search.ranked_search(documents, "id", "text", asked, "id", "text", 5).count() == 0


@pytest.mark.parametrize("group,documents_per_block", [(16, 100), (64, 1 << 16)])
def test_skipping_loses_nothing(monkeypatch, group, documents_per_block):
    """Small groups and blocks, so that lists are skipped often: the same documents as without."""
    monkeypatch.setattr(lexical_search, "GROUP", group)
    documents = made_up_documents(1_000, seed=2)
    asked = [(q, f"Térm{q} Térm{3 * q} Térm{7 * q % 200} Térm0 Térm1 Térm{199 - q}") for q in range(30)]
    counts = [Counter(lexical_search.terms(t)) for _, t in documents]
    numbers = {t: i for i, t in enumerate(sorted({t for c in counts for t in c}))}
    holding = Counter(t for c in counts for t in c)
    best = {q: lexical_search._Best(10) for q, _ in asked}
    for first in range(0, len(documents), documents_per_block):
        some = counts[first:first + documents_per_block]
        block = lexical_search._Block(
            np.arange(first, first + len(some)), np.array([c.total() for c in some]),
            np.append(0, np.cumsum([len(c) for c in some])), np.array([numbers[t] for c in some for t in c]),
            np.array([n for c in some for n in c.values()]), len(documents), sum(c.total() for c in counts))
        for q, text in asked:
            wanted = sorted({t for t in lexical_search.terms(text)} & numbers.keys(), key=numbers.get)
            weights = [math.floor(1000 * math.log(2002 / (2 * holding[t] + 1))) for t in wanted]
            lexical_search._search(block, np.array([numbers[t] for t in wanted]), np.array(weights), best[q])
    found = [(q, rank, i, s) for q, b in best.items()
             for rank, (i, s) in enumerate(zip(b.documents.tolist(), b.scores.tolist()), 1)]
    assert sorted(found) == brute_search(documents, asked, 10)
