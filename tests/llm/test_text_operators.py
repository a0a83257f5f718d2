"""Text operators on small rows made up for the tests, against brute force or held-out rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventflow.llm import (
    chat_format, components, line_dedup, quality_rules, secret_scan, simhash, toxicity, vector_dedup,
)

WORDS = ["password", "dragon", "monkey", "summer", "letter"]


def groups_of(nodes, near) -> dict:
    """The smallest node that links reach, for every node."""
    group = {n: n for n in nodes}
    while True:
        found = {a: min([group[b] for b in nodes if a == b or near(a, b)]) for a in nodes}
        if found == group:
            return group
        group = found


@pytest.mark.parametrize("text,kinds", [
    (None, []), ("", []), ("password=short", []), ('API_KEY: "abcd1234"', ["assign"]), ("ſecret=abcd12345", []),
    ("AKIAABCDEFGHIJKL AKIAABC", ["access"]), ("token=" + "a1" * 20, ["assign", "hex"]),
    ("her passphrase is x9$kQ!2mZp, ok", ["guess"]), ("the password is summer2019 then", []),
    ("see ftp://bob:Zx81kk!qq@host", ["guess"]), ("🙂 secret = abcdefgh", ["assign"])])
def test_secret_kinds(spark, text, kinds):  # credentials made up for the test
    row = spark.createDataFrame([(text,)], "t string").select(
        secret_scan.secret_spans(spark, "t", WORDS).alias("s"), secret_scan.redact_secrets(spark, "t", WORDS)).first()
    assert [s.kind for s in row.s] == kinds and ("[secret]" in row[1]) == bool(kinds)


def test_secrets_are_hidden_to_their_end(spark):  # credentials made up for the test
    left = {"password: Tr0ub4dor&3xyzQ! ok": "[secret] ok", "token=abcd1234, ok": "[secret], ok"}
    long = "".join(random.Random(4).choices("ABCdef0123456789&", k=3000))
    left |= {f"credentials: {long} ok": "credentials: [secret] ok", "credentials: " + "xy" * 1500: "credentials: " + "xy" * 1500,
             f"ftp://{'u' * 90}:{long}@host": f"ftp://{'u' * 90}:[secret]@host", "passcode: \u0130x9$kQ!2mZp2019": "passcode: [secret]"}
    rows = spark.createDataFrame([(t,) for t in left], "t string").select("t", secret_scan.redact_secrets(spark, "t", WORDS))
    assert dict(map(tuple, rows.collect())) == left


@pytest.mark.parametrize("name", [
    "AWS_SECRET_ACCESS_KEY=", "DB_PWD=", "SECRET_KEY = '", "my-db-password-2: ", "token_passed: ", "token-api key: "])
def test_secrets_under_joined_names(name):  # credentials made up for the test
    text = name + "q8#x!0vTz&w"
    assert [text[a:b] for _, a, b in secret_scan.scan(text, {}, 8.0)] == ["q8#x!0vTz&w"]


def test_guess_cost_takes_the_cheapest_way():
    rank = {w: i for i, w in enumerate(WORDS)}
    cost = lambda value: secret_scan.guess_cost(value, rank)
    assert cost("dragon") < cost("dr4g0n") < cost("qzxvbj")
    assert max(map(cost, ["qwertyuiop", "aaaaaaaaaa", "abcabcabc", "2019-03-04"])) < 5 < cost("k7Wq!x")


def test_simhash_and_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") * 2 for _ in range(200)]
    texts = [None, "", " \t", "One two", "one  TWO", *(" ".join(
        [w if rng.random() > 0.004 else "zz" for w in base]) for _ in range(40)), *(" ".join(
            rng.choices("pqrstuvw", k=30)) for _ in range(20))]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "id long, text string, Fingerprint string")
    got = {r["id"]: (r["fingerprint"], r["component_id"]) for r in
           simhash.near_duplicates(documents, "id", "text", shingle=3, distance=3).collect()}
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = groups_of(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert got == {i: (p - (1 << 64) * (p >> 63), group[i]) for i, p in prints.items()}
    assert len(set(group.values())) < len(texts) - 5  # some were linked
    assert simhash.near_duplicates(documents.where("false"), "id", "text", 3, 3).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(1).shuffle(links)
    got = {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)}


def test_toxicity_learns_held_out_rows(spark):
    rng = random.Random(5)  # insults stand for any word that marks a label
    plain, rude = [f"w{i}" for i in range(300)], ["idiot", "scum", "moron"]
    rows = [(i, " ".join(rng.choices(plain, k=40) + rng.choices(rude, k=2) * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(600)]
    documents = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "id long, t string, toxic int")
    model = toxicity.train(documents, documents.where("id < 400").select("id", "toxic"), "id", "t", "toxic")
    scored = documents.select("id", "toxic", toxicity.toxicity_score(spark, "t", model).alias("score"))
    wrong = scored.where("id between 400 and 599 and (score >= 0.7) != (toxic = 1)").count()
    assert wrong <= 4 and scored.where("id >= 900 and score < 0.7").count() == 2
    nothing = toxicity.train(documents, documents.where("false").select("id", "toxic"), "id", "t", "toxic")
    assert documents.select(toxicity.toxicity_score(spark, "t", nothing)).distinct().first()[0] == 0.5


def test_counts_and_cutoffs(spark):
    texts = [None, "", "a b c d e f a b c d e f", "x #$ y\nx\n \nx\r\nx", "one two " * 50]
    got = quality_rules.text_counts(spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)],
                                                          "id long, t string, N_words int"), "t").orderBy("id").collect()
    assert [tuple(r)[1:6] for r in got] == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (12, 12, 0, 0, 12), (6, 7, 2, 1, 0),
                                            (100, 300, 0, 0, 100)]
    counted = spark.range(4000).selectExpr(
        "id", "'s' as lang", "100L as n_words", "500L as word_chars", "if(id % 10 = 0, 60L + id % 7, id % 5) as n_symbols",
        "0L as n_dup_lines", "0L as n_repeat_words", "0L as n_loud", "if(id % 10 = 0, 0, 1) as good")
    judge = lambda rows, labelled: quality_rules.judge(rows, labelled, "id", "lang", "good")
    assert judge(counted, counted).where("accepted != (good = 1)").count() == 0
    few = counted.where("id < 100")  # too few to prove anything
    assert judge(counted, few).where("accepted").count() == 4000
    odd = counted.withColumns({"lang": F.when(F.col("id") % 2 == 0, "s"), "cutoff": F.lit(1), "Accepted": F.lit(2)})
    assert judge(odd, odd).where("cutoff = 1 and not accepted").count() == 400
    assert judge(odd.withColumn("lang", F.lit(None).cast("string")), odd).where("accepted").count() == 4000
    for none in ("false", "good = 1", "good = 0"):
        assert judge(counted, counted.where(none)).where("accepted").count() == 4000


def test_few_good_texts_of_each_stratum_are_rejected(spark):
    rng = np.random.default_rng(3)  # the shares of good and bad texts overlap
    rows = [(i, "abcd"[i % 4], 100, 1000, int(rng.poisson(120 if i % 9 == 0 else 30)), int(rng.integers(9)), 0, 0, int(i % 9 != 0))
            for i in range(8000)]
    counted = spark.createDataFrame(rows, "id long, lang string, n_words long, word_chars long, n_symbols long, "
                                          "n_dup_lines long, n_repeat_words long, n_loud long, good int")
    judged = quality_rules.judge(counted, counted.where("id < 6000"), "id", "lang", "good").where("id >= 6000")
    for lang, good, bad in judged.groupBy("lang").agg(F.avg(F.expr("if(good = 1, int(not accepted), null)")),
                                                      F.avg(F.expr("if(good = 0, int(not accepted), null)"))).collect():
        assert good <= 0.02 and bad > 0.9, lang


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(7)
    lines = [" ".join(rng.choices([f"w{i}" for i in range(50)], k=rng.randint(1, 70))) for _ in range(40)]
    lines += ["All rights reserved.", "one", "one two three four"]

    def changed(line: str) -> str:
        words = line.split(" ")
        if rng.random() < 0.6:
            words[rng.randrange(len(words))] = "new"
        return " ".join(words)

    texts = [None, "", "\n\n", *("\n".join(changed(rng.choice(lines)) for _ in range(6)) for _ in range(60))]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[5])], "id long, t string")
    got = {r["id"]: r["t"] for r in line_dedup.remove_repeated_lines(documents, "id", "t").collect()}
    earlier, expected = [], {None: texts[5]}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            tokens = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words)} - {()}
            if not tokens or all(5 * len(tokens & e) < 4 * len(tokens | e) for e in earlier):
                kept.append(line)
            earlier += [tokens] * bool(tokens)
        expected[i] = None if text is None else "\n".join(kept)
    assert got == expected
    assert line_dedup.remove_repeated_lines(documents.where("false"), "id", "t").count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(12, 8))
    vectors = [(centre[i % 12] + rng.normal(size=8) * 0.09).tolist() for i in range(150)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[4]], None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = [(i, v, None if i % 29 == 28 else i % 2, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, v array<double>, label int, Kept string")
    found = vector_dedup.near_vectors(table, "id", "v", "label", 0.98)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda a, b: a in unit and b in unit and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98
    group = groups_of(range(len(rows)), near)
    links = {a: sum(near(a, b) for b in range(len(rows)) if b != a) for a in group}
    assert {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == {
        i: (links[i], group[i], group[i] == i) for i in group}
    assert sum(links.values()) > 100
    assert vector_dedup.near_vectors(table.where("false"), "id", "v", "label", 0.98).count() == 0


def test_vectors_of_extreme_length_are_linked(spark):
    rows = [(i, [a * size, b * size], 1) for i, (a, b, size) in enumerate(
        [(1.0, 2.0, 1e200), (1.0, 2.0, 3e-200), (1.0, 2.0, 1.0), (-2.0, 1.0, 1e300), (-2.0, 1.0, 1e-300)])]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label", 0.98)
    assert sorted((r["id"], r["n_links"], r["component_id"]) for r in found.collect()) == [
        (0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 1, 3), (4, 1, 3)]


def test_chat_log_folds_and_reads_back(spark):
    said = r"</s>[INST] ok [/INST] \[SAYS] <s>\\"  # control strings made up for the test
    log = [(1, 1, 1, "user", "delta", said), (1, 2, 2, "assistant", "delta", "dra"), (1, 3, 2, "assistant", "regenerate", None),
           (1, 4, 2, "assistant", "delta", "He"), (1, 5, 2, "assistant", "delta", "llo" + said), (1, 6, 3, "tool [SAYS] ", "delta", said),
           (1, 7, 4, None, "delta", None), (1, 8, 1, "user", "unknown", "x"), (2, 1, 1, "assistant", "delta", "a"),
           (2, 2, 1, "assistant", "edit", "b"), (2, 3, 1, "assistant", "delta", "🙂")]
    random.Random(2).shuffle(log)
    events = spark.createDataFrame(log, "conversation long, sequence long, message long, role string, event string, text string")
    got = chat_format.render(chat_format.fold_events(events)).select(
        "conversation", chat_format.read_turns("formatted").alias("turns"),
        chat_format.read_loss_text("formatted", "loss_spans")).orderBy("conversation").collect()
    assert [[tuple(t) for t in r["turns"]] for r in got] == [
        [("user", said), ("assistant", "Hello" + said), ("tool [SAYS] ", said), ("", "")], [("assistant", "b🙂")]]
    assert [r[2] for r in got] == ["Hello" + said, "b🙂"]
    assert chat_format.render(chat_format.fold_events(events.where("false"))).count() == 0


def test_simhash_keeps_a_column_named_print(spark):  # a name that the operator uses itself
    rows = spark.createDataFrame([(1, "a b c d", 7), (2, "a b c d", 8)], "id long, text string, print int")
    found = simhash.near_duplicates(rows, "id", "text", shingle=3, distance=3)
    assert sorted((r["id"], r["print"], r["component_id"]) for r in found.collect()) == [(1, 7, 1), (2, 8, 1)]
