"""Token operators against their reference libraries, exact round trips and lower bounds."""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm import byte_bpe, packing, token_files, word_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " \n\t ", "a", "Hello, it's 2024!", "é 힣 ßtraße İstanbul K", "日本語 🙂", "<|endoftext|> </s>",
         "x\x1cy\x85z", "a" * 20_000, "lorem ipsum, " * 3000, "!?" * 500, "Hello, it's 2024!",
         "Straße### ẞa%%% don't' the'' a<b> x</s> <unk> (é) K. naïve?!"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_word_tokens_equal_the_tokenizer(spark, texts):
    whole = Tokenizer.from_file(WORDS)
    whole.encode_special_tokens = True
    got = texts.select("doc_id", word_tokens.token_ids(spark, "text", WORDS, end_id=7)).collect()
    for i, ids in got:
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(TEXTS[i] or "", add_special_tokens=False).ids + [7]


def test_byte_bpe_equals_tiktoken_and_decodes(spark, texts):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = texts.select("doc_id", byte_bpe.byte_bpe_encode(spark, "text", RANKS).alias("ids"))
    got = ids.select("*", byte_bpe.byte_bpe_decode(spark, "ids", RANKS)).collect()
    for i, found, decoded in got:
        assert found == whole.encode_ordinary(TEXTS[i] or "") and decoded.decode() == (TEXTS[i] or "")


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    free, short = token_files.code_lengths(counts, 16), token_files.code_lengths(counts, 5)
    assert (counts * free).sum() == 363 and short.max() == 5 and (2.0 ** -short).sum() == 1
    assert token_files.code_lengths(np.array([9]), 4).tolist() == [1]


@pytest.mark.parametrize("rows", [[], [(None, [5]), (3, []), (1, [7] * 1000), (1, [7, 70_000]), (2, None)]])
def test_token_files_round_trip(spark, tmp_path, rows):
    as_bytes = [(k, None if i is None else np.array(i, "<u4").tobytes()) for k, i in rows]
    token_files.write_token_files(spark.createDataFrame(as_bytes, "k long, i binary"), f"{tmp_path}/f", "k", "i")
    got = sorted((tuple(r) for r in token_files.read_token_files(spark, f"{tmp_path}/f").collect()), key=lambda r: r[1])
    assert sorted((k is not None, k or 0, bytes(i)) for k, _, i in got) == sorted(
        (k is not None, k or 0, i or b"") for k, i in as_bytes)
    assert [r[0] for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k or 0))
    assert [r[1] for r in got] == np.cumsum([0, *(len(i) // 4 for _, _, i in got)])[:-1].tolist()


def test_short_ids_take_half_the_room_and_read_back_the_same(spark, tmp_path):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = spark.createDataFrame([(1, "Two words, twice: two words"), (2, None), (3, "x\x1cy " + "long" * 30)], "k long, text string")
    found = {}
    for kind in (word_tokens.ID_TYPE, word_tokens.SHORT_ID_TYPE):
        ids = texts.select("k", word_tokens.token_ids(spark, "text", path, end_id=1, id_type=kind).alias("i"))
        found[kind.itemsize, "bytes"] = [len(r.i) for r in ids.orderBy("k").collect()]
        token_files.write_token_files(ids, f"{tmp_path}/{kind.itemsize}", "k", "i", kind)
        found[kind.itemsize] = sorted(map(tuple, token_files.read_token_files(spark, f"{tmp_path}/{kind.itemsize}").collect()))
    assert found[2] == found[4] and [2 * n for n in found[2, "bytes"]] == found[4, "bytes"]


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """The least number of bins, by trying every placement."""
    best = [len(sizes)]

    def place(i: int, rooms: tuple[int, ...]) -> None:
        if len(rooms) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(rooms)
            return
        for r in {r for r in rooms if r >= sizes[i]}:
            left = list(rooms)
            left[left.index(r)] -= sizes[i]
            place(i + 1, tuple(sorted(left)))
        place(i + 1, tuple(sorted((*rooms, capacity - sizes[i]))))

    place(0, ())
    return best[0]


def test_plans_use_all_pieces_in_the_fewest_sequences():
    rng = np.random.default_rng(1)
    for capacity in (10, 20):
        for _ in range(30):
            sizes = rng.integers(1, capacity + 1, 9).tolist()
            plan = packing.plan_sequences(np.bincount(sizes, minlength=capacity + 1), capacity)
            used = [s for pattern, n in plan for s in pattern * n]
            assert sorted(used) == sorted(sizes) and all(sum(p) <= capacity for p, _ in plan)
            assert sum(n for _, n in plan) == fewest_bins(sorted(sizes, reverse=True), capacity)


@pytest.mark.parametrize("seed", range(4))
def test_sequences_cut_into_pieces_are_put_together_again(seed):
    rng, sizes = np.random.default_rng(seed), []
    for _ in range(30):
        cuts = np.sort(rng.choice(np.arange(1, 2048), 3, replace=False))
        sizes += np.diff([0, *cuts, 2048]).tolist()
    assert sum(n for _, n in packing.plan_sequences(np.bincount(sizes, minlength=2049), 2048)) == 30


def test_many_lengths_are_packed_without_a_long_search():
    # best-fit needs two sequences more than these pieces fill
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 1200, 30_000), minlength=2049)
    counts[308] += 3500
    plan = packing.plan_sequences(counts, 2048, most_steps=1)
    assert sum(n for _, n in plan) == packing.fewest_possible(counts, 2048)
    used = np.zeros_like(counts)
    for pattern, n in plan:
        assert sum(pattern) <= 2048
        np.add.at(used, list(pattern), n)
    assert (used == counts).all()


def test_a_search_ends_after_its_steps():
    rng, sizes = np.random.default_rng(0), []
    for _ in range(40):
        cuts = np.sort(rng.choice(np.arange(1, 2048), 2, replace=False))
        sizes += np.diff([0, *cuts, 2048]).tolist()
    counts, steps = np.bincount(sizes, minlength=2049), iter(range(50))
    list(packing.fillings(counts, 2047, steps))
    assert next(steps, None) is None
    assert sum(n for _, n in packing.plan_sequences(counts, 2048, most_steps=1000)) <= 41


def test_fillings_are_those_that_no_other_dominates():
    def dominated(filling, sizes, room):  # a piece left over takes the place of some pieces
        left = list((Counter(sizes) - Counter(filling)).elements())
        groups = [g for k in range(len(filling) + 1) for g in combinations(filling, k)]
        return any(sum(g) <= x and (len(g) != 1 or x > g[0]) and sum(filling) - sum(g) + x <= room for x in left for g in groups)

    rng = np.random.default_rng(4)
    for _ in range(60):
        room, sizes = 14, rng.integers(1, 16, 7).tolist()
        every = {tuple(sorted(c, reverse=True)) for k in range(8) for c in combinations(sizes, k) if sum(c) <= room}
        found = list(packing.fillings(np.bincount(sizes, minlength=17), room))
        assert sorted(found) == sorted(f for f in every if not dominated(f, sizes, room))
        assert [sum(f) for f in found] == sorted(map(sum, found), reverse=True)


def test_packed_pieces_lie_without_gaps(spark):
    rows = [(i, n, "x") for i, n in enumerate([8, 3, 3, 5, 2, 6, 1, 1, 4, 4, 4, 8])]
    pieces = spark.createDataFrame(rows, "id long, n int, Offset string").repartition(3)
    got = packing.pack(pieces, "n", 8)
    held = defaultdict(list)
    for _, n, sequence, offset in got.collect():
        held[sequence].append((offset, n))
    assert len(held) == 7 and got.columns == ["id", "n", "sequence_id", "offset"]
    for places in held.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
    assert packing.pack(pieces.where("false"), "n", 8).count() == 0


def test_only_long_documents_are_cut(spark):
    documents = spark.createDataFrame([(1, bytes(4 * 5)), (2, bytes(4 * 2)), (3, b""), (4, None)], "id long, ids binary")
    got = packing.cut_pieces(documents, "ids", 2).orderBy("id", "piece").select("id", "piece", "start", "length").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 2), (1, 1, 2, 2), (1, 2, 4, 1), (2, 0, 0, 2)]
