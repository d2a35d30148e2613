"""Hard negatives, neighbour search and token alignment against plain versions, on made-up rows."""

import hashlib
import os
import random
from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.llm.hard_negatives import hard_negatives, integer_products
from lotline.llm.token_alignment import BytePairTokenizer, PieceTokenizer, token_alignment
from lotline.llm.vantage_points import REACH, VantageTree, nearest_in_shard, nearest_neighbours

VECTORS = "vec_id long, label int, embedding array<float>, query_vec_id string, score int"


def vector_rows(seed, n, width=6):
    """Vectors with copies, ties, missing and broken values, and columns whose names clash."""
    rng = random.Random(seed)
    vector = lambda: [rng.choice([-1.0, -0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(width)]
    common = vector()
    rows = [(i, rng.randrange(3), common if rng.random() < 0.3 else vector()) for i in range(n)]
    odd = [[], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width, None, [0.5, 0.5]]
    rows += [(n + i, 1, v) for i, v in enumerate(odd)]
    rows += [(None, 1, vector()), (n + 20, None, vector()), (2**53 + 1, 2, vector()), (n + 21, 7, vector())]
    rows += [rows[0], rows[5]]
    return [(*row, "x", 1) for row in rows]


def usable(rows, zero=True):
    """One row per id of those that take part, with vectors filled up with zeros."""
    width = max(len(v) for _, _, v, *_ in rows if v)
    return {
        i: (label, v + [0.0] * (width - len(v)))
        for i, label, v, *_ in rows
        if i is not None and v and all(x is not None and isfinite(x) for x in v) and (zero or any(v))
    }


def plain_hard_negatives(rows, anchors):
    kept = {i: (label, [floor(256 * x) for x in v]) for i, (label, v) in usable(rows).items() if label is not None}
    found = []
    for a in filter(anchors, kept):
        scores = {i: sum(x * y for x, y in zip(kept[a][1], v)) for i, (_, v) in kept.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if kept[i][0] == kept[a][0]][:5]:
            hard = [i for i in ranked if kept[i][0] != kept[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(a, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(hard[:5])]
    return found


@pytest.mark.parametrize("n", [30, 400])
def test_hard_negatives_equal_a_plain_search(spark, n):
    rows = vector_rows(n, n)
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, got.collect())) == Counter(plain_hard_negatives(rows, lambda i: i % 10 == 0))


def test_products_of_large_whole_numbers_are_exact():
    big = np.array([[2.0**40, 3.0], [2.0**31, 2.0**31]])
    assert integer_products(big[1:], big[1:]).tolist() == [[2**63 - 1]]
    assert integer_products(np.array([[2.0**31, 1.0]]), np.array([[2.0**31, 1.0]])).tolist() == [[2**62 + 1]]


@pytest.mark.parametrize("n", [8, 500])
def test_exact_reach_finds_all_nearest_vectors(spark, n):
    rows = vector_rows(n + 1, n)
    kept = usable(rows, zero=False)
    got = nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0, reach=1.0)
    expected = []
    for q in (i for i in kept if i % 20 == 0):
        scores = {i: sum(x * y for x, y in zip(kept[q][1], v)) for i, (_, v) in kept.items() if i != q}
        nearest = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(nearest)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("spread, one_length", [(0.02, True), (10.0, True), (0.2, False)])
def test_default_reach_misses_few_neighbours(spread, one_length):
    """Clustered vectors and evenly spread ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    rows = centres[rng.integers(0, 40, 6000)] + spread * rng.normal(size=(6000, 32))
    if one_length:
        rows /= np.sqrt((rows**2).sum(1))[:, None]
    ids = np.arange(6000)
    tree = VantageTree(ids, rows)
    exact, found = (set(zip(*nearest_in_shard(tree, ids[:200], rows[:200], 20, r)[:2])) for r in (1.0, REACH))
    scores = rows[:200] @ rows.T
    scores[ids[:200], ids[:200]] = -np.inf
    assert exact == {(q, i) for q in range(200) for i in np.argsort(-scores[q])[:20]}
    assert len(exact & found) >= 0.95 * len(exact)


def test_vector_operators_on_no_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    assert nearest_neighbours(empty, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_texts():
    rng = random.Random(8)
    words = "the vehicle naïve 東京 straße <|endoftext|> it's 2024 a\tb ▁ 🚗 \x00 https://example.org".split(" ")
    texts = [None, "", " ", "\n\n", "a", "▁x", "word " * 3000]
    return texts + [" ".join(rng.choice(words[:9]) for _ in range(rng.randrange(1, 40))) for _ in range(60)] + words


def test_alignment_equals_a_plain_version(spark, tokenizer_files):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_files[0])
    tokenizer.encode_special_tokens = True
    raw_a, model = (kind(open(f, "rb").read()) for kind, f in zip((BytePairTokenizer, PieceTokenizer), tokenizer_files))
    texts = token_texts()
    rows, links = [], []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode([text or ""])[0]
        parts = [[t.raw[i] for i in ids] for t, ids in ((raw_a, a), (model, b))]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append((0, 0, 0, 0, "")), links.append([])
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        cuts, groups, begin = sorted(set(ends[0]) & set(ends[1])), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, end) if begin < e <= cut) for ids, end in zip((a, b), ends)))
            begin = cut
        own = [(a[ends[0].index(cut)], b[ends[1].index(cut)]) for cut in cuts]
        rows.append((len(a), len(b), len(cuts), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest())), links.append(own)
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = [
        (i, *row[:4], sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own), row[4])
        for i, (row, own) in enumerate(zip(rows, links))
    ]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, link_a int")
    assert sorted(map(tuple, token_alignment(documents, *tokenizer_files).collect())) == expected


def test_alignment_of_long_white_space_repeated_rows_and_missing_ids(spark, tokenizer_files):
    rows = [(2**53 + 1, "two words"), (2**53 + 1, "two words"), (None, "two words"), (1, "x" + " " * 1_000_000 + "y")]
    got = token_alignment(spark.createDataFrame(rows, "doc_id long, text string"), *tokenizer_files).collect()
    assert sorted((r.doc_id or 0, r.n_groups > 0) for r in got) == [(0, True), (1, True), (2**53 + 1, True), (2**53 + 1, True)]
    assert token_alignment(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files).count() == 0
