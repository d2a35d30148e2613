"""A quality classifier learned without labels.

Overlapping heuristics vote on each text. Expectation-maximisation estimates how reliable
each of them is from how they agree, and what they say together becomes the label that a
hashed linear scorer learns. The scorer then rates every text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.repetition import SYMBOLS, repeated_words
from lotline.llm.storage import mapped_frames, stored, whole_texts
from lotline.llm.words import blocks, mixed, spans_hashed, word_spans

# Texts of each likely class that the scorer learns from.
MOST_PER_CLASS = 3000

BUCKETS = 1 << 16
EPOCHS = 20

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LOWER = np.zeros(256, bool)
LOWER[97:123] = True
LOWER[128:] = True

LABELLERS = ("capitals", "symbols", "exclamation", "repetition", "variety", "sentences", "wordless")


def text_votes_and_features(text: str) -> tuple[str, np.ndarray]:
    """Votes (``+`` good, ``-`` bad, ``0`` none) and hashed features of a text."""
    hashes, shapes, n_upper, n_lower, n_symbols, n_marks, n_stops = [], [], 0, 0, 0, 0, 0
    for block in blocks(text.encode("utf-8", "surrogatepass")):
        data = np.frombuffer(block, np.uint8)
        starts, ends = word_spans(data)
        hashes.append(spans_hashed(data, starts, ends))
        if len(starts):
            first, last = data[starts], data[ends - 1]
            kind = UPPER[first] * 1 + LOWER[first] * 2 + UPPER[last] * 4 + LOWER[last] * 8 + (last == 46) * 16 + (last == 33) * 32
            shapes.append(kind)
        n_upper, n_lower = n_upper + int(UPPER[data].sum()), n_lower + int(LOWER[data].sum())
        n_symbols, n_marks, n_stops = n_symbols + int(SYMBOLS[data].sum()), n_marks + int((data == 33).sum()), n_stops + int((data == 46).sum())
    words = np.concatenate(hashes)
    n = len(words)
    if not n:
        return "0" * len(LABELLERS), np.empty(0, np.uint16)
    repeated = repeated_words(words, 3).mean()
    variety = len(np.unique(words)) / n
    form = np.concatenate(shapes).astype(np.uint64)
    votes = [
        "-" if n_upper > 0.5 * (n_upper + n_lower) else "+",
        "-" if n_symbols > 0.1 * n else "+",
        "-" if n_marks > 0.2 * n else "+",
        "0" if n < 20 else "-" if repeated > 0.3 else "+",
        "0" if not 20 <= n <= 2000 else "-" if variety < 0.3 else "+",
        "0" if n < 20 else "-" if n_stops < n / 100 else "+",
        "-" if (form & np.uint64(15) == 0).mean() > 0.2 else "+",
    ]
    # Word forms and neighbouring pairs of forms carry over to texts with other words.
    levels = np.array([1000 + int(repeated * 10), 2000 + int(variety * 10)], np.uint64)
    features = np.concatenate([words, mixed(form + np.uint64(1)), mixed(form[1:] * np.uint64(64) + form[:-1] + np.uint64(4096)), np.repeat(mixed(levels), n)])
    return "".join(votes), (features % np.uint64(BUCKETS)).astype(np.uint16)


def pattern_posteriors(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Chance that a text with each vote pattern is good, by expectation-maximisation.

    Labellers are taken as independent given the class. The start takes any vote against a
    text at its word; patterns without votes get the overall share of good texts.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], float)
    votes = np.array([[{"+": 1, "-": 0, "0": -1}[v] for v in p] for p in patterns])
    good = np.where((votes == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        share = float((n * good).sum() / n.sum())
        odds = np.full(len(patterns), np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
        for k in range(votes.shape[1]):
            voted = votes[:, k] >= 0
            plus = votes[:, k] == 1
            p_good = ((n * good)[plus].sum() + 1) / ((n * good)[voted].sum() + 2)
            p_bad = ((n * (1 - good))[plus].sum() + 1) / ((n * (1 - good))[voted].sum() + 2)
            odds += np.where(plus, np.log(p_good / p_bad), np.where(voted, np.log((1 - p_good) / (1 - p_bad)), 0.0))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist()))


def fit_scorer(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer on mean hashed features, by Adagrad."""
    weights, seen, bias, seen_bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6), 0.0, 1e-6
    counted = [np.unique(f, return_counts=True) for f in features]
    counted = [(at, n / max(n.sum(), 1)) for at, n in counted]
    rng = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(counted)):
            at, share = counted[k]
            error = 1 / (1 + np.exp(-np.clip(weights[at] @ share + bias, -30, 30))) - labels[k]
            step = error * share
            seen[at] += step**2
            weights[at] -= 0.3 * step / np.sqrt(seen[at])
            seen_bias += error**2
            bias -= 0.3 * error / np.sqrt(seen_bias)
    return weights.astype(np.float32), float(bias)


def text_quality(documents: DataFrame, most_per_class: int = MOST_PER_CLASS) -> DataFrame:
    """``doc_id``, ``votes``, ``posterior`` and ``score`` of each document, both 0 to 1.

    ``posterior`` is what the votes say together, ``score`` what the linear scorer makes of
    the text; higher is better. All documents count in estimating the labellers; the scorer
    learns from at most ``most_per_class`` documents that the votes take for good and as
    many that they take for bad, those with the least hashed ``doc_id``. NULL and empty texts
    score 0. One row per row.
    """
    texts = whole_texts(documents)

    def vote(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": [text_votes_and_features(t)[0] for t in batch["text"]]})

    voted = stored(mapped_frames(texts, vote, "doc_id long, votes string"), "votes")
    # At most three votes of each labeller: a bounded number of patterns.
    posteriors = pattern_posteriors({r.votes: r.n for r in voted.groupBy("votes").agg(F.count("*").alias("n")).collect()})
    good = [p for p, chance in posteriors.items() if chance >= 0.5]
    order = F.xxhash64("doc_id", F.lit("scorer"))
    sample = voted.where(F.col("votes").isin(good)).orderBy(order).limit(most_per_class)
    sample = sample.union(voted.where(~F.col("votes").isin(good)).orderBy(order).limit(most_per_class))

    def featured(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": batch["votes"], "features": [text_votes_and_features(t)[1].tobytes() for t in batch["text"]]})

    rows = mapped_frames(texts.join(F.broadcast(sample), "doc_id"), featured, "doc_id long, votes string, features binary").collect()
    rows = sorted(rows, key=lambda r: r.doc_id)
    weights, bias = fit_scorer([np.frombuffer(r.features, np.uint16) for r in rows], np.array([posteriors[r.votes] for r in rows]))

    def score(batches):
        for batch in batches:
            votes, scores = [], []
            for text in batch["text"]:
                own, features = text_votes_and_features(text)
                votes.append(own)
                scores.append(1 / (1 + np.exp(-np.clip(float(weights[features].mean(dtype=np.float64)) + bias, -30, 30))) if len(features) else 0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": votes, "posterior": [posteriors[v] if v.strip("0") else 0.0 for v in votes], "score": scores})

    return mapped_frames(texts, score, "doc_id long, votes string, posterior double, score double")
