"""A convolutional text classifier for toxicity.

Words become sums of hashed embeddings (of the word and of its beginnings, so inflected
forms share a part); filters of several widths slide over them, and the largest response
of each filter enters a logistic score. All labelled documents train it: Spark deals them out
into shards, each shard takes its steps from the same weights, and their changes are averaged
after every round. Scoring runs on every document inside Spark tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.storage import mapped_frames, stored
from lotline.llm.words import LOWER_ASCII, beginnings_hashed, blocks, word_spans
from lotline.operators.joins import broadcast_checked

# Labelled documents in a shard, about.
SHARD_DOCUMENTS = 4096

# Documents that a shard at least looks at in a round; small ones are gone through several times.
LEAST_LOOKS = 1500

# A power of two.
BUCKETS = 1 << 15

BEGINNINGS = (3, 4, 5, 6)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
ROUNDS = 2
BATCH = 32

# Thresholds are set on scores that no document took part in: each half by a model of the other.
FOLDS = 2

# Changes of weights are added up as whole multiples of this, so their order does not matter.
UNIT = 2.0**-30

# Steps in which scores are told apart for thresholds, for each unit of log-odds.
STEPS = 20

# Anything but ASCII letters and digits and non-ASCII characters ends a token.
BREAKS = np.ones(256, dtype=bool)
BREAKS[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = False
BREAKS[128:] = False


def token_rows(text: str) -> np.ndarray:
    """Embedding rows of each token: one for the token and one for each of its beginnings."""
    parts = []
    for block in blocks(text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII)):
        data = np.frombuffer(block, np.uint8)
        starts, ends = word_spans(data, BREAKS)
        whole, *begun = beginnings_hashed(data, starts, ends, BEGINNINGS)
        hashes = [whole, *(h + np.uint64(n) for n, h in zip(BEGINNINGS, begun))]
        parts.append(np.stack(hashes, axis=1) & np.uint64(BUCKETS - 1))
    return np.concatenate(parts).astype(np.int32)


def first_weights(seed: int = 7) -> np.ndarray:
    """Small random weights: rows of the embedding, then the filters, the output and its bias."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(0, 0.1, BUCKETS * DIMENSIONS)]
    parts += [rng.normal(0, 0.3, width * DIMENSIONS * FILTERS) for width in WIDTHS]
    parts += [rng.normal(0, 0.3, len(WIDTHS) * FILTERS), np.zeros(DIMENSIONS)]
    return np.concatenate(parts).astype(np.float32).reshape(-1, DIMENSIONS)


class ConvolutionModel:
    """Hashed embeddings, filters over 1 to 3 words, max pooling and a logistic output."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.embedding = self.weights[:BUCKETS]
        self.dense = self.weights[BUCKETS:].reshape(-1)
        self.filters, self.output, self.bias = self.parts(self.dense)

    @staticmethod
    def parts(dense: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Views of the filters, the output and the bias."""
        ends = np.cumsum([*(width * DIMENSIONS * FILTERS for width in WIDTHS), len(WIDTHS) * FILTERS])
        *filters, output, rest = np.split(dense, ends)
        return [f.reshape(width, DIMENSIONS, FILTERS) for width, f in zip(WIDTHS, filters)], output, rest[:1]

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter (at least 0), the word where it starts, and all words."""
        words = np.zeros((len(rows) + max(WIDTHS) - 1, DIMENSIONS), np.float32)
        for column in rows.T:
            words[: len(rows)] += self.embedding[column]
        best, at = [], []
        n = len(rows)
        for width, taps in zip(WIDTHS, self.filters):
            values = sum(words[i : i + n] @ taps[i] for i in range(width))
            where = values.argmax(axis=0)
            best.append(values[where, np.arange(FILTERS)])
            at.append(where)
        return np.maximum(np.concatenate(best), 0), np.concatenate(at), words

    def score(self, rows: np.ndarray) -> float:
        """Likelihood of the label 1; a text without tokens has that of no response."""
        pooled = self.responses(rows)[0] if len(rows) else 0 * self.output
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias[0], -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, share: float, rate: float, seed: int = 7) -> "ConvolutionModel":
        """Adagrad steps on the log loss; both classes weigh alike when ``share`` has the label 1."""
        rng = np.random.default_rng(seed)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        seen, seen_dense = np.full_like(self.embedding, 1e-3), np.full_like(self.dense, 1e-3)
        for _ in range(max(1, -(-LEAST_LOOKS // max(1, len(texts))))):
            order = rng.permutation(len(texts))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                d_dense = np.zeros_like(self.dense)
                d_filters, d_output, d_bias = self.parts(d_dense)
                touched, d_rows = [], []
                for k in batch:
                    rows = texts[k]
                    if not len(rows):
                        continue
                    pooled, at, words = self.responses(rows)
                    z = np.clip(pooled @ self.output + self.bias[0], -30, 30)
                    error = weight[k] * (1 / (1 + np.exp(-z)) - labels[k]) / len(batch)
                    d_output += error * pooled
                    d_bias += error
                    back = error * self.output * (pooled > 0)
                    for w, width in enumerate(WIDTHS):
                        own = slice(w * FILTERS, (w + 1) * FILTERS)
                        for i in range(width):
                            place = at[own] + i
                            d_filters[w][i] += (back[own, None] * words[place]).T
                            inside = (place < len(rows)) & (back[own] != 0)
                            touched.append(rows[place[inside]])
                            d_rows.append((back[own] * self.filters[w][i]).T[inside])
                if touched:
                    rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
                    d_rows = np.repeat(np.concatenate(d_rows), 1 + len(BEGINNINGS), axis=0)
                    step = np.stack([np.bincount(inverse.reshape(-1), d, len(rows)) for d in d_rows.T], axis=1).astype(np.float32)
                    seen[rows] += step**2
                    self.embedding[rows] -= rate * step / np.sqrt(seen[rows])
                seen_dense += d_dense**2
                self.dense -= rate * d_dense / np.sqrt(seen_dense)
        return self


def language_thresholds(scores: DataFrame, least: int = 50) -> dict[str, float]:
    """Score from which a document of each language is rejected, from ``lang, toxic, score``.

    The threshold with the best F1 among all documents of the language, midway between the
    scores around it; at least 0.5. Scores count in steps of log-odds. A language with fewer than ``least`` such
    documents, or with one class only, goes by 0.5, as any other language does.
    """
    log_odds = F.ln(F.col("score") / (1 - F.col("score")))
    step = F.greatest(F.lit(0), F.floor(log_odds * STEPS) + 1).cast("int").alias("step")
    counts = scores.where("lang is not null").groupBy("lang", step).agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
    # One row for each language and step.
    of_lang = Window.partitionBy("lang")
    downwards = of_lang.orderBy(F.desc("step"))
    rejected = counts.select(
        "lang",
        "step",
        F.coalesce(F.lead("step").over(downwards), F.lit(0)).alias("below"),
        F.sum("hits").over(downwards).alias("hits"),
        F.sum("n").over(downwards).alias("n"),
        F.sum("hits").over(of_lang).alias("all_hits"),
        F.sum("n").over(of_lang).alias("all_n"),
    )
    usable = rejected.where((F.col("all_n") >= least) & (F.col("all_hits") > 0) & (F.col("all_hits") < F.col("all_n")) & (F.col("step") > 0))
    f1 = 2 * F.col("hits") / (F.col("n") + F.col("all_hits"))
    best = usable.groupBy("lang").agg(F.max(F.struct(f1.alias("f1"), "step", "below")).alias("best")).select("lang", "best.*")
    return {r.lang: float(1 / (1 + np.exp(-(r.step - 1 + r.below) / 2 / STEPS))) for r in best.collect()}


def _fold() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")


def _round(shards: DataFrame, models: list[np.ndarray], share: float, rate: float) -> list[np.ndarray]:
    """The weights of each model after all shards took their steps from ``models``.

    The first model learns from every document, each other one from those outside its fold. A
    weight moves by the mean change of the shards that changed it.
    """

    def steps(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        rows, labels, fold = [token_rows(t) for t in group["text"]], group["toxic"].to_numpy(np.float64), group["fold"].to_numpy()
        found = []
        for k, weights in enumerate(models):
            own = np.flatnonzero(fold != k - 1)
            change = ConvolutionModel(weights).fit([rows[i] for i in own], labels[own], share, rate).weights - weights
            at = np.flatnonzero(change.any(axis=1))
            whole = np.rint(change[at] / UNIT).astype(np.int64)
            found.append(pd.DataFrame({"model": k, "place": at, **{f"d{i}": whole[:, i] for i in range(DIMENSIONS)}}))
        return pd.concat(found)

    columns = [f"d{i}" for i in range(DIMENSIONS)]
    changes = shards.groupBy("shard").applyInPandas(steps, "model int, place int, " + ", ".join(f"{c} long" for c in columns))
    sums = changes.groupBy("model", "place").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in columns))
    # At most one row for each row of weights.
    sums = sums.toPandas()
    out = [weights.copy() for weights in models]
    for k, own in sums.groupby("model"):
        out[k][own["place"]] += (own[columns].to_numpy(np.float64) * UNIT / own[["n"]].to_numpy()).astype(np.float32)
    return out


def train(documents: DataFrame, labels: DataFrame) -> tuple[ConvolutionModel | None, dict[str, float]]:
    """The model and the threshold of each language, from all labelled documents.

    Every labelled document trains the model. Each also counts for the threshold of its
    language, with its score from a model that learned from the other half of the documents.
    Without both labels there is nothing to learn and the model is None.
    """
    marked = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    known = stored(named.join(broadcast_checked(marked), "doc_id").withColumn("fold", _fold()), "labelled-texts")
    n, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return None, {}
    shards = known.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(-(-n // SHARD_DOCUMENTS))))
    models = [first_weights()] * (1 + FOLDS)
    for k in range(ROUNDS):
        models = _round(shards, models, n_toxic / n, 0.1 / (1 + k))

    def run(batches):
        others = [ConvolutionModel(weights) for weights in models[1:]]
        for batch in batches:
            scores = [others[fold].score(token_rows(t)) for t, fold in zip(batch["text"], batch["fold"])]
            yield pd.DataFrame({"lang": batch["lang"], "toxic": batch["toxic"], "score": np.array(scores, dtype=np.float64)})

    return ConvolutionModel(models[0]), language_thresholds(mapped_frames(known, run, "lang string, toxic int, score double"))


def toxicity(documents: DataFrame, labels: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (0 to 1), ``threshold`` and ``toxic`` of each document.

    The score depends on the text alone. ``toxic`` says whether it reaches the threshold of
    the document's language. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some
    documents; their texts come from ``training``, or from ``documents`` if that is not
    given. NULL and empty texts get the score of a text without tokens. Without labels of
    both kinds every score is 0. One row per row.
    """
    model, thresholds = train(documents if training is None else training, labels)

    def run(batches):
        for batch in batches:
            scores = np.array([model.score(token_rows(t)) if model else 0.0 for t in batch["text"]], dtype=np.float64)
            limits = np.array([thresholds.get(x, 0.5) for x in batch["lang"]], dtype=np.float64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores, "threshold": limits, "toxic": scores >= limits})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return mapped_frames(texts, run, "doc_id long, lang string, score double, threshold double, toxic boolean")
