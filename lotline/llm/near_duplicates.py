"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles; the sketch of a document holds its smallest
``SKETCH_SIZE`` values. Inverted lists of retained values propose pairs, the sketch of the
pair's union estimates their likeness, and the full shingle sets confirm it.

A list of thousands of near copies is never paired up as it is. All its documents are first
compared with the most typical one, the hub. What sets the others apart from the hub then
tells which of them can still be alike.
"""

from __future__ import annotations

import hashlib
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.components import connected_components
from lotline.llm.storage import one_for_each_id, stored, whole_texts
from lotline.llm.words import shingle_set
from lotline.operators.joins import broadcast_checked

SKETCH_SIZE = 64

# Places of the parities that rule out unlike pairs before their sets are compared.
PARITY_BITS = 512

# Chance that a pair right at the threshold shares fewer sketch values than assumed.
MISS_CHANCE = 1e-8


def least_overlap(percent: int, size: int = SKETCH_SIZE) -> int:
    """Sketch values that two sets of the given likeness share, but for ``MISS_CHANCE``."""
    p, tail = percent / 100, 0.0
    for shared in range(size + 1):
        tail += comb(size, shared) * p**shared * (1 - p) ** (size - shared)
        if tail > MISS_CHANCE:
            return max(1, shared)
    return size


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *rows]))


def _sorted_set(text: str, shingle_words: int) -> np.ndarray:
    return np.sort(shingle_set(text, shingle_words).view(np.int64))


def sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (NULL without words), ``sketch`` per document."""

    def run(batches):
        for batch in batches:
            sets = [_sorted_set(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    _arrays([s[:SKETCH_SIZE] for s in sets]),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return whole_texts(documents).mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``PARITY_BITS`` places, as 64-bit values.

    Shingles that two sets share cancel out, so the places at which the sets differ are no
    more than the shingles that only one of them has.
    """
    odd = np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, its whole shingle set as hashes, and their :func:`parities`."""

    def run(batches):
        for batch in batches:
            sets = [_sorted_set(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _arrays(sets), _arrays([parities(s) for s in sets])], ["doc_id", "shingles", "parities"])

    return whole_texts(documents).mapInArrow(run, "doc_id long, shingles array<long>, parities array<long>")


def _least_apart(one: str, other: str) -> Column:
    """A lower bound for the shingles that only one of two sets has, from their parities."""
    return sum(F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(PARITY_BITS // 64))


def postings(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists ``value -> doc_id, n_shingles`` that every similar pair meets in.

    Two similar sets share at least ``need`` sketch values, so they also share one of the
    rarest ``size - need + 1`` values of each. Values that only one document retains take
    up such places without proposing anything, which leaves most documents with none, and
    keeps common passages out of the lists.
    """
    size = F.size("sketch")
    n = F.col("n_shingles")
    # A set smaller than the sketch is retained whole; only its partner may lose values.
    whole = F.ceil(n * percent / 100) - F.greatest(F.lit(0), F.ceil(n * 100 / percent) - SKETCH_SIZE)
    need = F.when(n > SKETCH_SIZE, least_overlap(percent)).otherwise(F.least(F.lit(least_overlap(percent)), F.greatest(F.lit(1), whole)))
    values = sets.select("doc_id", "n_shingles", size.alias("size"), need.alias("need"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    by_doc = Window.partitionBy("doc_id")
    return (
        values.join(shared, "value")
        .withColumn("place", F.row_number().over(by_doc.orderBy("n_docs", "value")))
        .withColumn("n_shared", F.count("*").over(by_doc))
        .where("place <= size - need + 1 - (size - n_shared)")
        .select("value", "doc_id", "n_shingles", "n_shared")
    )


def confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sketch = sets.select("doc_id", "sketch")
    near = (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(sketch.toDF("a", "sketch_a"), "a")
        .join(sketch.toDF("b", "sketch_b"), "b")
        .withColumn("least", F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE))
        .withColumn("shared", F.size(F.array_intersect("least", F.array_intersect("sketch_a", "sketch_b"))))
        .where(F.col("shared") >= F.when(F.size("least") == SKETCH_SIZE, least_overlap(percent)).otherwise(F.size("least") * percent / 100))
        .select("a", "b")
    )
    return (
        near.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .withColumn("both", F.size(F.array_intersect("set_a", "set_b")))
        .where(F.col("both") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("both")) * percent)
        .select("a", "b")
    )


def pairs_apart(spokes: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents with a common hub that may be similar and are not yet connected.

    Let X and Y be the symmetric differences of similar documents x and y from their hub.
    At least one of the two, say x, is not similar to the hub, or both were connected. As x
    is closer to y than to the hub, X covers more than half of Y. So y meets x in one of the
    rarest elements of Y, up to the middle, and x meets y in one of its own rarest, as few
    as its distance from y allows. Edits that no other document shares come first among
    these and propose nothing, which rules out most documents at once.
    """
    # Similar sets of a and b elements differ in at most ``alike * (a + b)``.
    alike = (100 - percent) / (100 + percent)
    spokes = spokes.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    still_open = spokes.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hub")
    n, n_apart, slack = F.col("n"), F.size("apart"), 1e-6
    reach = n * (100 - percent) / percent + slack
    half = F.ceil((n_apart + alike * (n - F.size("hub_set"))) / 2 - slack)
    apart = (
        spokes.join(still_open, "hub", "left_semi")
        .join(full.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
        .join(full.select("doc_id", F.col("shingles").alias("own_set")), "doc_id")
        .withColumn("n", F.size("own_set"))
        .withColumn("apart", F.array_union(F.array_except("own_set", "hub_set"), F.array_except("hub_set", "own_set")))
        .select(
            "hub", "doc_id", "component", "n", n_apart.alias("n_apart"),
            (n_apart > alike * (n + F.size("hub_set")) + slack).alias("far"),
            F.least(half, F.floor(reach) + 1).alias("few"),
            (F.floor(F.least(reach, (reach + n_apart - 1) / 2)) + 1).alias("many"),
            F.explode("apart").alias("shingle"),
        )
        .withColumn("value", F.xxhash64("hub", "shingle"))
        .drop("shingle")
    )
    apart = stored(apart, "differences")
    shared = apart.groupBy("value").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    by_doc = Window.partitionBy("hub", "doc_id")
    place = F.col("n_apart") - F.count("*").over(by_doc) + F.row_number().over(by_doc.orderBy("n_docs", "value"))
    lists = apart.join(shared, "value").withColumn("place", place).withColumn("first", F.col("place") <= F.col("few"))
    lists = lists.where("first or far and place <= many").select("value", "doc_id", "component", "n", "n_apart", "far", "first")
    lists = stored(lists.join(full.select("doc_id", "parities"), "doc_id"), "difference-lists")
    x, y = lists.where("far").alias("x"), lists.where("first").alias("y")
    most = alike * (F.col("x.n") + F.col("y.n")) + slack
    return (
        x.join(y, "value")
        .where("x.component <> y.component and (not y.far or x.first and x.doc_id < y.doc_id)")
        .where(F.greatest(F.abs(F.col("x.n") - F.col("y.n")), F.abs(F.col("x.n_apart") - F.col("y.n_apart"))) <= most)
        .where(_least_apart("x.parities", "y.parities") <= most)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def similar_links(texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents of ``sets``, which are all different.

    Every list is compared with its hub, the document that shares most values with others.
    Then the pairs that may be similar without being connected through a hub are compared.
    """
    lists = stored(postings(sets, percent), "lists")
    hubs = lists.groupBy("value").agg(F.max(F.struct("n_shared", "doc_id")).getField("doc_id").alias("hub"))
    spokes = stored(lists.join(hubs, "value").where("hub <> doc_id").select("hub", "doc_id").distinct(), "spokes")
    listed = spokes.select("doc_id").union(spokes.select("hub")).distinct()
    full = stored(full_sets(texts.join(broadcast_checked(listed), "doc_id", "left_semi"), shingle_words), "shingles")
    links = stored(confirmed(spokes.toDF("a", "b"), sets, full, percent), "hub-links")
    groups = connected_components(links).toDF("doc_id", "component")
    return links.union(stored(confirmed(pairs_apart(spokes, groups, full, percent), sets, full, percent), "other-links"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by word-shingle likeness of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself included) and
    ``kept`` (whether it is that document). A document with fewer words than a shingle has
    its word sequence as its only shingle; one without words, or a NULL text, has none, is
    linked with nothing and kept. Documents with equal sets are represented by the first
    of them, so groups of exact copies cost one comparison. Rows that repeat an id are one
    document with the greatest of their texts. Rows without an id are linked with nothing;
    each is kept, with a NULL ``component_id``.
    """
    texts = one_for_each_id(documents)
    every = stored(sketches(texts, shingle_words), "sketches")
    keyed = every.where("set_key is not null and doc_id is not null").select("set_key", "doc_id")
    first = keyed.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    owners = stored(keyed.join(first, "set_key").select("doc_id", "first_id"), "owners")
    different = stored(
        every.select("doc_id", "n_shingles", "sketch").join(owners.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi"),
        "sets",
    )
    groups = connected_components(similar_links(texts, different, shingle_words, percent)).toDF("first_id", "group_id")
    component = F.coalesce("group_id", "first_id", "doc_id")
    kept = F.isnull("doc_id") | (F.col("doc_id") == component)
    return (
        every.select("doc_id", "n_shingles")
        .join(owners, "doc_id", "left")
        .join(groups, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
    )
