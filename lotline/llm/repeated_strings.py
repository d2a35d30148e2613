"""Removal of long byte strings that the corpus already held.

Every string of ``length`` bytes has one anchor: the short string in it with the least
hash. Equal strings have equal anchors, so only places with a common anchor are compared:
first by the hash of the whole stretch that an anchor stands for, then, where stretches
differ, by sorting the suffixes in them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.storage import stored, whole_texts
from lotline.llm.suffix_order import deep_shallow_order
from lotline.llm.words import _BASE, _BYTE_VALUES, mixed
from lotline.operators.joins import broadcast_checked

ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


def _all_powers(base: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES + 4096, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def anchors(text: bytes, length: int, powers: np.ndarray, inverse: np.ndarray):
    """For each stretch of string starts with a common anchor: anchor hash, hash of the
    stretch's bytes, first start, and the number of starts after it."""
    for begin in range(0, max(len(text) - length + 1, 0), BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)[begin : begin + BLOCK_BYTES + length - 1]
        values = _BYTE_VALUES[data]
        grams, n = values, 1
        while n < ANCHOR_BYTES:
            grams = grams[:-n] * powers[n] + grams[n:]
            n *= 2
        grams = mixed(grams)
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        reach, n = length - ANCHOR_BYTES + 1, 1
        while 2 * n <= reach:
            least = np.minimum(least[:-n], least[n:])
            n *= 2
        if reach > n:
            least = np.minimum(least[: n - reach], least[reach - n :])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.concatenate([first[1:], [len(place)]]) - 1
        sums = np.concatenate([[0], np.cumsum(values * powers[: len(values)], dtype=np.uint64)]).astype(np.uint64)
        stretch = (sums[last + length] - sums[first]) * inverse[first]
        lead = (place[first] - first).astype(np.uint64)
        yield grams[place[first]], mixed(stretch + lead * _BASE + (last - first).astype(np.uint64)), first + begin, last - first


def _anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, stretch, doc_id, first, more`` for every stretch of every text."""

    def run(batches):
        powers, inverse = _all_powers(int(_BASE)), _all_powers(pow(int(_BASE), -1, 1 << 64))
        for batch in batches:
            for slice_ in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found, ids = [], []
                for doc_id, text in zip(slice_.column("doc_id").to_pylist(), slice_.column("text").to_pylist()):
                    for part in anchors(text.encode("utf-8", "surrogatepass"), length, powers, inverse):
                        found.append(part)
                        ids.append(np.full(len(part[0]), doc_id, np.int64))
                if found:
                    anchor, stretch, first, more = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(np.concatenate(ids)), pa.array(first), pa.array(more.astype(np.int32))],
                        ["anchor", "stretch", "doc_id", "first", "more"],
                    )

    return texts.mapInArrow(run, "anchor long, stretch long, doc_id long, first long, more int")


def _later_starts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of bytes covered by strings that also start earlier among these stretches."""
    pieces = [np.frombuffer(x, np.uint8) for x in rows["piece"]]
    sizes = np.array([len(x) for x in pieces])
    offsets = np.cumsum(sizes) - sizes
    n_starts = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), n_starts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
    order, same = deep_shallow_order(np.concatenate(pieces), offsets[owner] + within, length)
    doc, start = rows["doc_id"].to_numpy()[owner[order]], (rows["first"].to_numpy()[owner] + within)[order]
    by_age = np.lexsort((start, doc, same))
    same, doc, start = same[by_age], doc[by_age], start[by_age]
    later = np.concatenate([[False], same[1:] == same[:-1]])
    doc, start = doc[later], start[later]
    by_place = np.lexsort((start, doc))
    doc, start = doc[by_place], start[by_place]
    if not len(doc):
        return pd.DataFrame({"doc_id": doc, "begin": start, "end": start})
    opens = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])
    closes = np.concatenate([opens[1:], [True]])
    return pd.DataFrame({"doc_id": doc[opens], "begin": start[opens], "end": start[closes] + length})


def _compare_stretches(pieces: DataFrame, length: int) -> DataFrame:
    """The ranges found by sorting the stretches of each anchor; whole anchors at a time."""

    def run(batches):
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            done = rows["anchor"].to_numpy() != rows["anchor"].iloc[-1] if len(rows) else np.empty(0, bool)
            held = rows[~done]
            if done.any():
                yield _later_starts(rows[done], length)
        if held is not None and len(held):
            yield _later_starts(held, length)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(run, "doc_id long, begin long, end long")


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, begin, end`` of bytes in strings that start earlier too; ranges may overlap."""
    by_anchor, by_stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    shared = (
        _anchor_table(texts, length)
        .withColumn("unlike", F.min("stretch").over(by_anchor) < F.max("stretch").over(by_anchor))
        .withColumn("age", F.row_number().over(by_stretch.orderBy("doc_id", "first")))
        .where("unlike or age > 1")
    )
    shared = stored(shared, "anchors")
    copies = shared.where("age > 1").select("doc_id", F.col("first").alias("begin"), (F.col("first") + F.col("more") + length).alias("end"))
    unlike = shared.where("age = 1")
    wanted = texts.join(broadcast_checked(unlike.select("doc_id").distinct()), "doc_id", "left_semi")
    wanted = wanted.select("doc_id", F.encode("text", "UTF-8").alias("bytes"))
    piece = F.substring("bytes", (F.col("first") + 1).cast("int"), F.col("more") + length)
    pieces = unlike.join(wanted, "doc_id").select("anchor", "doc_id", "first", piece.alias("piece"))
    return copies.union(_compare_stretches(pieces, length))


def repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Texts without the bytes of ``length``-byte strings that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same
    one; occurrences may overlap, and no string crosses documents. Strings are judged on
    the input. Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes joined, as
    binary, since a cut may fall inside a character), ``n_removed`` and ``n_spans`` (maximal
    removed ranges) for each document. NULL counts as empty. ``doc_id`` names a document.
    """
    texts = whole_texts(documents)
    digests = stored(texts.select("doc_id", F.unhex(F.md5("text")).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    again = digests.where(F.col("n_bytes") >= length).join(first, "digest").where("doc_id > first_id").select("doc_id")
    again = stored(again, "copies")
    different = texts.join(broadcast_checked(again), "doc_id", "left_anti")
    ranges = repeated_ranges(different, length).groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    ranges = stored(ranges, "ranges")

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text, begins, ends in batch.itertuples(index=False):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, np.asarray(begins), 1)
                np.add.at(depth, np.asarray(ends), -1)
                removed = np.cumsum(depth)[:-1] > 0
                n_spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                rows.append((doc_id, len(data), data[~removed].tobytes(), int(removed.sum()), n_spans))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    marked = broadcast_checked(ranges.select("doc_id"))
    cut = different.join(marked, "doc_id", "left_semi").join(ranges, "doc_id").mapInPandas(
        run, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long"
    )
    size = F.octet_length("text").cast("long")
    none = F.lit(0).cast("long")
    whole = different.join(marked, "doc_id", "left_anti").select("doc_id", size.alias("n_bytes"), F.encode("text", "UTF-8").alias("kept"), none.alias("n_removed"), none.alias("n_spans"))
    gone = digests.join(again, "doc_id").select("doc_id", "n_bytes", F.encode(F.lit(""), "UTF-8").alias("kept"), F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"))
    return cut.union(whole).union(gone)
