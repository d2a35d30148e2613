"""Alignment of two tokenizers: which tokens of one stand where which tokens of the other do.

Both split the same bytes, so their tokens are two rows of intervals. All intervals are sorted
by start, and a running maximum of their ends coalesces those that overlap: a group closes where
a start reaches that maximum. Within a group, overlapping tokens are expanded into pairs. Pairs
that end together link an id of one vocabulary with an id of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.storage import stored, whole_texts
from lotline.operators.joins import broadcast_checked

SPACE_MARK = "▁"

# How byte-level vocabularies of this kind cut a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space characters in a row that the pattern above may not get through.
LONG_SPACE = 100_000

# Characters whose tokens are held at once; a longer text is held by itself.
BATCH_CHARS = 1 << 20


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes follow in order from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairTokenizer:
    """A byte-level vocabulary from a ``tokenizer.json``; special tokens are plain text to it."""

    def __init__(self, file: bytes):
        from tiktoken import Encoding

        self.file, self.long_space = file, re.compile(rf"\s{{{LONG_SPACE}}}")
        content, byte = json.loads(file), byte_characters()
        special = {token["id"] for token in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.raw = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.raw[i] = token
        self.encoding = Encoding("byte pairs", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a space in front."""
        return [self._slowly(text) if len(text) >= LONG_SPACE and self.long_space.search(text) else self.encoding.encode_ordinary(" " + text) for text in texts]

    def _slowly(self, text: str) -> list[int]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.file.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(" " + text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model, which puts a space in front of a text itself."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.raw = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Aligned:
    """The tokens of some texts in a row, A before B, and how they go together."""

    group: np.ndarray  # of each token of A, then of each of B
    overlap_a: np.ndarray  # token of A and token of B of each overlapping pair
    overlap_b: np.ndarray
    together: np.ndarray  # whether the two end together


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Aligned:
    """Aligns two rows of tokens, given by their sizes in bytes, that cover the same bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    starts_a, starts_b = ends_a - sizes_a, ends_b - sizes_b
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order[1:]] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    first, last = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a)
    n = last - first
    a = np.repeat(np.arange(len(sizes_a)), n)
    b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    return Aligned(group, a, b, ends_a[a] == ends_b[b])


def _written_ids(n_ids: int, marks: str) -> np.ndarray:
    """Each id in decimal with each of the marks after it, as rows of bytes filled up with zeros."""
    texts = np.array([f"{i}{mark}".encode() for mark in marks for i in range(n_ids)])
    return texts.view(np.uint8).reshape(len(texts), -1)


class _Aligner:
    def __init__(self, byte_pairs: bytes, pieces: bytes):
        self.a, self.b = BytePairTokenizer(byte_pairs), PieceTokenizer(pieces)
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t.raw]) for t in (self.a, self.b))
        # "1,2|3;" is a group: ids of A, a bar, ids of B, a semicolon.
        self.written_a, self.written_b = _written_ids(len(self.sizes_a), ",|"), _written_ids(len(self.sizes_b), ",;")

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for each text; none where either does not give the text's bytes again."""
        found = []
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            raw = (" " + text).encode("utf-8", "surrogatepass")
            same = text and all(b"".join(map(t.raw.__getitem__, ids)) == raw for t, ids in ((self.a, a), (self.b, b)))
            found.append((a, b) if same else ([], []))
        return [a for a, _ in found], [b for _, b in found]

    def _digests(self, ids_a: np.ndarray, ids_b: np.ndarray, group: np.ndarray, ends: np.ndarray) -> list[str]:
        """SHA-256 of the written groups of each text; ``ends``: tokens of both up to the end of each."""
        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        run = 2 * group + side
        order = np.argsort(run, kind="stable")
        last = np.append(run[order[1:]] != run[order[:-1]], True)[: len(order)]
        written = np.zeros((len(order), max(self.written_a.shape[1], self.written_b.shape[1])), np.uint8)
        for which, ids, table in ((0, ids_a, self.written_a), (1, ids_b, self.written_b)):
            at = np.flatnonzero(side[order] == which)
            written[at, : table.shape[1]] = table[ids + last[at] * (len(table) // 2)]
        filled = written != 0
        places = np.concatenate([[0], np.cumsum(filled.sum(1))])[np.concatenate([[0], ends])]
        text = written[filled].tobytes()
        return [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(places, places[1:])]

    def batch(self, texts: list[str]) -> list[pa.Array]:
        """Columns of ``aligned_texts`` but the id."""
        tokens_a, tokens_b = self._tokens(texts)
        n_a, n_b = (np.array([len(x) for x in t], np.int64) for t in (tokens_a, tokens_b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(t), np.int64, int(n.sum())) for t, n in ((tokens_a, n_a), (tokens_b, n_b)))
        found = align(self.sizes_a[ids_a], self.sizes_b[ids_b])
        text_of = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.zeros(len(texts), np.int64)
        closed = np.append(np.diff(found.group[: len(ids_a)]) > 0, True)[: len(ids_a)]
        np.add.at(n_groups, text_of[closed], 1)
        a, b = found.overlap_a[found.together], found.overlap_b[found.together]
        # Text, id of A and id of B as one number: equal links of a text are counted.
        wide_a, wide_b = len(self.sizes_a), len(self.sizes_b)
        links, counts = np.unique((text_of[a] * wide_a + ids_a[a]) * wide_b + ids_b[b], return_counts=True)
        offsets = pa.array(np.searchsorted(links // (wide_a * wide_b), np.arange(len(texts) + 1)), pa.int32())
        lists = [links // wide_b % wide_a, links % wide_b, counts]
        return [
            *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, np.bincount(text_of[a], minlength=len(texts)))),
            pa.array(self._digests(ids_a, ids_b, found.group, np.cumsum(n_a + n_b))),
            *(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in lists),
        ]


def _parts(texts: list[str]):
    """Bounds of runs of texts with about ``BATCH_CHARS`` characters."""
    begin = n_chars = 0
    for i, text in enumerate(texts):
        if n_chars and n_chars + len(text) > BATCH_CHARS:
            yield begin, i
            begin, n_chars = i, 0
        n_chars += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def aligned_texts(documents: DataFrame, byte_pair_file: str, piece_file: str) -> DataFrame:
    """How both tokenizers split each text: one row per row of ``documents``.

    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs that end
    together), ``groups_sha256`` (of the written groups), and the different links of the text:
    ``link_a``, ``link_b`` and how often each occurs, ``link_n``. NULL and empty texts, and those
    that either tokenizer does not give back byte by byte, have no tokens and an empty digest.
    """
    with open(byte_pair_file, "rb") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "link_a", "link_b", "link_n"]

    def run(batches):
        aligner = _Aligner(*files)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in _parts(texts):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), *aligner.batch(texts[i:j])], names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, link_a array<int>, link_b array<int>, link_n array<int>"
    return whole_texts(documents).mapInArrow(run, schema)


def token_alignment(documents: DataFrame, byte_pair_file: str, piece_file: str) -> DataFrame:
    """How well the vocabularies of two tokenizers match, text by text.

    The count of an id pair is the number of its links in all texts. To the columns
    :func:`aligned_texts` has for each text this adds ``n_best``, the links whose count no other
    pair with the same id of B exceeds, and ``count_sum``, the counts of all its links together.
    """
    texts = stored(aligned_texts(documents, byte_pair_file, piece_file).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = texts.select("row", F.inline(F.arrays_zip("link_a", "link_b", "link_n")))
    counts = stored(links.groupBy("link_a", "link_b").agg(F.sum("link_n").alias("count")), "link-counts")
    highest = counts.groupBy("link_b").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "link_b").select("link_a", "link_b", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = (
        links.join(broadcast_checked(rated), ["link_a", "link_b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("link_n"))).alias("n_best"), F.sum(F.col("link_n") * F.col("count")).alias("count_sum"))
    )
    zero = F.lit(0).cast("long")
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
