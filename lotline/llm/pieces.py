"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary
search for every vocabulary piece gives the range of suffixes that begin with it, and so all
its occurrences: edges from where a piece starts to where it ends. Sorted by position, the
edges are relaxed from left to right. For a byte-pair vocabulary exactly one edge fits at
each position: the one that merging, in order of score, would not have crossed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotline.llm.storage import whole_texts

SPACE_MARK = "▁"

# Characters of distinct words indexed at once, and characters of texts whose results are held at once.
INDEX_CHARS = 1 << 19
BATCH_CHARS = 1 << 23

NEVER = np.int64(1) << 40


class Vocabulary:
    """Pieces of a byte-pair model with byte fallback, and how merging builds each of them."""

    def __init__(self, pieces: list[str], scores: list[float], plain: list[bool], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, np.array(byte_ids)
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.raw = [p.replace(SPACE_MARK, " ").encode() if plain[i] else b"" for i, p in enumerate(pieces)]
        for value, i in enumerate(byte_ids):
            self.raw[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        self.unknown = len(pieces)
        order = sorted((i for p, i in self.ids.items() if len(p) > 1), key=lambda i: -scores[i])
        self.rank = np.zeros(len(pieces) + 1, np.int64)
        for place, i in enumerate(order):
            same = place and scores[i] == scores[order[place - 1]]
            self.rank[i] = self.rank[order[place - 1]] if same else place + 1
        # Both parts of a piece just before its last merge; single characters have none.
        self.left, self.right = np.full(len(pieces) + 1, -1), np.full(len(pieces) + 1, -1)
        self.whole = np.zeros(len(pieces) + 1, bool)
        self.whole[-1] = True
        pairs = []
        for piece, i in self.ids.items():
            parts, last = self.merged(piece)
            self.whole[i] = parts == [i]
            if last and self.whole[i]:
                self.left[i], self.right[i] = last
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs.append((a * (self.unknown + 1) + b, self.rank[i]))
        pairs.sort()
        self.pair_keys = np.array([k for k, _ in pairs] + [NEVER])
        self.pair_ranks = np.array([r for _, r in pairs] + [NEVER])
        # A merge happens no earlier than the merges that made its parts.
        self.time = self.rank.copy()
        for i in sorted(self.ids.values(), key=lambda i: len(pieces[i])):
            if self.left[i] >= 0:
                self.time[i] = max(self.rank[i], self.time[self.left[i]], self.time[self.right[i]])
        table = np.zeros((len(self.ids), self.longest), np.int32)
        for row, piece in enumerate(self.ids):
            table[row, : len(piece)] = [ord(c) for c in piece]
        self.codes, self.code_ids = table, np.array(list(self.ids.values()), np.int32)
        self.code_sizes = np.array([len(p) for p in self.ids], np.int32)

    def merged(self, text: str) -> tuple[list[int], tuple | None]:
        """Pieces of a short text of known characters by plain merging, and the last merge."""
        parts, last = [self.ids.get(c, self.unknown) for c in text], None
        names = list(text)
        while len(parts) > 1:
            found = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(names, names[1:])) if a + b in self.ids]
            if not found:
                break
            k = min(found)[1]
            last = (parts[k], parts[k + 1])
            names[k : k + 2] = [names[k] + names[k + 1]]
            parts[k : k + 2] = [self.ids[names[k]]]
        return parts, last

    def uncrossed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between neighbouring pieces a and b alone.

        Goes back in time: undoes the later of the merges that made the two pieces at the
        border, and looks each time whether they would have merged with each other first.
        """
        fine = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(open_):
            key = a * (self.unknown + 1) + b
            at = np.searchsorted(self.pair_keys, key)
            cross = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            crossed = (cross < until_a) & (cross <= until_b) & (cross < NEVER)
            fine[open_[crossed]] = False
            undo_b = (self.left[b] >= 0) & ((self.left[a] < 0) | (self.time[b] >= self.time[a]))
            go_on = ~crossed & (undo_b | (self.left[a] >= 0))
            until_b = np.where(undo_b, self.time[b], until_b)[go_on]
            until_a = np.where(undo_b, until_a, self.time[a])[go_on]
            a, b = np.where(undo_b, a, self.right[a])[go_on], np.where(undo_b, self.left[b], b)[go_on]
            open_ = open_[go_on]
        return fine


def load_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file of the byte-pair kind."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(n)]
    bytes_ = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    return Vocabulary([model.id_to_piece(i) for i in range(n)], [model.get_score(i) for i in range(n)], plain, bytes_)


def _suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` characters, by prefix doubling."""
    # The first three characters fit one number.
    wide = np.concatenate([codes, [0, 0]]).astype(np.int64)
    key, n = (wide[:-2] << 42) | (wide[1:-1] << 21) | wide[2:], 3
    while True:
        order = np.argsort(key, kind="stable")
        if n >= depth:
            return order
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        following = np.zeros(len(rank), np.int64)
        following[:-n] = rank[n:] + 1
        key, n = rank * (len(rank) + 2) + following, 2 * n


def _edges(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and piece of every occurrence of every piece."""
    suffixes = _suffix_array(codes, vocabulary.longest)
    padded = np.concatenate([codes, np.zeros(vocabulary.longest, np.int32)])
    ranges = []
    for upper in (False, True):
        low, high = np.zeros(len(vocabulary.codes), np.int64), np.full(len(vocabulary.codes), len(suffixes))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(suffixes) - 1)
            order = np.zeros(len(low), np.int8)
            for k in range(vocabulary.longest):
                tied = np.flatnonzero((order == 0) & (k < vocabulary.code_sizes))
                order[tied] = np.sign(padded[suffixes[middle[tied]] + k] - vocabulary.codes[tied, k])
            right = ((order <= 0) if upper else (order < 0)) & (low < high)
            high = np.where(right | (low >= high), high, middle)
            low = np.where(right, middle + 1, low)
        ranges.append(low)
    counts = ranges[1] - ranges[0]
    place = np.repeat((ranges[0] - np.cumsum(counts) + counts).astype(np.int32), counts)
    place += np.arange(len(place), dtype=np.int32)
    return suffixes.astype(np.int32)[place], np.repeat(vocabulary.code_sizes, counts), np.repeat(vocabulary.code_ids, counts)


def _relaxed(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words in a row and their number in each word.

    A character without a piece gives its bytes.
    """
    text = "\0".join(words) + "\0"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
    sizes = np.array([len(w) for w in words])
    begins = np.cumsum(sizes + 1) - sizes - 1
    within = (np.arange(len(codes)) - np.repeat(begins, sizes + 1)).astype(np.int32)
    start, size, piece = _edges(codes, vocabulary)
    known = np.zeros(len(codes), bool)
    known[start[size == 1]] = True
    lone = np.flatnonzero(~known & (within < np.repeat(sizes, sizes + 1))).astype(np.int32)
    start, size, piece = np.concatenate([start, lone]), np.concatenate([size, np.ones_like(lone)]), np.concatenate([piece, np.full_like(lone, vocabulary.unknown)])
    end = within[start] + size
    order = np.argsort(end.astype(np.min_scalar_type(end.max(initial=0))), kind="stable")
    start, size, piece, end = start[order], size[order], piece[order], end[order]
    bounds = np.searchsorted(end, np.arange(1, (end[-1] if len(end) else 0) + 2))
    last, came = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
    for low, high in zip(bounds[:-1], bounds[1:]):
        s, p, n = start[low:high], piece[low:high], size[low:high]
        opens = within[s] == 0
        fits = opens & vocabulary.whole[p]
        inner = np.flatnonzero(~opens & (last[s] >= 0) & vocabulary.whole[p])
        key, where = np.unique(last[s[inner]] * (vocabulary.unknown + 1) + p[inner], return_inverse=True)
        fits[inner] = vocabulary.uncrossed(key // (vocabulary.unknown + 1), key % (vocabulary.unknown + 1))[where]
        last[s[fits] + n[fits]], came[s[fits] + n[fits]] = p[fits], n[fits]
    # Back from the end of each word, one piece a step for all words together.
    at, word, chosen, counts = begins + sizes, np.arange(len(words)), np.full(len(codes), -1), np.zeros(len(words), np.int64)
    while True:
        more = at > begins[word]
        at, word = at[more], word[more]
        if not len(at):
            break
        begin = at - came[at]
        chosen[begin] = last[at]
        counts[word] += 1
        at = begin
    places = np.flatnonzero(chosen >= 0)
    pieces = chosen[places]
    unknown = np.flatnonzero(pieces == vocabulary.unknown)
    if len(unknown):
        spelled = [vocabulary.byte_ids[list(text[at].encode("utf-8", "surrogatepass"))] for at in places[unknown]]
        lengths = np.ones(len(pieces), np.int64)
        lengths[unknown] = [len(x) for x in spelled]
        np.add.at(counts, np.searchsorted(begins, places[unknown], "right") - 1, lengths[unknown] - 1)
        pieces = np.repeat(pieces, lengths)
        pieces[pieces == vocabulary.unknown] = np.concatenate(spelled)
    return pieces, counts


def encode_batch(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the offsets where each text begins and ends.

    No piece has a space after another character or holds a line break, so each word, with
    the space before it, is encoded once for the whole batch.
    """
    known: dict[str, int] = {}
    used = []
    word = re.compile(f"\n|{SPACE_MARK}*[^{SPACE_MARK}\n\0]+|{SPACE_MARK}+|\0")
    for text in texts:
        found = word.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else []
        used.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.int32, len(found)))
    bases, runs = [], []
    for w in known:
        rest = w.lstrip(SPACE_MARK)
        runs.append(len(w) - len(rest))
        bases.append((SPACE_MARK if runs[-1] else "") + rest if rest != "\0" else "")
    parts, begin, total = [], 0, 0
    for i, base in enumerate(bases):
        total += len(base) + 1
        if total >= INDEX_CHARS or i + 1 == len(bases):
            parts.append(_relaxed(bases[begin : i + 1], vocabulary))
            begin, total = i + 1, 0
    flat = np.concatenate([np.empty(0, np.int32), *(p.astype(np.int32) for p, _ in parts)])
    sizes = np.concatenate([np.empty(0, np.int64), *(n for _, n in parts)])
    offsets = np.cumsum(sizes) - sizes
    mark, extra, end = vocabulary.ids.get(SPACE_MARK, vocabulary.unknown), [flat], len(flat)
    for i, (w, run) in enumerate(zip(known, runs)):
        if run < 2 and w != "\0":
            continue
        own = flat[offsets[i] : offsets[i] + sizes[i]]
        if w == "\0":
            own = vocabulary.byte_ids[:1]
        else:
            # Merges of spaces alone come last; the last space may belong to the word.
            alone = own[0] == mark
            spaces = vocabulary.merged(SPACE_MARK * (run if alone else run - 1))[0]
            own = np.concatenate([spaces, own[1:] if alone else own])
        extra.append(own)
        offsets[i], sizes[i] = end, len(own)
        end += len(own)
    flat = np.concatenate(extra).astype(np.int32)
    ids = []
    for words in used:
        n = sizes[words]
        ids.append(flat[np.arange(n.sum()) + np.repeat(offsets[words] - np.cumsum(n) + n, n)])
    return np.concatenate([np.empty(0, np.int32), *ids]), np.cumsum([0, *map(len, ids)])


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of piece ids; the space that encoding puts in front is taken off again."""
    raw = vocabulary.raw
    return b"".join([raw[i] for i in ids]).decode("utf-8", "replace")[1:]


def _runs(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs of texts with about ``BATCH_CHARS`` characters."""
    ends = np.cumsum(pc.utf8_length(texts).to_numpy())
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + BATCH_CHARS, "right")), first + 1)
        yield first, last - first
        first = last


def encoded(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``pieces`` (piece ids) and ``restored`` (whether they decode to the text).

    The mark that stands for a space in pieces decodes to a space, so a text that holds it
    is not restored. NULL and empty texts have no pieces. One row per row.
    """

    def run(batches):
        for batch in batches:
            for part in (batch.slice(*rows) for rows in _runs(batch.column("text"))):
                texts = part.column("text").to_pylist()
                ids, offsets = encode_batch(texts, vocabulary)
                restored = [decode(ids[a:b].tolist(), vocabulary) == t for t, a, b in zip(texts, offsets, offsets[1:])]
                pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pieces, pa.array(restored, pa.bool_())], ["doc_id", "pieces", "restored"])

    return whole_texts(documents).mapInArrow(run, "doc_id long, pieces array<int>, restored boolean")
