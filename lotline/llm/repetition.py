"""Quality rules on how much of a text repeats itself."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lotline.llm.storage import mapped_frames, whole_texts
from lotline.llm.words import blocks, ngram_hashes, spans_hashed, word_spans

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

WHITE_SPACE = " \t\n\v\f\r"

# Largest share of a text's word characters inside n-grams of so many words that the text
# already held before.
MOST_COVERED = {5: 0.30, 6: 0.29, 7: 0.28, 8: 0.27, 9: 0.26, 10: 0.25}

# Largest share of a text's word characters in lines that an earlier line equals.
MOST_IN_REPEATED_LINES = 0.30

# Most symbols for each word.
MOST_SYMBOLS = 0.1


def repeated_words(words: np.ndarray, n: int, first_too: bool = False) -> np.ndarray:
    """Which words lie in an n-word window that occurred before (or, ``first_too``, that recurs)."""
    covered = np.zeros(len(words), dtype=bool)
    grams = ngram_hashes(words, n)
    if len(grams) < 2:
        return covered
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]]) if first_too else order[1:][same]
    for i in range(n):
        covered[starts + i] = True
    return covered


def text_figures(text: str) -> dict:
    """Counts and repetition shares of one text."""
    hashes, sizes, n_symbols = [], [], 0
    for block in blocks(text.encode("utf-8", "surrogatepass")):
        data = np.frombuffer(block, np.uint8)
        starts, ends = word_spans(data)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        hashes.append(spans_hashed(data, starts, ends))
        sizes.append(points[ends] - points[starts])
        n_symbols += int(SYMBOLS[data].sum())
    words, chars = np.concatenate(hashes), np.concatenate(sizes)
    word_chars = int(chars.sum())

    seen, n_dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            if line in seen:
                n_dup_lines += 1
                dup_line_chars += sum(map(len, line.split()))
            seen.add(line)

    share = lambda n: n / max(word_chars, 1)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": int(repeated_words(words, 3, first_too=True).sum()),
        "dup_line_share": share(dup_line_chars),
        **{f"dup_{n}gram_share": share(int(chars[repeated_words(words, n)].sum())) for n in MOST_COVERED},
    }


def repetition_rules(documents: DataFrame, min_words: int = 50, most_repeat_percent: int = 50) -> DataFrame:
    """Repetition figures of every document and whether it passes the rules.

    Rolling hashes of n-word windows find the words inside n-grams that a text holds more
    than once. ``base_failed``: fewer than ``min_words`` words, or over
    ``most_repeat_percent`` of them in repeated 3-word windows. ``kept``: the text also
    stays within ``MOST_COVERED`` for each longer n-gram, ``MOST_IN_REPEATED_LINES`` and
    ``MOST_SYMBOLS``.
    A NULL text counts as empty, and an empty text fails for its length. One row per row.
    """
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["dup_line_share", *(f"dup_{n}gram_share" for n in MOST_COVERED)]

    def run(batches):
        for batch in batches:
            found = pd.DataFrame([text_figures(text) for text in batch["text"]], columns=[*figures, *shares])
            found.insert(0, "doc_id", batch["doc_id"].array)
            found["base_failed"] = (found.n_words < min_words) | (100 * found.n_repeat_words > most_repeat_percent * found.n_words)
            fine = (found.dup_line_share <= MOST_IN_REPEATED_LINES) & (found.n_symbols <= MOST_SYMBOLS * found.n_words)
            for n, most in MOST_COVERED.items():
                fine &= found[f"dup_{n}gram_share"] <= most
            found["kept"] = fine & ~found.base_failed
            yield found[["doc_id", *figures, "base_failed", "kept", *shares]]

    columns = ["doc_id long", *(f"{c} long" for c in figures), "base_failed boolean", "kept boolean", *(f"{c} double" for c in shares)]
    return mapped_frames(whole_texts(documents), run, ", ".join(columns))
