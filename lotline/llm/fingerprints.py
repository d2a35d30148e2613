"""Document fingerprints from the words that follow common ones, with SQL functions only.

Function words such as "the" or "und" run through the prose of a page but are rare in its
menus and notices. Each spot where they occur gives a signature: the chain of content words
that follows. The set of signatures is the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.functions.fields import evaluate_once
from lotline.llm.storage import stored, whole_texts

# Function words of English, German, French and Spanish.
ANCHOR_WORDS = (
    "a an and are as at be by for from in is of on or that the this to was were with "
    "das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au aux dans des du est et la le les par pas pour que qui sur un une "
    "con de del el en es la las los no para por se su un una y"
).split()

CHAIN_WORDS = 3
SPOT = "\u0001"


def _marked_words(words: Column) -> Column:
    """The content words among ``words``; those right after a common word start with ``SPOT``."""
    marked = F.transform(
        words,
        lambda w, i: F.when(w.isin(ANCHOR_WORDS), None)
        .when(F.get(words, F.greatest(i - 1, F.lit(0))).isin(ANCHOR_WORDS), F.concat(F.lit(SPOT), w))
        .otherwise(w),
    )
    return F.array_compact(marked)


def _signatures(words: Column, text: Column) -> Column:
    """Distinct chain hashes; of every word if no common one occurs, of the text if no word does."""

    def chain(word: Column, i: Column) -> Column:
        return F.hash(word, *(F.get(words, i + k) for k in range(1, CHAIN_WORDS)))

    spots = F.array_compact(F.transform(words, lambda w, i: F.when(w.startswith(SPOT) & (F.length(w) > 1), chain(w, i))))
    every = F.array_compact(F.transform(words, lambda w, i: F.when(F.length(w) > 0, chain(w, i))))
    whole = F.when(F.length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))
    return F.array_sort(F.array_distinct(F.when(F.size(spots) > 0, spots).when(F.size(every) > 0, every).otherwise(whole)))


def with_signatures(texts: DataFrame, text: str, name: str) -> DataFrame:
    """``texts`` with the signature set of column ``text`` as column ``name``."""
    kept = [F.col(c) for c in texts.columns]
    # Words are runs of ASCII letters and digits and of any other characters.
    worded = evaluate_once(texts, [*kept, F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+").alias("_words")])
    worded = evaluate_once(worded, [*kept, _marked_words(F.col("_words")).alias("_words")])
    return evaluate_once(worded, [*kept, _signatures(F.col("_words"), F.col(text)).alias(name)])


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    least, most = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(both / (least + most - both))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each signature, ascending."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def following(documents: DataFrame) -> DataFrame:
    """For each document, the one before it in ascending ``doc_id``: the last for the first.

    Columns ``doc_id``, ``before_id`` and ``n_chars_before``. Documents are dealt out by
    ranges of ids; only one row for each range is looked at together.
    """
    sizes = whole_texts(documents).select("doc_id", F.length("text").alias("n_chars"))
    ranges = stored(sizes.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ranges")
    own = F.struct("doc_id", "n_chars")
    last = ranges.groupBy("range").agg(F.max(own).alias("last"))
    in_order = Window.orderBy("range")
    every = last.agg(F.max("last").alias("end"))
    border = last.select("range", F.lag("last").over(in_order).alias("border")).join(F.broadcast(every)).select("range", F.coalesce("border", "end").alias("border"))
    before = F.coalesce(F.lag(own).over(Window.partitionBy("range").orderBy("doc_id")), F.col("border"))
    return ranges.join(F.broadcast(border), "range").select("doc_id", before.alias("before")).select(
        "doc_id", F.col("before.doc_id").alias("before_id"), F.col("before.n_chars").alias("n_chars_before")
    )


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited version of it and of the next document.

    The edit replaces the last quarter of the code points by the beginning of the next
    document in ascending ``doc_id``. Returns ``doc_id``, ``n_chars``, ``edited`` (the edited
    text), and the sets ``signatures``, ``edited_signatures`` and ``next_signatures``. NULL
    counts as empty, and an empty text has an empty set. ``doc_id`` names a document.
    """
    texts = whole_texts(documents)
    ahead = texts.join(following(documents), "doc_id").select(
        F.col("before_id").alias("doc_id"), "text", F.expr("substring(text, 1, n_chars_before div 4)").alias("head")
    )
    ahead = with_signatures(ahead, "text", "next_signatures").select("doc_id", "head", "next_signatures")
    size = F.length("text")
    both = texts.join(ahead, "doc_id").select(
        "doc_id", "text", size.cast("long").alias("n_chars"), "next_signatures",
        F.concat(F.expr("substring(text, 1, length(text) - length(text) div 4)"), "head").alias("edited"),
    )
    both = with_signatures(with_signatures(both, "text", "signatures").drop("text"), "edited", "edited_signatures")
    return both.select("doc_id", "n_chars", "edited", "signatures", "edited_signatures", "next_signatures")
