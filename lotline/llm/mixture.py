"""Mixing sources to target weights, with DataFrame functions only.

Words are counted for each combination of source, language and topic. Iterative
proportional fitting then rakes these counts to the wanted share of every source, every
language and every topic, and documents are sampled with the probabilities that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.llm.storage import stored, together
from lotline.operators.joins import broadcast_checked

DIMENSIONS = ("source", "lang", "topic")

# Wanted shares are the shares at hand, raised to these powers: below 1, large sources and
# languages give way to small ones.
FLATTENING = {"source": 0.8, "lang": 0.8, "topic": 1.0}

# Share of all words that a mixture takes.
TAKEN = 0.75

PASSES = 12
PASSES_A_STEP = 3


def text_form(text: Column) -> Column:
    """What kind of text it is, which stands in for a topic where documents carry none."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(text.contains(" | "), "table")
        .when(F.length(text) < 500, "note")
        .when(F.length(text) < 5000, "article")
        .otherwise("long read")
    )


def _labelled(documents: DataFrame, topic: Column) -> DataFrame:
    """Documents with their cell: missing sources, languages and topics form a value each."""
    value = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    cell = F.struct(*(F.coalesce(value[d].cast("string"), F.lit("")).alias(d) for d in DIMENSIONS))
    return documents.select(F.struct(*documents.columns).alias("document"), cell.alias("cell"))


def _scale(cells: DataFrame, taken: float) -> float:
    """The factor for ``wanted`` at which all cells together give the share ``taken`` of the words.

    A cell gives no more than it has, so what short cells lack is taken from the others.
    Each step takes the cells found short so far as given whole; the factor only grows, and
    it is right once no further cell falls short.
    """
    scale, n_short = taken, -1
    while True:
        short = F.col("wanted") * scale >= F.col("n_words")
        row = cells.agg(
            F.count_if(short).alias("n_short"),
            F.sum("n_words").alias("all"),
            F.sum(F.when(short, F.col("n_words"))).alias("given"),
            F.sum(F.when(~short, F.col("wanted"))).alias("open"),
        ).first()
        if row["n_short"] == n_short or not row["open"]:
            return scale
        n_short, scale = row["n_short"], max(scale, (taken * row["all"] - (row["given"] or 0.0)) / row["open"])


def sampling_rates(documents: DataFrame, topic: Column, flattening: dict = FLATTENING, taken: float = TAKEN) -> DataFrame:
    """One row for each cell: its words, its wanted words and the share of it to sample.

    The rates add up to the share ``taken`` of all words, in the wanted proportions as far
    as the text at hand allows: no document is repeated, so cells with less text than
    wanted keep everything, as do cells without words.
    """
    n_words = F.regexp_count(F.coalesce(F.col("document.text"), F.lit("")), F.lit(r"\S+"))
    cells = _labelled(documents, topic).groupBy("cell").agg(F.sum(n_words.cast("double")).alias("n_words"), F.count("*").alias("n_docs"))
    cells = stored(cells.select("cell.*", "n_words", "n_docs"), "cells")
    n_cells = cells.count()
    cells = together(cells, n_cells)
    filled = cells.where("n_words > 0").withColumn("wanted", F.col("n_words"))
    for dimension in DIMENSIONS:
        shares = cells.groupBy(dimension).agg(F.sum("n_words").alias("own")).where("own > 0")
        target = F.pow("own", F.lit(flattening[dimension]))
        total = shares.agg(F.sum(target).alias("flat"), F.sum("own").alias("all"))
        shares = shares.join(F.broadcast(total)).select(dimension, (target / F.col("flat") * F.col("all")).alias(f"target_{dimension}"))
        filled = filled.join(shares, dimension)
    for _ in range(PASSES // PASSES_A_STEP):
        for dimension in DIMENSIONS * PASSES_A_STEP:
            at_hand = F.sum("wanted").over(Window.partitionBy(dimension))
            filled = filled.withColumn("wanted", F.col("wanted") * F.col(f"target_{dimension}") / at_hand)
        filled = together(stored(filled, "raked"), n_cells)
    rate = F.least(F.lit(1.0), F.col("wanted") / F.col("n_words") * _scale(filled, taken))
    rates = filled.select(*DIMENSIONS, "wanted", rate.alias("rate"))
    return cells.join(rates, list(DIMENSIONS), "left").select(
        *DIMENSIONS, "n_docs", "n_words", F.coalesce("wanted", F.lit(0.0)).alias("wanted"), F.coalesce("rate", F.lit(1.0)).alias("rate")
    )


def mixed_sources(documents: DataFrame, topic: Column | None = None, flattening: dict = FLATTENING, taken: float = TAKEN) -> DataFrame:
    """Every document as ``document``, with the ``rate`` of its cell and whether it is ``sampled``.

    The choice hashes ``doc_id``, so it is the same in every run, and copies of a row share
    it. A NULL ``source`` or ``lang`` counts as a value of its own. ``topic`` defaults to
    :func:`text_form`. ``document`` holds all columns as they came.
    """
    topic = text_form(F.col("text")) if topic is None else topic
    rates = stored(sampling_rates(documents, topic, flattening, taken), "rates").select(F.struct(*DIMENSIONS).alias("cell"), "rate")
    chance = F.pmod(F.xxhash64(F.col("document.doc_id"), F.lit("mixture")), F.lit(1 << 30)) / float(1 << 30)
    return _labelled(documents, topic).join(broadcast_checked(rates), "cell").select("document", "cell", "rate", (chance < F.col("rate")).alias("sampled"))
