"""From raw documents to a tokenised training corpus, stage by stage.

Each stage reads what the one before it kept. All but the last return the columns of
``documents``; the last returns the piece ids of each text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.line_runs import without_repeated_lines
from lotline.llm.mixture import mixed_sources
from lotline.llm.near_duplicates import near_duplicates
from lotline.llm.pieces import encoded, load_vocabulary
from lotline.llm.storage import read_documents, stored
from lotline.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return docs.join(toxicity(docs, labels).where("not toxic").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines seen earlier; those left without text go."""
    left = without_repeated_lines(docs).where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(changed.get(c, F.col(f"document.{c}")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and every row without an id."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to the wanted shares of sources, languages and topics."""
    return mixed_sources(docs).where("sampled").select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each text."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
