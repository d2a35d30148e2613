"""The corpus operators over a data folder: one ``(spark, data_dir)`` function each.

Each reads the whole table ``documents`` and returns a compact record of the operator's
result per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.fingerprints import edited_fingerprints, fingerprint, likeness
from lotline.llm.hard_negatives import hard_negatives
from lotline.llm.line_runs import without_repeated_lines
from lotline.llm.mixture import mixed_sources
from lotline.llm.near_duplicates import near_duplicates
from lotline.llm.personal_data import BASE_KINDS, personal_data, span_list
from lotline.llm.repetition import repetition_rules
from lotline.llm.pieces import encoded, load_vocabulary
from lotline.llm.repeated_strings import repeated_strings
from lotline.llm.storage import read_documents
from lotline.llm.token_alignment import token_alignment
from lotline.llm.toxicity import toxicity
from lotline.llm.vantage_points import nearest_neighbours
from lotline.llm.weak_labels import text_quality


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are alike by 85 percent or more."""
    return near_duplicates(read_documents(spark, data_dir), shingle_words=3, percent=85)


def personal_data_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(read_documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth of all documents whose labels were not used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _read_labels(spark, data_dir).where(~held_out)
    return toxicity(read_documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "threshold", "toxic"
    )


def repetition_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and repetition counts of each document, and whether it passes the rules."""
    return repetition_rules(read_documents(spark, data_dir))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in 100-byte strings seen earlier, and what is left."""
    return repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    own, edited, following = F.col("signatures"), F.col("edited_signatures"), F.col("next_signatures")
    return edited_fingerprints(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"),
        likeness(own, following).alias("near_next"),
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier runs, and what is left without them."""
    return without_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", F.length("text").cast("long").alias("n_chars_left"), F.sha2("text", 256).alias("kept_sha256")
    )


def sentence_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document, and whether they decode to its text again.

    The environment variable ``TOKENIZER_DIR`` names the folder of the model file.
    """
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded(read_documents(spark, data_dir), vocabulary).select("doc_id", F.size("pieces").alias("n_pieces"), "restored", "pieces")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling rate of each document and whether the mixture takes it."""
    return mixed_sources(read_documents(spark, data_dir)).select("document.doc_id", "cell.*", "rate", "sampled")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from heuristics that vote on it."""
    return text_quality(read_documents(spark, data_dir)).withColumn("kept", F.col("score") >= 0.5)


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Every seventh vector counts under the next of the ten labels, which gives each label some
    rows that lie among those of another.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_read_embeddings(spark, data_dir).withColumn("label", moved), F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return nearest_neighbours(_read_embeddings(spark, data_dir), F.col("vec_id") % 20 == 0)


def vocabulary_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary match in each document.

    The environment variable ``TOKENIZER_DIR`` names the folder of both files.
    """
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment(read_documents(spark, data_dir), *files)
