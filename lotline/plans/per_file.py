"""The per-file listings ETL run by upload ingestion.

Each accepted file is processed as the batch ETL, except that deduplication is within
the file: a text present in two files loads once per file. Working per (file, text)
keeps every step a hash aggregation or a broadcast join, so a file holding a large
share of all lines is still split across tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline import listing as L
from lotline.functions import contains_marker
from lotline.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, broadcast_checked
from lotline.operators.materialize import staged
from lotline.operators.lines import drop_header_lines
from lotline.operators.lookup import (
    OUTCOME_CHEAP,
    OUTCOME_INVALID,
    OUTCOME_LOADED,
    OUTCOME_UNMATCHED,
    OUTCOME_UNPARSEABLE,
    bonus_lookup,
    bonus_side,
    classify_texts,
    sink_rows,
)
from lotline.operators.parsing import parse_listing_text
from lotline.operators.uploads import distinct_events
from lotline.sources.sinks import write_part
from lotline.sources.tables import read_if_present


def file_texts(lines: DataFrame, position: str = "line_no") -> DataFrame:
    """Non-header texts per file, with copies and the first position of each."""
    return (
        drop_header_lines(lines)
        .groupBy("file_name", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(position).alias("first_line_no"))
    )


def parsed_file_texts(lines: DataFrame, position: str = "line_no") -> DataFrame:
    """Non-header texts per file, parsed."""
    return parse_listing_text(file_texts(lines, position))


def accepted_lines(lines: DataFrame, marker: str = L.ARRIVAL_MARKER) -> DataFrame:
    """Lines of files whose name contains the arrival marker."""
    return lines.where(contains_marker(F.col("file_name"), marker))


def file_outcomes(lines: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Distinct texts per file, parsed and classified against the lookup in one pass."""
    side = bonus_side(bonus_lookup(bonuses))
    return classify_texts(parsed_file_texts(lines), side)


def quarantine_by_file(lines: DataFrame, bonuses: DataFrame, marker: str = L.ARRIVAL_MARKER) -> DataFrame:
    """Rejected texts of accepted files, with their reason, first line and copies."""
    outcomes = file_outcomes(accepted_lines(lines, marker), bonuses)
    return outcomes.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "value", F.col("reject_reason").alias("reason"), "first_line_no", "copies"
    )


def file_ingest_summary(lines: DataFrame, bonuses: DataFrame, marker: str = L.ARRIVAL_MARKER) -> DataFrame:
    """Per file, accepted or not: rows after each stage of the per-file ETL."""
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("value").startswith(L.HEADER_PREFIX)).alias("n_after_header"),
    )
    outcome = F.col("outcome")
    per_text = file_outcomes(lines, bonuses).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(outcome == OUTCOME_UNPARSEABLE).alias("n_unparseable"),
        F.count_if(outcome.isin(OUTCOME_INVALID, OUTCOME_UNMATCHED, OUTCOME_LOADED)).alias("n_priced"),
        F.count_if(outcome.isin(OUTCOME_UNMATCHED, OUTCOME_LOADED)).alias("n_valid"),
        F.count_if(outcome == OUTCOME_INVALID).alias("n_invalid"),
        F.count_if(outcome == OUTCOME_LOADED).alias("n_enriched"),
    )
    zero = F.lit(0).cast("bigint")
    return per_line.join(per_text, "file_name", "left").select(
        "file_name",
        contains_marker(F.col("file_name"), marker).alias("accepted"),
        "n_lines",
        "n_after_header",
        *[F.coalesce(c, zero).alias(c) for c in ["n_distinct", "n_unparseable", "n_priced", "n_valid", "n_invalid", "n_enriched"]],
    )


FEED_STAGES = [OUTCOME_UNPARSEABLE, OUTCOME_CHEAP, OUTCOME_INVALID, OUTCOME_UNMATCHED, OUTCOME_LOADED]
FEED_OUTCOMES = ["n_header", "n_repeated", *[f"n_{name}" for name in FEED_STAGES]]


def feed_quality_by_file(lines: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Where each line of each file goes under the per-file ETL, counted in lines.

    A line is a header (starts with the prefix), a repeat of a text already seen in the
    file, or the first copy of a text that is unparseable, cheap, invalid (no drive
    unit), unmatched (no usable bonus) or loaded. The seven counts sum to ``n_lines``;
    ``loaded_share`` is the loaded fraction, to rank feeds by how much content is lost.
    """
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value").startswith(L.HEADER_PREFIX)).alias("n_header"),
    )
    outcome = F.col("outcome")
    per_text = file_outcomes(lines, bonuses).groupBy("file_name").agg(
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        *[F.count_if(outcome == name).alias(f"n_{name}") for name in FEED_STAGES],
    )
    zero = F.lit(0).cast("bigint")
    out = per_line.join(per_text, "file_name", "left").select(
        "file_name", "n_lines", "n_header", *[F.coalesce(c, zero).alias(c) for c in FEED_OUTCOMES[1:]]
    )
    return out.withColumn("loaded_share", F.col("n_loaded") / F.col("n_lines"))


def run_event_driven_ingest(
    lines: DataFrame,
    events: DataFrame,
    bonuses: DataFrame,
    output_dir: str,
    marker: str = L.ARRIVAL_MARKER,
    max_broadcast_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> dict[str, str]:
    """The per-file ETL for each accepted notification that no earlier run took.

    A run first notes the notifications it takes under ``taken/run_id=<id>`` and, once all
    its outputs are written, itself under ``finished``. A run that broke off is completed by
    the next one: same notifications, same ``run_id``, its partial output replaced. So each
    notification loads once, however often the job runs; runs must follow one another.

    Writes, under ``<sink>/run_id=<id>``: valid and invalid documents and warehouse rows
    per notification (``event_id`` and ``file_name`` added), the quarantine, and
    ``missing_objects``: notifications whose object has no lines. Returns the sink paths.
    """
    spark = lines.sparkSession
    taken, finished = os.path.join(output_dir, "taken"), os.path.join(output_dir, "finished")
    earlier = read_if_present(spark, taken, "event_id string, name string, run_id string")
    done = read_if_present(spark, finished, "n_runs long, run_id string")
    # One row for each run that broke off.
    open_runs = [r.run_id for r in earlier.select("run_id").distinct().join(done, "run_id", "left_anti").collect()]
    run_id = uuid.uuid4().hex
    accepted = distinct_events(events).where(contains_marker(F.col("name"), marker)).select("event_id", "name")
    accepted.join(earlier, "event_id", "left_anti").write.parquet(f"{taken}/run_id={run_id}")
    for part in (f"run_id={r}" for r in [*open_runs, run_id]):
        notified = spark.read.schema("event_id string, name string").parquet(f"{taken}/{part}")
        paths = _load_notified_files(lines, notified, bonuses, output_dir, part, max_broadcast_rows)
        spark.range(1).select(F.lit(1).cast("long").alias("n_runs")).write.mode("overwrite").parquet(f"{finished}/{part}")
    return paths


def _load_notified_files(
    lines: DataFrame, notified: DataFrame, bonuses: DataFrame, output_dir: str, part: str, max_broadcast_rows: int
) -> dict[str, str]:
    """One run's outputs. Each file is parsed once, however many notifications name it."""
    pairs = notified.select("event_id", F.col("name").alias("file_name"))
    names = broadcast_checked(pairs.select("file_name").distinct(), max_broadcast_rows)
    paths = {}
    with staged(file_outcomes(lines.join(names, "file_name", "left_semi"), bonuses), "notified-texts", "outcome") as texts:
        per_event = texts.join(broadcast_checked(pairs, max_broadcast_rows), "file_name")
        outputs = sink_rows(per_event, ["event_id", "file_name"], ["first_line_no", "copies"])
        landed = lines.select(F.col("file_name").alias("name")).distinct()
        outputs["missing_objects"] = notified.join(landed, "name", "left_anti").select("event_id", "name")
        for sink, rows in outputs.items():
            paths[sink] = os.path.join(output_dir, sink)
            write_part(rows, paths[sink], part, "json" if sink in ("valid_cars", "invalid_cars") else "parquet")
    return paths
