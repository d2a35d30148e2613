"""The exploration of a raw feed as one batch job.

Each profiling operator can run on its own, but each would parse the raw lines again.
This job parses them once into the typed profile table, stages that as Parquet, and writes every summary from that table: numeric summary, missing
values overall and per file, value counts, distinct values by first appearance,
histograms, duplicate rows and the per-column profile.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.listing import HISTOGRAM_BINS, PRICE_RANGE, PRICE_RANGE_WITH_DRIVE_UNIT
from lotline.operators import profiling as ops
from lotline.operators.materialize import staged


def profile_summaries(rows: DataFrame) -> dict[str, DataFrame]:
    """Every summary of the report, as lazy DataFrames over one typed profile table."""
    with_drive_unit = rows.where(F.col("drive_unit").isNotNull())
    lo, hi = PRICE_RANGE
    lo2, hi2 = PRICE_RANGE_WITH_DRIVE_UNIT
    return {
        "describe_numeric": ops.describe_numeric(rows),
        "describe_price_with_drive_unit": ops.describe_column(with_drive_unit, "price_usd"),
        "null_counts": ops.null_counts(rows),
        "null_counts_by_file": ops.null_counts_by_file(rows),
        "value_counts": ops.value_counts(rows),
        "distinct_values_first_seen": ops.distinct_values_first_seen(rows),
        "price_histogram": ops.histogram(rows, "price_usd", lo, hi, HISTOGRAM_BINS),
        "price_histogram_with_drive_unit": ops.histogram(with_drive_unit, "price_usd", lo2, hi2, HISTOGRAM_BINS),
        "duplicate_rows": ops.duplicate_rows(rows.drop("file_name")),
        "profile_listings": ops.profile_listings(rows.drop("file_name")),
    }


def run_profile_report(lines: DataFrame, output_dir: str, run_id: str | None = None) -> dict[str, str]:
    """Parses ``lines`` once and writes every summary to ``<output_dir>/<name>/run_id=<id>``."""
    run_id = run_id or uuid.uuid4().hex
    paths = {}
    with staged(ops.profile_rows(lines, keep=("line_id", "file_name")), "profile-rows") as rows:
        for name, df in profile_summaries(rows).items():
            path = os.path.join(output_dir, name)
            df.write.mode("overwrite").parquet(os.path.join(path, f"run_id={run_id}"))
            paths[name] = path
    return paths
