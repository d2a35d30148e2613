"""Command-line entry points.

    python -m lotline etl --input <folder of uploaded text files> --bonuses <path> --output <folder>
    python -m lotline ingest --landing <folder> --bonuses <path> --output <folder> --checkpoint <folder>
    python -m lotline profile <data folder> --output <folder>
    python -m lotline job <name> <data folder> [--show N | --write <folder>]

``etl`` runs the batch ETL over every text file under ``--input`` (names relative to it);
``ingest`` starts file-arrival ingestion and keeps running; ``profile`` writes every
profile summary from one parse of the lines; ``job`` runs one named job
over a data folder of Parquet tables and shows or writes its result.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from lotline.plans.etl import run_listings_etl
from lotline.queries import cleaning, enrichment, etl, loads, market, model, profiling, reports, streams, uploads
from lotline.session import build_session
from lotline.sources import read_bonus_prices, read_text_lines

_JOB_MODULES = (cleaning, enrichment, etl, loads, profiling, market, reports, uploads, streams, model)


def named_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of :mod:`lotline.queries`, by name."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs


def run_etl_on_text(
    spark, input_path: str, bonus_path: str | None, output_dir: str, bonus_format: str = "parquet", bonus_options: dict | None = None, **targets
):
    """The batch ETL over a folder of uploaded text files; returns the output paths.

    ``targets`` are formats, options and table of :func:`lotline.plans.etl.run_listings_etl`.
    """
    lines = read_text_lines(spark, input_path).select("file_name", "value", F.col("_scan_pos").alias("line_id"))
    bonuses = read_bonus_prices(spark, bonus_path, fmt=bonus_format, options=bonus_options)
    return run_listings_etl(lines, bonuses, output_dir, **targets)


def _add_bonus_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--bonuses", help="path of the bonus documents; a connector may need none")
    parser.add_argument("--bonus-format", default="parquet")
    parser.add_argument("--bonus-option", action="append", default=[], metavar="KEY=VALUE")


def _options(pairs: list[str]) -> dict[str, str]:
    """Reader or writer options given as ``KEY=VALUE``."""
    return dict(pair.split("=", 1) for pair in pairs)


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs the chosen command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="lotline")
    sub = parser.add_subparsers(dest="command", required=True)
    p_etl = sub.add_parser("etl", help="batch ETL over a folder of uploaded text files")
    p_etl.add_argument("--input", required=True)
    _add_bonus_arguments(p_etl)
    p_etl.add_argument("--output", required=True)
    for target, fmt in (("document", "json"), ("warehouse", "parquet")):
        p_etl.add_argument(f"--{target}-format", default=fmt, help="a file format, or a connector to append through")
        p_etl.add_argument(f"--{target}-option", action="append", default=[], metavar="KEY=VALUE", help="{sink} stands for the sink's name")
    p_etl.add_argument("--warehouse-table", help="catalog table to append the warehouse rows to")
    p_ing = sub.add_parser("ingest", help="ingest files as they land")
    p_ing.add_argument("--landing", required=True)
    _add_bonus_arguments(p_ing)
    p_ing.add_argument("--max-files", type=int, default=1000, help="most files in one micro-batch")
    p_ing.add_argument("--output", required=True)
    p_ing.add_argument("--checkpoint", required=True)
    p_prof = sub.add_parser("profile", help="write every profile summary of a data folder's lines")
    p_prof.add_argument("data_dir")
    p_prof.add_argument("--output", required=True)
    p_job = sub.add_parser("job", help="run one named job over a data folder")
    p_job.add_argument("name", choices=sorted(named_jobs()))
    p_job.add_argument("data_dir")
    p_job.add_argument("--show", type=int, default=20)
    p_job.add_argument("--write", default=None, help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "etl":
        out = run_etl_on_text(
            spark, args.input, args.bonuses, args.output, args.bonus_format, _options(args.bonus_option),
            document_format=args.document_format, document_options=_options(args.document_option),
            warehouse_format=args.warehouse_format, warehouse_options=_options(args.warehouse_option),
            warehouse_table=args.warehouse_table,
        )
        print(out)
    elif args.command == "ingest":
        from lotline.streaming.file_ingest import start_file_ingest

        query = start_file_ingest(
            spark, args.landing, args.output, args.checkpoint, args.bonuses, args.bonus_format,
            max_files_per_trigger=args.max_files, available_now=False, bonus_options=_options(args.bonus_option),
        )
        query.awaitTermination()
    elif args.command == "profile":
        from lotline.plans.profile_report import run_profile_report
        from lotline.sources import read_listing_lines

        print(run_profile_report(read_listing_lines(spark, args.data_dir), args.output))
    else:
        df = named_jobs()[args.name](spark, args.data_dir)
        if args.write:
            df.write.mode("overwrite").parquet(args.write)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
