"""The batch ETL over a folder of uploaded text files, as run from the command line."""

from __future__ import annotations

import os

from lotline.cli import named_jobs, run_etl_on_text
from lotline.sources.sinks import read_documents
from tests.fixtures import GOLDEN_LINES, write_bonuses, GOLDEN_BONUSES


def _land(folder: str, rel: str, lines: list[str]) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_etl_over_text_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing, "in/a.csv", GOLDEN_LINES)
    _land(landing, "in/2026/b.csv", GOLDEN_LINES[:5] + ["", "audi,a4"])
    write_bonuses(str(tmp_path), GOLDEN_BONUSES)
    out = run_etl_on_text(spark, landing, str(tmp_path / "bonus_prices.parquet"), str(tmp_path / "out"))
    loaded = spark.read.parquet(out.car_pricing)
    # The second file only repeats lines of the first (dedup is over the whole input)
    # plus a blank and a short line, which are quarantined.
    assert loaded.count() == 6
    assert read_documents(spark, out.valid_cars).count() == 6
    assert read_documents(spark, out.invalid_cars).count() == 1
    reasons = sorted(r.reason for r in spark.read.parquet(out.quarantine).collect())
    assert reasons == ["too_few_fields", "too_few_fields"]


def test_every_job_is_reachable_by_name():
    jobs = named_jobs()
    assert {"listings_etl", "describe_numeric", "stream_event_dedup", "price_model_fit"} <= set(jobs)


def test_csv_with_inferred_types_matches_profile_view(spark, tmp_path):
    from lotline.queries import profiling
    from lotline.sources import read_csv_inferred
    from tests.fixtures import golden_folder

    well_formed = GOLDEN_LINES[:10]
    _land(str(tmp_path / "csv"), "in/a.csv", well_formed)
    inferred = read_csv_inferred(spark, str(tmp_path / "csv"))
    types = dict(inferred.dtypes)
    assert types["priceUSD"] == "int" and types["mileage"] == "double" and types["volume(cm3)"] == "double"
    folder = golden_folder(str(tmp_path / "tables"), {"in/a.csv": well_formed})
    view = profiling.profile_rows(spark, folder).orderBy("line_id").collect()
    got = inferred.orderBy("_row").collect()
    assert len(got) == len(view) == 9
    for a, b in zip(got, view):
        assert (a["make"], a["priceUSD"], a["mileage"], a["volume(cm3)"], a["drive_unit"]) == (
            b.make, b.price_usd, b.mileage, b.volume_cm3, b.drive_unit,
        )


def test_profile_report_matches_single_jobs(spark, tmp_path):
    import os as _os

    from lotline.plans.profile_report import run_profile_report
    from lotline.queries import profiling
    from lotline.sources import read_listing_lines
    from tests.compare import normalized
    from tests.conftest import data_root

    data_dir = _os.path.join(data_root(), "sf0.001")
    paths = run_profile_report(read_listing_lines(spark, data_dir), str(tmp_path / "report"))
    for name in ("describe_numeric", "null_counts_by_file", "distinct_values_first_seen", "duplicate_rows", "profile_listings"):
        single = getattr(profiling, name)(spark, data_dir)
        written = spark.read.parquet(paths[name]).select(*single.columns)
        assert normalized(written.collect()) == normalized(single.collect()), name
