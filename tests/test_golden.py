"""The ETL's quirks on a small hand-built upload, checked row by row."""

from __future__ import annotations

import math

import pytest

from lotline.queries import cleaning, enrichment, etl, profiling, uploads
from tests.fixtures import GOLDEN_LINES, golden_folder


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return golden_folder(str(tmp_path_factory.mktemp("golden")))


def test_header_filter_is_a_prefix_test(spark, golden):
    kept = [r.value for r in cleaning.drop_header_lines(spark, golden).collect()]
    assert len(kept) == 10
    assert not any(v.startswith("make") for v in kept)
    assert not any(v.startswith("maker") for v in kept)


def test_dedup_precedes_parsing(spark, golden):
    rows = cleaning.parse_listing_lines(spark, golden).collect()
    assert len(rows) == 9
    alfa = [r for r in rows if r.make == "alfa romeo"]
    assert len(alfa) == 2
    assert {r.model for r in alfa} == {"g-t"}
    assert alfa[0].asDict() == alfa[1].asDict()


def test_volume_sentinels_and_trailing_fields(spark, golden):
    rows = {(r.make, r.model): r for r in cleaning.parse_listing_lines(spark, golden).collect()}
    assert rows[("tesla", "s")].volume is None
    assert rows[("tesla", "s")].segment == ""
    assert rows[("nissan", "leaf")].volume is None
    assert rows[("mazda", "6")].segment == "D"


def test_routing_and_enrichment_totals(spark, golden):
    valid = etl.valid_documents_load(spark, golden).collect()
    invalid = etl.invalid_documents_load(spark, golden).collect()
    loaded = etl.listings_etl(spark, golden).collect()
    assert len(valid) == 6 and len(invalid) == 1
    assert invalid[0].make == "bmw"
    assert len(loaded) == 6
    assert sum(r.price for r in loaded) == 168000
    assert sum(r.bonus_price for r in loaded) == 1000
    assert {r.bonus_type for r in loaded} == {"drive_unit"}
    assert all(r._id for r in valid) and len({r._id for r in valid}) == 6


def test_document_ids_are_stable(spark, golden):
    first = sorted(r._id for r in etl.valid_documents_load(spark, golden).collect())
    again = sorted(r._id for r in etl.valid_documents_load(spark, golden).collect())
    assert first == again


def test_lookup_keeps_smallest_id_and_type(spark, golden):
    lookup = {r.value: r for r in enrichment.bonus_lookup(spark, golden).collect()}
    assert lookup["front"].price == 100 and lookup["front"]._id == "b1"
    assert lookup["rear"].price == 200 and lookup["rear"].n_docs == 2
    conflicts = enrichment.lookup_conflicts(spark, golden).collect()
    assert [(c.value, c.ids, c.prices, c.distinct_prices) for c in conflicts] == [("rear", ["b2", "b4"], [200, 250], 2)]


def test_stage_counts_reconcile(spark, golden):
    row = etl.etl_stage_counts(spark, golden).first()
    assert (row.n_lines, row.n_after_header, row.n_distinct) == (13, 10, 9)
    assert row.n_distinct == row.n_unparseable + row.n_parsed
    assert row.n_priced == row.n_valid + row.n_invalid == 7
    assert row.n_valid == row.n_unmatched + row.n_enriched
    assert (row.sum_price, row.sum_bonus_price) == (168000, 1000)


def test_profile_view_keeps_repeats_and_nulls(spark, golden):
    rows = profiling.profile_rows(spark, golden).collect()
    assert len(rows) == 10
    tesla = [r for r in rows if r.make == "tesla"][0]
    assert tesla.volume_cm3 is None and tesla.segment is None
    nissan = [r for r in rows if r.make == "nissan"][0]
    assert nissan.volume_cm3 is None and not (isinstance(nissan.volume_cm3, float) and math.isnan(nissan.volume_cm3))


def test_duplicate_rows_compare_parsed_values(spark, golden):
    dups = profiling.duplicate_rows(spark, golden).collect()
    assert sorted((r.make, r.n_copies) for r in dups) == [("audi", 2), ("audi", 2)]


def test_per_file_dedup_loads_a_text_once_per_file(spark, tmp_path):
    folder = golden_folder(str(tmp_path), {"in/a.csv": GOLDEN_LINES, "in/b.csv": GOLDEN_LINES, "out/c.csv": GOLDEN_LINES})
    summary = {r.file_name: r for r in uploads.file_ingest_summary(spark, folder).collect()}
    assert summary["in/a.csv"].accepted and summary["in/b.csv"].accepted
    assert not summary["out/c.csv"].accepted
    assert summary["in/a.csv"].n_enriched == 6 and summary["out/c.csv"].n_enriched == 6
    # The whole-input ETL deduplicates across files: three copies load once.
    assert etl.listings_etl(spark, folder).count() == 6


@pytest.mark.parametrize(
    "line, reason",
    [
        ("", "too_few_fields"),
        ("audi,a4,7000,2008,used", "too_few_fields"),
        ("audi,a4,7000.0,2008,used,162000.0,petrol,1800.0,red,manual,front,D", "bad_price"),
        ("audi,a4,7e3,2008,used,162000.0,petrol,1800.0,red,manual,front,D", "bad_price"),
        ("audi,a4,,2008,used,162000.0,petrol,1800.0,red,manual,front,D", "bad_price"),
        ("audi,a4,1,bad,used,162000.0,petrol,1800.0,red,manual,front,D", "bad_year"),
        ('audi,"a4,avant",7000,2008,used,162000.0,petrol,1800.0,red,manual,front,D', "bad_price"),
        ("audi,a4,7000,2008,used,,petrol,1800.0,red,manual,front,D", "bad_mileage"),
        ("audi,a4,7000,2008,used,1d,petrol,1800.0,red,manual,front,D", "bad_mileage"),
        ("audi,a4,7000,2008,used,1.0,petrol,1.8l,red,manual,front,D", "bad_volume"),
        ("Make,Model,PriceUSD,Year,Condition,Mileage,Fuel,Volume,Color,Trans,Drive,Segment", "bad_price"),
    ],
)
def test_parse_reasons(spark, tmp_path, line, reason):
    folder = golden_folder(str(tmp_path), {"in/x.csv": [line]})
    errors = cleaning.parse_errors(spark, folder).collect()
    assert [(e.value, e.reason) for e in errors] == [(line, reason)]


def test_accepted_number_forms(spark, tmp_path):
    lines = [
        "audi,a4, 7000 ,+2008,used,nan,petrol,NaN,red,manual,front,D",
        "audi,a5,8000,2008,used,1.5e5,petrol,.5,red,manual, front,D",
        "audi,a6,9000,2008,used,5.,petrol,inf,red,manual,Front,D",
    ]
    folder = golden_folder(str(tmp_path), {"in/x.csv": lines})
    rows = {r.model: r for r in cleaning.parse_listing_lines(spark, folder).collect()}
    assert rows["a4"].price == 7000 and rows["a4"].year == 2008
    assert math.isnan(rows["a4"].mileage) and math.isnan(rows["a4"].volume)
    assert rows["a5"].mileage == 150000.0 and rows["a5"].volume == 0.5
    assert rows["a6"].mileage == 5.0 and rows["a6"].volume == float("inf")
    # ' front' and 'Front' are valid drive units, matched exactly against the lookup.
    unmatched = {r.drive_unit: r.n_rows for r in enrichment.unmatched_drive_units(spark, folder).collect()}
    assert unmatched == {" front": 1, "Front": 1}


def test_feed_quality_counts_sum_to_lines(spark, tmp_path):
    bad = GOLDEN_LINES + ["", "audi,a4,bad,2008,used,1.0,petrol,1.0,red,manual,front,D", "kia,rio,9000,2010,used,1.0,petrol,1.0,red,manual,awd,B"]
    folder = golden_folder(str(tmp_path), {"in/a.csv": bad, "in/b.csv": GOLDEN_LINES[:3]})
    rows = {r.file_name: r for r in uploads.feed_quality_by_file(spark, folder).collect()}
    a = rows["in/a.csv"]
    parts = [a.n_header, a.n_repeated, a.n_unparseable, a.n_cheap, a.n_invalid, a.n_unmatched, a.n_loaded]
    assert sum(parts) == a.n_lines == len(bad)
    assert (a.n_header, a.n_repeated, a.n_unparseable, a.n_cheap, a.n_invalid, a.n_unmatched, a.n_loaded) == (3, 1, 2, 2, 1, 1, 6)
    assert rows["in/b.csv"].n_loaded == 1 and rows["in/b.csv"].n_repeated == 1


def test_retried_run_replaces_new_run_adds(spark, golden, tmp_path):
    from lotline.plans.etl import run_listings_etl
    from lotline.queries.common import bonuses, lines

    out_dir = str(tmp_path / "out")
    for run_id in ("r1", "r1", "r2"):
        out = run_listings_etl(lines(spark, golden), bonuses(spark, golden), out_dir, run_id=run_id)
    assert spark.read.parquet(out.car_pricing).count() == 12
    assert spark.read.parquet(out.quarantine).count() == 0
    from lotline.sources.sinks import read_documents

    assert read_documents(spark, out.valid_cars).count() == 12


def test_event_driven_ingest_outputs(spark, tmp_path):
    import datetime as dt

    from lotline.plans.per_file import run_event_driven_ingest
    from lotline.queries.common import bonuses, events, lines
    from tests.fixtures import write_events

    folder = golden_folder(str(tmp_path / "data"), {"in/a.csv": GOLDEN_LINES, "out/c.csv": GOLDEN_LINES})
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up notifications: e1 is delivered twice, e2 re-notifies the same object,
    # e3 names an object with no lines, e4 is outside the arrival folders.
    write_events(folder, [("e1", "in/a.csv", t0), ("e1", "in/a.csv", t0), ("e2", "in/a.csv", t0),
                          ("e3", "in/missing.csv", t0), ("e4", "out/c.csv", t0)])
    paths = run_event_driven_ingest(lines(spark, folder), events(spark, folder), bonuses(spark, folder), str(tmp_path / "out"))
    loaded = spark.read.parquet(paths["car_pricing"])
    assert loaded.count() == 12
    assert sorted(r.event_id for r in loaded.select("event_id").distinct().collect()) == ["e1", "e2"]
    assert spark.read.json(paths["valid_cars"]).count() == 12
    assert spark.read.json(paths["invalid_cars"]).count() == 2
    missing = spark.read.parquet(paths["missing_objects"]).collect()
    assert [(r.event_id, r.name) for r in missing] == [("e3", "in/missing.csv")]
    # A second run over the same notifications has nothing left to load.
    run_event_driven_ingest(lines(spark, folder), events(spark, folder), bonuses(spark, folder), str(tmp_path / "out"))
    assert spark.read.parquet(paths["car_pricing"]).count() == 12
    assert spark.read.parquet(paths["missing_objects"]).count() == 1


def test_broken_off_event_run_is_completed(spark, tmp_path, monkeypatch):
    import datetime as dt

    from lotline.plans import per_file
    from lotline.queries.common import bonuses, events, lines
    from tests.fixtures import write_events

    folder = golden_folder(str(tmp_path / "data"), {"in/a.csv": GOLDEN_LINES, "in/b.csv": GOLDEN_LINES})
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up notifications; the second arrives after the first run broke off.
    write_events(folder, [("e1", "in/a.csv", t0)])
    write_part = per_file.write_part

    def failing(rows, sink, *args):
        if sink.endswith("quarantine"):
            raise OSError("storage gone")
        write_part(rows, sink, *args)

    def run():
        return per_file.run_event_driven_ingest(
            lines(spark, folder), events(spark, folder), bonuses(spark, folder), str(tmp_path / "out")
        )

    monkeypatch.setattr(per_file, "write_part", failing)
    with pytest.raises(OSError):
        run()
    monkeypatch.setattr(per_file, "write_part", write_part)
    write_events(folder, [("e1", "in/a.csv", t0), ("e2", "in/b.csv", t0)])
    loaded = spark.read.parquet(run()["car_pricing"])
    assert {(r.event_id, r["count"]) for r in loaded.groupBy("event_id").count().collect()} == {("e1", 6), ("e2", 6)}


def test_etl_appends_through_connectors_and_tables(spark, golden, tmp_path):
    from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

    from lotline.plans.etl import run_listings_etl
    from lotline.queries.common import bonuses, lines

    class NotingWriter(DataSourceWriter):
        """Stands in for a document store: notes each row in a file of its collection."""

        def __init__(self, options):
            self.folder = f"{options['store']}/{options['collection']}"

        def write(self, rows):
            import os
            import uuid

            os.makedirs(self.folder, exist_ok=True)
            for row in rows:
                with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as out:
                    out.write(row["_id"])
            return WriterCommitMessage()

    class NotingStore(DataSource):
        @classmethod
        def name(cls):
            return "noting_store"

        def writer(self, schema, overwrite):
            assert not overwrite
            return NotingWriter(self.options)

    spark.dataSource.register(NotingStore)
    store = tmp_path / "store"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sales LOCATION '{tmp_path}/sales'")
    for n in (1, 2):
        out = run_listings_etl(
            lines(spark, golden), bonuses(spark, golden), str(tmp_path / "out"), warehouse_table="sales.car_pricing",
            document_format="noting_store", document_options={"store": str(store), "collection": "{sink}"},
        )
        assert len(list((store / "valid_cars").iterdir())) == 6 * n
        assert len(list((store / "invalid_cars").iterdir())) == n
        assert spark.table("sales.car_pricing").count() == 6 * n
    assert out.valid_cars is None and out.car_pricing is None
    spark.sql("DROP DATABASE sales CASCADE")
