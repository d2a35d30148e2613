"""What loads promise about earlier loads, retries and corrections."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline import listing as L
from lotline.operators.lookup import bonus_lookup, lookup_drift
from lotline.operators.schemas import file_table
from lotline.plans import corrections, loads, restatement
from lotline.plans.etl import etl_frames
from lotline.plans.per_file import accepted_lines, file_outcomes
from lotline.queries.common import bonuses, events, lines
from lotline.queries.loads import _later_bonuses
from lotline.sources.stores import Store, file_stores
from lotline.sources.tables import BONUS_SCHEMA
from tests.compare import normalized


def same(a, b) -> bool:
    return normalized(a.select(*b.columns).collect()) == normalized(b.collect())


def test_restated_warehouse_equals_a_fresh_load(spark, small_dir, tmp_path):
    store = restatement.warehouse_store(spark, str(tmp_path / "old"))
    fresh = restatement.warehouse_store(spark, str(tmp_path / "new"))
    restatement.load_warehouse(store, lines(spark, small_dir), bonuses(spark, small_dir))
    restatement.load_warehouse(fresh, lines(spark, small_dir), _later_bonuses(spark, small_dir))
    before = store.rows("car_pricing").count()
    changes = restatement.restate_warehouse(store, _later_bonuses(spark, small_dir))
    for table in ("car_pricing", "quarantine"):
        assert same(store.rows(table), fresh.rows(table))
    actions = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    assert set(actions) == {"insert", "update", "delete"}
    assert store.rows("car_pricing").count() == before + actions["insert"] - actions["delete"]
    # Only the partitions of changed keys were written again.
    rewritten = [name for name in os.listdir(tmp_path / "old" / "car_pricing") if len(os.listdir(tmp_path / "old" / "car_pricing" / name)) > 1]
    assert len(rewritten) == 2
    n_changes = len(os.listdir(tmp_path / "old" / "changes"))
    assert restatement.restate_warehouse(store, _later_bonuses(spark, small_dir)).count() == 0
    assert len(os.listdir(tmp_path / "old" / "changes")) == n_changes


def test_change_that_breaks_off_leaves_the_store_as_it_was(spark, small_dir, tmp_path, monkeypatch):
    store = restatement.warehouse_store(spark, str(tmp_path))
    restatement.load_warehouse(store, lines(spark, small_dir), bonuses(spark, small_dir))
    before = store.rows("car_pricing").collect()
    monkeypatch.setitem(store.schemas, "quarantine", T.StructType([*restatement.SCHEMAS["quarantine"], T.StructField("no_such_column", T.StringType())]))
    with pytest.raises(Exception, match="no_such_column"):
        store.replace({t: store.rows("car_pricing").limit(1).withColumn("reason", F.lit("x")) for t in ("car_pricing", "quarantine")})
    assert normalized(store.rows("car_pricing").collect()) == normalized(before)


def test_swapped_lookups_swap_the_prices(spark, small_dir):
    valid = etl_frames(lines(spark, small_dir), bonuses(spark, small_dir)).valid
    old, new = bonus_lookup(bonuses(spark, small_dir)), bonus_lookup(_later_bonuses(spark, small_dir))
    there = {(r.drive_unit, r.old_price, r.new_price, r.n_rows) for r in lookup_drift(valid, old, new).collect()}
    back = {(r.drive_unit, r.new_price, r.old_price, r.n_rows) for r in lookup_drift(valid, new, old).collect()}
    assert there == back != set()
    assert lookup_drift(valid, old, old).count() == 0


class _BreakingStore(Store):
    """Takes some rows of a run, then fails, as a connection may."""

    def add(self, rows, runs):
        super().add(rows.where(F.col("_id") < "8"), runs)
        raise ConnectionError("broken off")


@pytest.mark.parametrize("kind", ["files", "tables"])
def test_retried_run_leaves_each_row_once(spark, small_dir, tmp_path, kind):
    names = [*loads.STORES, loads.FINISHED]
    stores = file_stores(str(tmp_path), names)
    if kind == "tables":
        spark.sql(f"create database if not exists retried location '{tmp_path}/tables'")
        stores = {name: Store(table=f"retried.{name}") for name in names}
    priced = stores["car_pricing"]
    breaking = _BreakingStore(priced.format, priced.options, priced.table)
    first, again = (lines(spark, small_dir).withColumn("run_name", F.lit(name)) for name in ("first", "second"))
    with pytest.raises(ConnectionError):
        loads.load_runs(first, bonuses(spark, small_dir), {**stores, "car_pricing": breaking})
    partly = {r.target: r.n_rows for r in loads.stored_totals(spark, stores).collect()}
    for run in (first, again, again):
        loads.load_runs(run, bonuses(spark, small_dir), stores)
    totals = {(r.run_name, r.target): (r.n_rows, r.avg_price) for r in loads.stored_totals(spark, stores).collect()}
    frames = etl_frames(lines(spark, small_dir), bonuses(spark, small_dir))
    for target, rows in (("valid_cars", frames.valid), ("car_pricing", frames.warehouse), ("invalid_cars", frames.invalid)):
        assert totals["first", target] == totals["second", target]
        assert totals["first", target][0] == rows.count()
    assert partly["valid_cars"] == totals["first", "valid_cars"][0]
    assert 0 < partly["car_pricing"] < totals["first", "car_pricing"][0] and "invalid_cars" not in partly


def test_cheap_listings_are_neither_staged_nor_stored(spark, tmp_path, monkeypatch):
    # Made-up lines: each outcome, a repeated line, a missing text, and a run with cheap listings only.
    rest = "2010,used,1.0,petrol,2000,red,manual"
    texts = {
        "mixed": [f"audi,a4,6999,{rest},front,D", *[f"audi,a4,7000,{rest},front,D"] * 2, f"audi,a4,7000,{rest},,D", f"audi,a4,7000,{rest},none,D", "audi,a4,1", None],
        "cheap": [f"audi,a4,1,{rest},front,D"],
    }
    rows = [(run, i, text) for run, own in texts.items() for i, text in enumerate(own)]
    landed = spark.createDataFrame(rows, "run_name string, line_id long, value string")
    lookup = spark.createDataFrame([("1", "drive_unit", "front", 100)], BONUS_SCHEMA)
    written, staged = [], loads.staged

    @contextmanager
    def watched(df, *args):
        with staged(df, *args) as found:
            written.extend(r.outcome for r in found.select("outcome").collect())
            yield found

    monkeypatch.setattr(loads, "staged", watched)
    stores = file_stores(str(tmp_path), loads.STORES)
    for names in (["mixed", "cheap"], ["cheap"]):
        loads.load_runs(landed.where(F.col("run_name").isin(names)), lookup, stores)
    assert sorted(written) == ["invalid", "loaded", "unmatched", "unparseable"]
    totals = {(r.run_name, r.target): r.n_rows for r in loads.stored_totals(spark, stores).collect()}
    assert totals == {("mixed", "valid_cars"): 2, ("mixed", "car_pricing"): 1, ("mixed", "invalid_cars"): 1}


def test_store_takes_only_what_it_lacks_of_a_run(spark, tmp_path):
    store = file_stores(str(tmp_path), ["cars"])["cars"]
    rows = spark.range(20).select(F.lit("first").alias("run_name"), F.sha2(F.col("id").cast("string"), 256).alias("_id"), "id")
    store.add(rows.where("id < 10"), ["first"])
    store.add(rows, ["first"])
    files = sorted(os.listdir(tmp_path / "cars"))
    store.add(rows, ["first"])
    assert sorted(os.listdir(tmp_path / "cars")) == files
    assert sorted(r.id for r in store.rows(spark, rows.schema).collect()) == list(range(20))


def test_days_load_alike_one_by_one_and_together(spark, odd_dir, tmp_path):
    names = [*loads.STORES, loads.FINISHED]
    daily, together = (file_stores(str(tmp_path / kind), names) for kind in ("daily", "together"))
    inputs = lines(spark, odd_dir), events(spark, odd_dir).where("publish_time < '2026-01-20'"), bonuses(spark, odd_dir)
    for last in (dt.date(2026, 1, 7), dt.date(2026, 1, 7), dt.date(2026, 1, 12), None):
        loads.run_scheduled_loads(*inputs, daily, last)
    loads.run_scheduled_loads(*inputs, together)
    report = loads.scheduled_load_report(spark, together)
    assert report.count() > 3 and same(loads.scheduled_load_report(spark, daily), report)


def test_withdrawal_equals_a_load_of_the_remaining_files(spark, odd_dir, tmp_path):
    landed, marked = lines(spark, odd_dir), F.col("file_name").contains("in/")
    store, fresh = (corrections.text_store(spark, str(tmp_path / name)) for name in ("all", "rest"))
    corrections.load_texts(store, landed, bonuses(spark, odd_dir))
    corrections.load_texts(fresh, landed.where(marked), bonuses(spark, odd_dir))
    assert corrections.withdraw_files(store, landed, ~marked).count() > 0
    for table in store.schemas:
        assert same(store.rows(table), fresh.rows(table))
    assert corrections.withdraw_files(store, landed, ~marked).count() == 0


def test_repaired_stores_hold_each_accepted_file_once(spark, small_dir, tmp_path):
    landed, lookup = lines(spark, small_dir), bonuses(spark, small_dir)
    # All notifications of every third name are taken away, to have files that were never loaded.
    notified = events(spark, small_dir).where(F.crc32("name") % 3 > 0)
    store = corrections.event_store(spark, str(tmp_path))
    corrections.load_notified(store, landed, notified, lookup)
    changes = corrections.repair_event_loads(store, landed, lookup)
    assert changes.where("n_added > 0").count() > 0
    outcomes = file_outcomes(accepted_lines(landed), lookup).where("outcome = 'loaded'")
    assert same(store.rows("car_pricing").select("file_name", "value", "bonus_price"), outcomes.select("file_name", "value", "bonus_price"))
    assert corrections.repair_event_loads(store, landed, lookup).count() == 0


def test_one_file_reads_as_a_typed_table(spark):
    # A made-up file: blank lines, a header of its own, a repeated header, ragged rows.
    texts = ["", "id,km,name,id2", "1,2.5,a,7", " 2 ,1e3,nan,8,extra", "3", "4,,b,9"]
    rows = [(i, "in/x.csv", i, text) for i, text in enumerate(texts)] + [(99, "in/y.csv", 0, "km"), (100, "in/y.csv", 1, "far")]
    table = file_table(spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string"), "in/x.csv")
    assert table.dtypes == [("id", "bigint"), ("km", "double"), ("name", "string"), ("id2", "bigint")]
    assert [tuple(r) for r in table.collect()] == [(1, 2.5, "a", 7), (2, 1000.0, None, 8), (3, None, None, None), (4, None, "b", 9)]


def test_warehouse_columns_of_bonuses_by_type(spark, small_dir):
    from lotline.queries.loads import bonus_enrichment_by_type

    rows = bonus_enrichment_by_type(spark, small_dir)
    own = etl_frames(lines(spark, small_dir), bonuses(spark, small_dir)).warehouse
    assert rows.columns == L.WAREHOUSE_COLUMNS
    assert same(rows.where(F.col("bonus_type") == L.BONUS_TYPE), own)
