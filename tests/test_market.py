"""Jobs on listings over time, against rows worked out by hand from made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from lotline.operators.lookup import bonus_lookup, bonus_side, classify_texts, lookup_drift
from lotline.operators.market import monthly_price_index, suggested_drive_units, time_on_market
from lotline.operators.parsing import parse_listing_text
from lotline.operators.schemas import infer_file_schemas
from lotline.plans.etl import etl_frames
from lotline.queries import market
from lotline.sources.tables import BONUS_SCHEMA
from tests.test_plans import plan_text

A4 = "audi,a4,10000,2010,used,1.0,petrol,2000,red,manual,front,D"
A4_AGAIN = "audi,a4,10000,2010,used,1,petrol,2000,red,manual,front,D"
DEARER = "audi,a4,12000,2010,used,1.0,petrol,2000,red,manual,front,D"
REAR = "audi,a4,8000,2011,used,1.0,petrol,2000,red,manual,rear,D"
NO_UNIT = "audi,a4,9000,2010,used,1.0,petrol,2000,red,manual,,D"
NO_PEERS = "saab,9,9000,2010,used,1.0,petrol,2000,red,manual,,D"

FILES = {"in/a.csv": ["make,model", A4, A4, REAR], "in/b.csv": [A4, DEARER, NO_UNIT, NO_PEERS], "c.csv": [A4_AGAIN]}
UPLOADS = [("in/a.csv", 1, 10), ("in/a.csv", 2, 1), ("in/a.csv", 2, 1), ("in/b.csv", 2, 5), ("gone.csv", 1, 1)]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, no, text) for name, texts in FILES.items() for no, text in enumerate(texts)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "line_id long, file_name string, line_no long, value string")


@pytest.fixture(scope="module")
def uploads(spark):
    return spark.createDataFrame([(n, dt.datetime(2026, m, d, tzinfo=dt.timezone.utc)) for n, m, d in UPLOADS], "name string, event_time timestamp")


def lookup(spark, *documents):
    return spark.createDataFrame([(i, "drive_unit", unit, price) for i, unit, price in documents], BONUS_SCHEMA)


def test_listing_is_followed_through_its_files(lines, uploads):
    listings = time_on_market(lines, uploads).collect()
    assert len(listings) == 5
    found = {(r.price, r.drive_unit): (r.n_files, r.first_seen, r.last_seen) for r in listings}
    # Two texts of one listing in three files, one of which was never notified.
    n_files, first, last = found[10000, "front"]
    assert n_files == 3 and (last - first) == dt.timedelta(days=26)
    n_files, first, last = found[12000, "front"]
    assert n_files == 1 and first == last


def test_price_index_compares_like_with_like(lines, uploads):
    months = monthly_price_index(lines, uploads).orderBy("month").collect()
    # January: one a4 of 2010 at 10,000 and one of 2011. February: two of 2010, at 10,500 on average.
    assert [(r.month, r.n_listings, r.n_segments, r.price_change) for r in months] == [
        (dt.date(2026, 1, 1), 2, 0, None), (dt.date(2026, 2, 1), 3, 1, pytest.approx(1.05)),
    ]
    assert [r.price_index for r in months] == pytest.approx([100, 105])


def test_peers_suggest_a_drive_unit(spark, lines):
    bonuses = lookup(spark, ("1", "front", 100), ("2", "rear", 200))
    texts = parse_listing_text(lines.select("value").distinct())
    found = {r.value: r for r in suggested_drive_units(classify_texts(texts, bonus_side(bonus_lookup(bonuses)))).collect()}
    columns = ("suggested_drive_unit", "bonus_price", "n_peers", "n_agree")
    assert {v: tuple(r[c] for c in columns) for v, r in found.items()} == {NO_UNIT: ("front", 100, 4, 3), NO_PEERS: (None, None, 0, 0)}


def test_drift_compares_bonuses_and_not_documents(spark, lines):
    earlier = lookup(spark, ("1", "front", 100), ("2", "rear", 200), ("3", "all", None), ("4", "awd", 5), ("5", "rear", 7))
    later = lookup(spark, ("9", "front", 100), ("5", "rear", 7), ("4", "awd", None))
    valid = etl_frames(lines, earlier).valid
    found = {tuple(r) for r in lookup_drift(valid, bonus_lookup(earlier), bonus_lookup(later)).collect()}
    assert found == {("rear", 200, 7, 1), ("awd", 5, None, 0)}


def test_each_file_has_its_own_columns(spark):
    texts = {"x": [" ", "id,km,id", "1,2,nan", "2,2.5", "id,km,id"], "y": ["km"], "z": ["n,empty", "99999999999999999999,", "+1,NaN"]}
    rows = [(i, name, i, text) for name, own in texts.items() for i, text in enumerate(own)]
    found = infer_file_schemas(spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string"))
    assert sorted(map(tuple, found.collect())) == [
        ("x", 0, "id", "string", 3, 0), ("x", 1, "km", "string", 3, 0), ("x", 2, "id", "string", 3, 2),
        ("y", 0, "km", None, 0, 0),
        ("z", 0, "n", "double", 2, 0), ("z", 1, "empty", None, 2, 2),
    ]


def frame(spark, files):
    rows = [(name, text) for name, texts in files for text in texts]
    return spark.createDataFrame([(i, name, i, text) for i, (name, text) in enumerate(rows)], "line_id long, file_name string, line_no long, value string")


def times(spark, *uploads):
    at = [(name, day and dt.datetime(2026, *day, tzinfo=dt.timezone.utc)) for name, day in uploads]
    return spark.createDataFrame(at, "name string, event_time timestamp")


def test_odd_texts_of_one_listing_are_one(spark):
    # Made-up texts, each list one listing: signs, zeros, NaN, infinity, white space around numbers, further fields.
    same = [
        ["a-b,m,1,2,,0.0,,,x,,,", "a b,m,+1, 2 ,,-0,,nan,x,,,,more"],
        ["a,m,1,2,,nan,,NaN,x,,,", "a,m,1,2,,-NAN,,+nan,x,,,"],
        ["a,m,1,2,,-inf,,1e-7,x,,,", "a,m,1,2,,-Infinity,,0.0000001,x,,,"],
        ["a,m,1,2,,0.1,,123456789.125,x,,,", "a,m,1,2,,.1,,1.23456789125e8,x,,,"],
        ["a,m,1,2,, 5,,-0.0,x ,,,", "a,m,1,2,,5.,,0,x ,,,"],
    ]
    first, second = zip(*same)
    landed = frame(spark, [("f", [*first, *second, None, "a,m,x"]), ("g", second), (None, second[:1])])
    found = time_on_market(landed, times(spark, ("f", (1, 5)), ("f", None), ("g", None)))
    rows = {tuple(map(str, r[:12])): r for r in found.collect()}
    parsed = {tuple(map(str, r)) for r in parse_listing_text(landed).where("reason is null").groupBy(*found.columns[:12]).count().drop("count").collect()}
    assert set(rows) == parsed and len(rows) == found.count() == len(same)
    assert sorted(r.n_files for r in rows.values()) == [2, 2, 2, 2, 3]
    assert {r.first_seen == r.last_seen for r in rows.values()} == {True}


def test_price_index_over_months_without_common_segments(spark):
    # Made-up files: the a4 is missing in February, the golf in March, and one file has no time.
    golf = "vw,golf,8000,2010,used,1.0,petrol,2000,red,manual,front,C"
    files = [("jan", [A4, A4, golf, None]), ("feb", [A4, golf + "1", golf + "2", golf.replace("8000", "6999")]), ("mar", [DEARER]), ("apr", [DEARER + "1", REAR, "vw,golf,9000"]), ("never", [REAR + "1"])]
    uploads = times(spark, ("jan", (1, 5)), ("feb", (2, 5)), ("feb", (2, 1)), ("mar", (3, 5)), ("apr", (4, 5)), ("never", None), ("apr", None))
    months = monthly_price_index(frame(spark, files), uploads).orderBy("month").collect()
    assert [(r.month.month, r.n_listings, r.n_segments, r.price_change, r.price_index) for r in months] == [
        (1, 2, 0, None, 100), (2, 2, 1, 1, 100), (3, 1, 0, None, 100), (4, 2, 1, 1, 100),
    ]


def test_listings_are_shuffled_as_lines_once_for_files_and_once_for_listings(lines, uploads):
    text = plan_text(time_on_market(lines, uploads))
    keys = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(keys) == 3 and not any("mileage" in line for line in keys)


def test_price_index_reads_lines_once_and_drops_cheap_ones_before_a_shuffle(spark, small_dir):
    text = plan_text(market.monthly_price_index(spark, small_dir))
    assert text.count("listing_lines.parquet") == 1
    before_shuffle = text[:text.index("Arguments: hashpartitioning(value")]
    assert ">= 7000" in before_shuffle
