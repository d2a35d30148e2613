"""Small input tables built by the tests.

All listing lines, file names, document ids and notifications here are made up for the
tests; they only exercise the cleaning rules.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "make,model,priceUSD,year,condition,mileage,fuel_type,volume(cm3),color,transmission,drive_unit,segment"

# One uploaded file with every quirk of the feed, in file order.
GOLDEN_LINES = [
    HEADER,
    "audi,a4,7000,2008,used,162000.0,petrol,1800.0,red,manual,front,D",
    "audi,a4,7000,2008,used,162000.0,petrol,1800.0,red,manual,front,D",
    "audi,a3,6999,2005,used,210000.0,diesel,1900.0,blue,manual,front,C",
    "alfa-romeo,g-t,9000,2007,used,90000.0,petrol,2000.0,red,manual,rear,S",
    "alfa romeo,g-t,9000,2007,used,90000,petrol,2000,red,manual,rear,S",
    "tesla,s,120000,2019,new,0.0,electric,,white,auto,all,",
    "nissan,leaf,15000,2015,used,40000.5,electric,nan,blue,auto,front,C",
    "bmw,x5,100000,2018,used,12000.0,diesel,3000.0,black,auto,,J",
    "lada,niva,1000,1995,parts,300000.0,petrol,1700.0,green,manual,,J",
    HEADER,
    "maker,one,50000,2019,new,0.0,petrol,2000.0,red,auto,rear,S",
    "mazda,6,8000,2010,used,150000.0,petrol,2000.0,gray,auto,front,D,extra",
]

# Bonus documents: a repeated key (rear), a key no listing has, and a document of
# another type whose value would win for 'front' if the type were ignored.
GOLDEN_BONUSES = [
    ("b0", "color", "front", 9999),
    ("b1", "drive_unit", "front", 100),
    ("b2", "drive_unit", "rear", 200),
    ("b3", "drive_unit", "all", 300),
    ("b4", "drive_unit", "rear", 250),
    ("b5", "drive_unit", "part-time", 400),
]


def write_lines(folder: str, files: dict[str, list[str]], first_line_id: int = 1) -> None:
    """Writes ``listing_lines.parquet``: the lines of each file in order."""
    ids, names, nos, values = [], [], [], []
    line_id = first_line_id
    for name, lines in files.items():
        for no, value in enumerate(lines):
            ids.append(line_id)
            names.append(name)
            nos.append(no)
            values.append(value)
            line_id += 1
    table = pa.table(
        {
            "line_id": pa.array(ids, pa.int64()),
            "file_name": pa.array(names, pa.string()),
            "line_no": pa.array(nos, pa.int64()),
            "value": pa.array(values, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, "listing_lines.parquet"))


def write_bonuses(folder: str, docs: list[tuple]) -> None:
    ids, types, values, prices = zip(*docs) if docs else ((), (), (), ())
    table = pa.table(
        {
            "_id": pa.array(ids, pa.string()),
            "type": pa.array(types, pa.string()),
            "value": pa.array(values, pa.string()),
            "price": pa.array(prices, pa.int64()),
        }
    )
    pq.write_table(table, os.path.join(folder, "bonus_prices.parquet"))


def golden_folder(folder: str, files: dict[str, list[str]] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    write_lines(folder, files or {"in/dealer-a/golden.csv": GOLDEN_LINES})
    write_bonuses(folder, GOLDEN_BONUSES)
    return folder


def write_events(folder: str, events: list[tuple]) -> None:
    """Writes ``upload_events.parquet`` from (event_id, name, event_time) tuples."""
    import datetime as dt

    ids, names, times = zip(*events)
    table = pa.table(
        {
            "event_id": pa.array(ids, pa.string()),
            "bucket": pa.array(["test-bucket"] * len(ids), pa.string()),
            "name": pa.array(names, pa.string()),
            "content_type": pa.array([None] * len(ids), pa.string()),
            "size_bytes": pa.array([100] * len(ids), pa.int64()),
            "event_time": pa.array(times, pa.timestamp("us", tz="UTC")),
            "publish_time": pa.array([t + dt.timedelta(seconds=5) for t in times], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, "upload_events.parquet"))
