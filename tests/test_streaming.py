"""Streaming jobs: results independent of micro-batching, restarts and replays add nothing."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotline.queries import streams
from lotline.queries.sql import load_sql
from lotline.sources.tables import UPLOAD_EVENTS_SCHEMA, read_text_lines
from lotline.streaming import events as ev
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _split_events(src_dir: str, dst: str, parts: int) -> None:
    """Lays the notification table out as ``parts`` files in publish order, oldest first."""
    table = pq.read_table(os.path.join(src_dir, "upload_events.parquet")).sort_by("publish_time")
    n = table.num_rows
    base = time.time() - 10_000
    os.makedirs(dst, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (base + i, base + i))


@pytest.fixture(scope="module")
def odd_events(tmp_path_factory):
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("parts", [1, 5])
def test_event_dedup_any_batching_and_restart(spark, tmp_path, odd_events, parts):
    source, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    _split_events(odd_events, source, parts)
    ev.start_event_dedup(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    result = spark.read.schema(UPLOAD_EVENTS_SCHEMA).parquet(sink)
    assert_same_rows(result, odd_events, load_sql()["stream_event_dedup"])
    # A restart from the checkpoint finds nothing new and emits nothing twice.
    ev.start_event_dedup(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    again = spark.read.schema(UPLOAD_EVENTS_SCHEMA).parquet(sink)
    assert again.count() == result.count() == again.select("event_id").distinct().count()


def test_uploads_per_hour_keep_their_state_apart(spark, tmp_path, odd_events):
    """Writing one file does not put the state of all partitions into one task."""
    source, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    _split_events(odd_events, source, 1)
    query = ev.start_uploads_per_hour(spark, source, sink, ckpt)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    done = [info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info]
    versions = [v for v in os.listdir(sink) if v.startswith("version=")]
    # Each batch removes repeats in one stage and adds up hours in another.
    assert done.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2 * len(versions)


@pytest.mark.parametrize("parts", [1, 7])
def test_uploads_per_hour_any_batching(spark, tmp_path, odd_events, parts):
    source, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    _split_events(odd_events, source, parts)
    ev.start_uploads_per_hour(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(ev.read_hourly_totals(spark, sink), odd_events, load_sql()["stream_uploads_per_hour"])
    # One data file of each version holds every hour, however many micro-batches ran.
    versions = [os.path.join(sink, v) for v in os.listdir(sink) if v.startswith("version=")]
    assert versions
    for version in versions:
        assert len([f for f in os.listdir(version) if f.endswith(".parquet")]) == 1
    ev.start_uploads_per_hour(spark, source, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(ev.read_hourly_totals(spark, sink), odd_events, load_sql()["stream_uploads_per_hour"])


def _land(landing: str, rel: str, lines: list[str]) -> None:
    path = os.path.join(landing, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def _docs(spark, out, sink):
    path = os.path.join(out, sink)
    return spark.read.json(path).count() if os.path.exists(path) else 0


def test_relative_names_survive_percent_encoding(spark, tmp_path):
    landing = str(tmp_path / "land ing")
    # Made-up object names with characters that paths encode.
    names = ["in/a+b.csv", "in/x %20y ü.csv", "main/in/z#1.csv"]
    for name in names:
        _land(landing, name, ["a,b"])
    got = sorted(r.file_name for r in read_text_lines(spark, landing).select("file_name").distinct().collect())
    assert got == sorted(names)


def test_relative_names_under_an_object_store_root(spark):
    from lotline.sources.tables import root_prefix, with_relative_name

    assert root_prefix("s3a://drop/landing/") == "s3a://drop/landing/"
    assert root_prefix("file:///tmp/landing") == "/tmp/landing/"
    # Made-up scan paths as an object-store connector reports them.
    df = spark.createDataFrame([("s3a://drop/landing/in/a%20b%2Bc.csv",), ("s3a://drop/landing/bin/d.csv",)], "p string")
    got = sorted(r.file_name for r in with_relative_name(df, "p", "s3a://drop/landing").collect())
    assert got == ["bin/d.csv", "in/a b+c.csv"]


def test_notification_table_stored_as_a_folder_in_any_order(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/upload_events.parquet")
    newest_first = table.repartitionByRange(4, F.desc("publish_time"))
    newest_first.write.parquet(str(tmp_path / "upload_events.parquet"))
    for job in (streams.stream_event_dedup, streams.stream_uploads_per_hour):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(job(spark, small_dir).collect())
    assert streams.stream_event_dedup(spark, str(tmp_path)).count() == table.select("event_id").distinct().count()


def test_dedup_forgets_ids_after_the_redelivery_window(spark, tmp_path, odd_events):
    source, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    _split_events(odd_events, source, 3)
    deduped = ev.dedup_notifications(ev.notification_stream(spark, source, 1), "0 seconds")
    query = deduped.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(sink)
    query.awaitTermination()
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) > 0 and kept[-1] < max(kept)
