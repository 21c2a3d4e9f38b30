"""Streaming jobs end equal to their batch counterparts, whatever the arrival order, across a restart."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from stintlab.operators import ranges as R
from stintlab.operators import reports as rep
from stintlab.plans import ingest as ingest_jobs
from stintlab.sources.store import TableStore
from stintlab.sources.tables import Tables
from stintlab.streaming import jobs
from stintlab.streaming.sources import read_stream

from .conftest import data_dir
from .frames import spark_rows


def landing(source_folder: str, table: str, parts: int, seed: int = 3) -> tuple[str, list]:
    """Split a table's rows, shuffled so rows arrive late and out of order, into `parts` Parquet files."""
    rows = pq.read_table(os.path.join(source_folder, f"{table}.parquet"))
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [sorted(order[i::parts]) for i in range(parts)]
    base = tempfile.mkdtemp(prefix="stintlab-landing-")
    return f"{base}/{table}.parquet", [rows.take(c) for c in chunks]


def publish(folder: str, chunks, upto: int, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:04d}.parquet"))


def test_lap_ranges_stream_with_restart(spark):
    folder = data_dir("sf0.001")
    target, chunks = landing(folder, "race_samples", 5)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stintlab-stream-"))
    checkpoint = f"{store.root}/_cp"
    publish(target, chunks, 2)
    base = os.path.dirname(target)
    jobs.run_lap_ranges(read_stream(spark, base, "race_samples", 1), store, checkpoint)
    publish(target, chunks, 5, start=2)
    got = jobs.run_lap_ranges(read_stream(spark, base, "race_samples", 1), store, checkpoint)
    want = R.lap_ranges(Tables(spark, folder).race_samples)
    assert spark_rows(got) == spark_rows(want)


def test_fuel_alerts_once_each(spark):
    folder = data_dir("sf0.01")
    target, chunks = landing(folder, "race_samples", 4)
    publish(target, chunks, 4)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stintlab-stream-"))
    got = jobs.run_fuel_pit_alerts(read_stream(spark, os.path.dirname(target), "race_samples", 1), store, f"{store.root}/_cp")
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    want = rep.fuel_pit_laps(R.lap_ranges(Tables(spark, folder).race_samples))
    assert sorted(rows) == sorted(tuple(r) for r in want.collect())


def test_race_finder_stream(spark):
    folder = data_dir("sf0.01")
    samples, s_chunks = landing(folder, "race_samples", 3)
    meta, m_chunks = landing(folder, "race_meta", 2)
    base = os.path.dirname(samples)
    publish(samples, s_chunks, 3)
    publish(base + "/race_meta.parquet", m_chunks, 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stintlab-stream-"))
    got = jobs.run_race_finder(
        read_stream(spark, base, "race_samples", 1), read_stream(spark, base, "race_meta", 1), store, f"{store.root}/_cp"
    )
    t = Tables(spark, folder)
    assert spark_rows(got) == spark_rows(rep.races_by_duration(t.race_samples, t.race_meta, 3))


@pytest.mark.parametrize("requests_first", [True, False])
def test_log_ingest_stream(spark, requests_first):
    folder = data_dir("sf0.001")
    lines, l_chunks = landing(folder, "logger_lines", 1)
    reqs, r_chunks = landing(folder, "upload_requests", 1)
    base = os.path.dirname(lines)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stintlab-stream-"))
    cp = f"{store.root}/_cp"
    publish(base + "/upload_requests.parquet", r_chunks, 1)
    if requests_first:
        os.makedirs(lines, exist_ok=True)
        jobs.run_log_ingest(read_stream(spark, base, "logger_lines"), read_stream(spark, base, "upload_requests"), store, cp)
    publish(lines, l_chunks, 1)
    got = jobs.run_log_ingest(read_stream(spark, base, "logger_lines"), read_stream(spark, base, "upload_requests"), store, cp)
    want = ingest_jobs.ingest_logs(spark, folder)
    assert spark_rows(got) == spark_rows(want)


def test_log_ingest_with_a_new_checkpoint(spark):
    """New files count, and files read before don't count twice."""
    folder = data_dir("sf0.001")
    lines, l_chunks = landing(folder, "logger_lines", 2)
    reqs, r_chunks = landing(folder, "upload_requests", 1)
    base = os.path.dirname(lines)
    store = TableStore(spark, tempfile.mkdtemp(prefix="stintlab-stream-"))
    publish(base + "/upload_requests.parquet", r_chunks, 1)
    for checkpoint, files in (("one", 1), ("two", 2)):
        publish(lines, l_chunks, files)
        streams = [read_stream(spark, base, name) for name in ("logger_lines", "upload_requests")]
        got = jobs.run_log_ingest(*streams, store, f"{store.root}/_{checkpoint}")
    assert spark_rows(got) == spark_rows(ingest_jobs.ingest_logs(spark, folder))


def test_ingest_does_not_read_the_lines_again_to_store_its_results(spark, monkeypatch):
    folder, store = data_dir("sf0.001"), TableStore(spark, tempfile.mkdtemp(prefix="stintlab-stream-"))
    plans, real = [], jobs.upsert_by_key

    def upsert(store, name, changes, keys, **kept):
        plans.extend(x._jdf.queryExecution().executedPlan().toString() for x in (changes, kept["replaced"]))
        real(store, name, changes, keys, **kept)

    monkeypatch.setattr(jobs, "upsert_by_key", upsert)
    got = jobs.stream_log_ingest(spark, folder, store)
    assert len(plans) == 6 and not any("/stream_lines/" in p or "/stream_requests/" in p for p in plans)
    assert spark_rows(got) == spark_rows(ingest_jobs.ingest_logs(spark, folder))
