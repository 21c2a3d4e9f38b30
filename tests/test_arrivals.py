"""Stores and streams under stops, replays, overlaps and files that arrive in parts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stintlab.plans import ingest as ingest_jobs
from stintlab.plans import load as L
from stintlab.sources.store import CommitConflict, TableStore
from stintlab.sources.tables import Tables
from stintlab.streaming import jobs
from stintlab.streaming.sources import read_stream

from .conftest import data_dir
from .frames import spark_rows
from .test_streaming import landing, publish


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stintlab-arrivals-"))


def test_log_files_in_parts_with_a_stop_after_a_commit(spark, monkeypatch):
    folder = data_dir("sf0.001")
    lines, chunks = landing(folder, "logger_lines", 3)
    base, store = os.path.dirname(lines), new_store(spark)
    publish(lines, chunks, 3)
    half = pq.read_table(os.path.join(folder, "upload_requests.parquet"))
    publish(base + "/upload_requests.parquet", [half], 1)

    def run():
        streams = read_stream(spark, base, "logger_lines", 1), read_stream(spark, base, "upload_requests", 1)
        return jobs.run_log_ingest(*streams, store, f"{store.root}/_cp")

    real, calls = jobs.ingest_files, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped after the lines were committed")
        real(*args)

    monkeypatch.setattr(jobs, "ingest_files", stop_once)
    with pytest.raises(Exception, match="stopped after"):
        run()
    got = run()
    batch_store = new_store(spark)
    want = ingest_jobs.ingest_logs(spark, folder, batch_store)
    assert spark_rows(got) == spark_rows(want)
    assert store.read("stream_lines").count() == Tables(spark, folder).logger_lines.count()
    # the batch job keeps its other results too
    accepted = Tables(spark, folder).upload_requests.count() - batch_store.read("rejected_requests").count()
    assert batch_store.read("race_meta").count() == accepted
    assert batch_store.read("rejected_files").count() > 0


def test_a_stop_while_a_manifest_is_written(spark):
    store = new_store(spark)
    store.append("t", spark.range(3))
    # what a stopped writer leaves behind: the unfinished file under its own name
    open(f"{store.root}/_manifests/.v0000000002.json.stopped", "w").close()
    store.append("t", spark.range(2))
    assert TableStore(spark, store.root).read("t").count() == 5


def test_only_one_of_two_overlapping_commits_wins(spark):
    store = new_store(spark)
    first, second = store.begin(), store.begin()
    first.append("t", spark.range(1))
    second.append("t", spark.range(2))
    first.commit()
    with pytest.raises(CommitConflict):
        second.commit()
    assert store.read("t").count() == 1


def test_rejected_requests_are_recorded_when_nothing_loads(spark):
    folder = data_dir("sf0.001")
    t, store = Tables(spark, folder), new_store(spark)
    nothing = t.upload_requests.withColumn("hours", F.lit(5))
    for _ in range(2):
        assert L.load_races(spark, t.logger_lines, nothing, store).count() == 0
    assert store.read("rejected_requests").count() == nothing.count()
