"""Streaming jobs.  Each runs until the available input is consumed (availableNow) and can be restarted
from its checkpoint; a restart resumes after the last committed micro-batch and writes nothing twice."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.operators import ingest as I
from stintlab.operators import reports as rep
from stintlab.plans.ingest import LogBatch
from stintlab.schema import STAGED_SAMPLES, TYRES
from stintlab.session import materialize, new_work_dir, remove_work_dirs
from stintlab.sources.store import TableStore
from stintlab.streaming.sources import read_stream, upsert_by_key


def _run(query_builder, checkpoint: str, batch_fn, mode: str = "update"):
    q = (
        query_builder.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


# -- lap ranges ----------------------------------------------------------------


def lap_range_state(samples: DataFrame) -> DataFrame:
    """Streaming per-(race, lap) max and min of time, fuel and tyres; repeats and late rows fold in."""
    aggs = [F.max("time_s").alias("_t1"), F.min("time_s").alias("_t0"), F.max("fuel").alias("_f1"), F.min("fuel").alias("_f0")]
    for t in TYRES:
        aggs += [F.max(t).alias(f"{t}_max"), F.min(t).alias(f"_{t}_min")]
    g = samples.groupBy("race_id", "lap").agg(*aggs)
    return g.select(
        "race_id", "lap",
        (F.col("_t1") - F.col("_t0")).alias("lap_span_s"),
        (F.col("_f1") - F.col("_f0")).alias("fuel_range"),
        *[(F.col(f"{t}_max") - F.col(f"_{t}_min")).alias(f"{t}_range") for t in TYRES],
        *[F.col(f"{t}_max") for t in TYRES],
    )


def run_lap_ranges(samples_stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the store's lap_ranges table equal to lap_ranges over everything streamed so far."""
    _run(lap_range_state(samples_stream), checkpoint, lambda df, _id: upsert_by_key(store, "lap_ranges", df, ["race_id", "lap"]))
    return store.read("lap_ranges")


def stream_lap_ranges(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore(spark, new_work_dir(spark, "stream-laps"))
    return run_lap_ranges(read_stream(spark, folder, "race_samples"), store, f"{store.root}/_checkpoints/lap_ranges")


# -- refuelling alerts ---------------------------------------------------------


def run_fuel_pit_alerts(samples_stream: DataFrame, store: TableStore, checkpoint: str, limit: float = 50.0) -> DataFrame:
    """Emit a (race_id, lap) alert once, the first time its fuel range seen so far exceeds `limit`."""
    state = samples_stream.groupBy("race_id", "lap").agg((F.max("fuel") - F.min("fuel")).alias("fuel_range"))
    over = state.filter(F.col("fuel_range") > limit).select("race_id", "lap")

    def emit(df: DataFrame, batch_id: int) -> None:
        if store.exists("fuel_pit_alerts"):
            df = df.join(store.read("fuel_pit_alerts").select("race_id", "lap"), ["race_id", "lap"], "left_anti")
        with store.transaction() as tx:
            tx.append("fuel_pit_alerts", df.withColumn("batch_id", F.lit(batch_id).cast("long")))

    _run(over, checkpoint, emit)
    return store.read("fuel_pit_alerts").select("race_id", "lap")


def stream_fuel_pit_alerts(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore(spark, new_work_dir(spark, "stream-alerts"))
    return run_fuel_pit_alerts(read_stream(spark, folder, "race_samples"), store, f"{store.root}/_checkpoints/alerts")


# -- race finder ---------------------------------------------------------------


def _refresh_finder(store: TableStore, hours: int) -> None:
    if not (store.exists("race_lengths") and store.exists("finder_meta")):
        return
    lengths = store.read("race_lengths").filter(rep.in_band(F.col("total_time_s"), hours)).select("race_id")
    found = store.read("finder_meta").join(lengths, "race_id").select(*rep.FINDER_COLUMNS).distinct()
    store.overwrite("race_finder", found)


def run_race_finder(samples_stream: DataFrame, meta_stream: DataFrame, store: TableStore, checkpoint: str, hours: int = 3) -> DataFrame:
    """Keep the race finder's list current: per-race max time as streaming state, metadata appended as it comes."""
    lengths = samples_stream.groupBy("race_id").agg(F.max("time_s").alias("total_time_s"))

    def on_lengths(df: DataFrame, _id: int) -> None:
        upsert_by_key(store, "race_lengths", df, ["race_id"])
        _refresh_finder(store, hours)

    def on_meta(df: DataFrame, _id: int) -> None:
        store.append("finder_meta", df.select(*rep.FINDER_COLUMNS))
        _refresh_finder(store, hours)

    _run(lengths, f"{checkpoint}/lengths", on_lengths)
    _run(meta_stream, f"{checkpoint}/meta", on_meta, mode="append")
    if not store.exists("race_finder"):
        return store.spark.createDataFrame([], meta_stream.select(*rep.FINDER_COLUMNS).schema)
    return store.read("race_finder")


def stream_race_finder(spark: SparkSession, folder: str, hours: int = 3, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore(spark, new_work_dir(spark, "stream-finder"))
    return run_race_finder(
        read_stream(spark, folder, "race_samples"), read_stream(spark, folder, "race_meta"), store,
        f"{store.root}/_checkpoints/finder", hours,
    )


# -- log ingest ----------------------------------------------------------------


# Landed log lines carry a bucket by a hash of their file path, and are stored sorted by it, so a
# trigger skips the row groups without files that it needs.
LINE_BUCKETS = 64
LAST_BATCH = "last_batch"


def _line_bucket(path: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(path), F.lit(LINE_BUCKETS)).cast("int")


def _checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint folder; a new folder has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _land(store: TableStore, name: str, rows: DataFrame, batch_id: int, checkpoint: str, key: Sequence[str]) -> None:
    """Append a micro-batch once: its number commits with its rows, and a replay of it is skipped.

    Batch numbers start anew with each checkpoint, and so does the reading of the source.  Where the table
    holds rows that came by another checkpoint, rows whose `key` it has are left out.
    """
    stream = _checkpoint_id(store.spark, checkpoint)
    last = store.property(name, LAST_BATCH, {}) if store.exists(name) else {}
    if batch_id <= last.get(stream, -1):
        return
    if set(last) - {stream}:
        rows = rows.join(store.read(name).select(*key), list(key), "left_anti").select(*rows.columns)
    with store.transaction() as tx:
        tx.append(name, rows)
        tx.set_property(name, LAST_BATCH, {**last, stream: batch_id})


def ingest_files(store: TableStore, files: DataFrame) -> None:
    """Ingest the requests for `files` (file_path) from all their lines landed so far.

    Results of an earlier ingest of the same requests are replaced, so a file may arrive in parts and
    in any order, and a repeated call changes nothing.  Requests whose file has not arrived wait.
    Only bucket numbers (at most LINE_BUCKETS) reach the driver.
    """
    if not (store.exists("stream_lines") and store.exists("stream_requests")):
        return
    made: list[str] = []
    requests = store.read("stream_requests").join(files, "file_path", "left_semi")
    requests = materialize(store.spark, requests, "stream-requests", made)
    buckets = [r[0] for r in requests.select(_line_bucket(F.col("file_path"))).distinct().collect()]
    if buckets:
        lines = store.read("stream_lines").filter(F.col("_bucket").isin(buckets)).drop("_bucket")
        batch = LogBatch(store.spark, lines.join(requests.select("file_path"), "file_path", "left_semi"), requests)
        # The layout has one row per file that has any line.
        batch.requests = requests.join(batch.layout, "file_path", "left_semi")
        if not batch.requests.isEmpty():
            valid = materialize(store.spark, batch.valid_requests(), "valid-requests", batch.work_dirs)
            # Each task sorts its samples by bucket to write them, so tasks get even shares, however large the batch.
            samples = I.clean_samples(I.tag_requests(batch.parsed(), valid)).hint("rebalance", "request_id")
            upsert_by_key(store, "staged_samples", samples, ["request_id"], replaced=batch.requests)
            upsert_by_key(store, "rejected_requests", batch.request_problems(), ["request_id"], replaced=batch.requests)
            upsert_by_key(store, "rejected_files", I.validate_logs(batch.layout), ["file_path"], replaced=batch.requests)
        batch.release()
    remove_work_dirs(store.spark, made)


def run_log_ingest(lines_stream: DataFrame, requests_stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the staged samples of every request current as its file's lines and the request itself arrive."""
    store.create_if_absent("staged_samples", STAGED_SAMPLES)

    def on_lines(df: DataFrame, batch_id: int) -> None:
        landed = df.withColumn("_bucket", _line_bucket(F.col("file_path"))).sortWithinPartitions("_bucket")
        _land(store, "stream_lines", landed, batch_id, f"{checkpoint}/lines", ["file_path", "line_no"])
        ingest_files(store, df.select("file_path").distinct())

    def on_requests(df: DataFrame, batch_id: int) -> None:
        _land(store, "stream_requests", df, batch_id, f"{checkpoint}/requests", ["request_id"])
        ingest_files(store, df.select("file_path").distinct())

    _run(lines_stream, f"{checkpoint}/lines", on_lines, mode="append")
    _run(requests_stream, f"{checkpoint}/requests", on_requests, mode="append")
    return store.read("staged_samples")


def stream_log_ingest(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore(spark, new_work_dir(spark, "stream-ingest"))
    return run_log_ingest(
        read_stream(spark, folder, "logger_lines"), read_stream(spark, folder, "upload_requests"), store,
        f"{store.root}/_checkpoints/ingest",
    )
