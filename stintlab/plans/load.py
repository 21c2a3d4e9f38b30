"""The upload job: raw logs and requests to stored extended races, race metadata and the last-upload pointer.

One load builds a single lazy plan per output, writes the new sample and metadata files,
and commits samples, metadata, the loaded-request log, the quarantine and the pointer as
one store version.  A load that stops before its commit leaves nothing visible, and a
rerun skips every request the log already holds, so each valid request is loaded
exactly once however often the job is restarted.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintlab.operators import extend as X
from stintlab.operators import ingest as I
from stintlab.plans.ingest import LogBatch
from stintlab.schema import EXTENDED_SAMPLES, RACE_IDS, RACE_META, RACE_SAMPLES, SAMPLE_COLUMNS
from stintlab.session import materialize, new_work_dir
from stintlab.sources.store import TableStore
from stintlab.sources.tables import Tables, table_path

# Stored seq = copy_no * SEQ_STRIDE + seq, so a race's stored seq stays unique and ordered.
SEQ_STRIDE = 1 << 32

LOADED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("race_id", T.StringType()),
        T.StructField("samples", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
REJECTED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)
REJECTED_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("missing_keys", T.ArrayType(T.StringType())),
        T.StructField("missing_channels", T.ArrayType(T.StringType())),
        T.StructField("repeated_channels", T.ArrayType(T.StringType())),
        T.StructField("load_id", T.StringType()),
    ]
)
STORE_TABLES = {
    "race_samples": RACE_SAMPLES,
    "race_meta": RACE_META,
    "last_upload": RACE_IDS,
    "comparison": RACE_IDS,
    "loaded_requests": LOADED_REQUESTS,
    "rejected_requests": REJECTED_REQUESTS,
    "rejected_files": REJECTED_FILES,
}
APPENDED_COLUMNS = ["request_id", "race_id", "copy_no", "seq", *SAMPLE_COLUMNS]


def create_store_tables(store: TableStore) -> None:
    """Create the store's tables that do not exist yet."""
    with store.transaction() as tx:
        for name, schema in STORE_TABLES.items():
            tx.create(name, schema)


def load_races(spark: SparkSession, lines: DataFrame, requests: DataFrame, store: TableStore) -> DataFrame:
    """Load every valid request not loaded before; returns the extended rows appended by this run.

    Each request's samples are extended with the request's own hours and cut.  The rows
    appended to race_samples carry a stored seq of copy_no * 2^32 + seq.  Requests and files
    that cannot be loaded are recorded once, also when nothing else is loaded.  The load
    commits only onto the version whose loaded requests it has read: of two loads that overlap, the
    later one to finish raises CommitConflict and can simply run again.
    """
    create_store_tables(store)
    load_id = uuid.uuid4().hex
    batch = LogBatch(spark, lines, requests)
    tx = store.begin()
    done = store.read("loaded_requests", tx.base).select("request_id")
    made = batch.work_dirs
    valid = materialize(spark, batch.valid_requests().join(done, "request_id", "left_anti"), "valid-requests", made)
    known = store.read("rejected_requests", tx.base).select("request_id")
    problems = batch.request_problems().join(known, "request_id", "left_anti")
    known = store.read("rejected_files", tx.base).select("file_path")
    bad = I.validate_logs(batch.layout).join(known, "file_path", "left_anti")
    for name, rejects in (("rejected_requests", problems), ("rejected_files", bad)):
        if not rejects.isEmpty():
            tx.append(name, rejects.withColumn("load_id", F.lit(load_id)))
    if valid.isEmpty():
        tx.commit()
        batch.release()
        schema = T.StructType([T.StructField("request_id", T.LongType())] + list(EXTENDED_SAMPLES.fields))
        return spark.createDataFrame([], schema)
    tagged = I.tag_requests(batch.parsed(), valid)
    staged = I.clean_samples(tagged).join(valid.select("request_id", "cut", "hours"), "request_id")
    staged = materialize(spark, staged, "staged", made)
    extended = X.extend_race(staged, F.col("hours"), F.col("cut"), by=("request_id", "race_id"))

    loaded_at = F.lit(datetime.datetime.now(datetime.timezone.utc)).cast("timestamp")
    rows = extended.select(
        "race_id",
        (F.col("copy_no").cast("long") * SEQ_STRIDE + F.col("seq")).alias("seq"),
        *SAMPLE_COLUMNS,
        loaded_at.alias("loaded_at"),
        "request_id",
        "copy_no",
        F.col("seq").alias("input_seq"),
    )
    folder = tx.append("race_samples", rows)
    appended = spark.read.parquet(folder).select(
        "request_id", "race_id", "copy_no", F.col("input_seq").alias("seq"), *SAMPLE_COLUMNS
    )
    counts = appended.groupBy("request_id").agg(F.count("*").alias("samples"))
    header = I.session_header(batch.layout)
    meta = valid.select("request_id", "race_id", "file_path").join(header, "file_path", "left")
    tx.append("race_meta", meta.drop("request_id").withColumn("loaded_at", loaded_at).select(*RACE_META.names))
    log = valid.select("request_id", "race_id").join(counts, "request_id", "left")
    log = log.withColumn("samples", F.coalesce("samples", F.lit(0).cast("long")))
    tx.append("loaded_requests", log.withColumns({"load_id": F.lit(load_id), "loaded_at": loaded_at}))
    tx.overwrite("last_upload", valid.select("race_id").distinct())
    tx.commit()
    # everything read from the work folders is now written to the store
    batch.release()
    return appended


def seeded_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A new store below the shared checkpoint folder whose samples and metadata are the tables in `folder`.

    The tables are adopted in place; nothing in `folder` is copied or changed.
    """
    store = TableStore(spark, new_work_dir(spark, label))
    create_store_tables(store)
    for name in ("race_samples", "race_meta"):
        store.adopt(name, table_path(folder, name), STORE_TABLES[name])
    return store


def load_races_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's upload requests into a store seeded with its stored races; the appended rows."""
    t = Tables(spark, folder)
    store = seeded_store(spark, folder, "load")
    return load_races(spark, t.logger_lines, t.upload_requests, store)


def loaded_request_summary(store: TableStore) -> DataFrame:
    """One row per loaded request: its race id and the sample rows stored for it."""
    log = store.read("loaded_requests").select("request_id", "race_id")
    stored = store.read("race_samples").groupBy("race_id").agg(F.count("*").alias("samples"))
    out = log.join(stored, "race_id", "left").withColumn("samples", F.coalesce("samples", F.lit(0).cast("long")))
    return out.select("request_id", "race_id", "samples")


def resume_interrupted_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Finish a load that may have stopped part way: rerun it, then report what is stored per request.

    Files written by a stopped run were never committed, so they are invisible; requests
    already in the loaded-request log are skipped.  Running it again changes nothing.
    """
    t = Tables(spark, folder)
    store = store or seeded_store(spark, folder, "resume")
    load_races(spark, t.logger_lines, t.upload_requests, store)
    return loaded_request_summary(store)
