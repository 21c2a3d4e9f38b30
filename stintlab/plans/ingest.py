"""Jobs reading raw logger exports: headers, channel catalogues, validation, parsing and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.operators import ingest as I
from stintlab.schema import RACE_META
from stintlab.session import chunk_rows, materialize, new_work_dir, remove_work_dirs
from stintlab.sources.logs import read_log_files
from stintlab.sources.store import TableStore
from stintlab.sources.tables import Tables


class LogBatch:
    """The lines of a set of raw logs and their upload requests, with the shared intermediate tables.

    The per-file layout (one row per file) and the parsed rows (one per data line) are
    each computed once, on first use, and written below the shared checkpoint folder;
    every later step (validation, header, requests, samples, drop counts) reads those
    files.  The raw lines are therefore scanned a fixed, small number of times however
    many steps use them, and the lineage of later steps stops at the written tables, so
    a lost executor costs a re-read rather than a re-parse.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, requests: DataFrame | None = None):
        self.spark = spark
        self.lines = lines
        self.requests = requests
        self.tokens = I.tokenize(lines)
        self._layout: DataFrame | None = None
        self._parsed: DataFrame | None = None
        self.work_dirs: list[str] = []

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "LogBatch":
        t = Tables(spark, folder)
        return cls(spark, t.logger_lines, t.upload_requests)

    @property
    def layout(self) -> DataFrame:
        if self._layout is None:
            self._layout = materialize(self.spark, I.file_layout(self.tokens), "log-layout", self.work_dirs)
        return self._layout

    def parsed(self) -> DataFrame:
        if self._parsed is None:
            rows = I.parse_samples(self.tokens, self.layout, chunk_rows(self.spark))
            self._parsed = materialize(self.spark, rows, "parsed-samples", self.work_dirs)
        return self._parsed

    def release(self) -> None:
        """Remove the layout and parsed-row folders this batch wrote; use once nothing reads them."""
        remove_work_dirs(self.spark, self.work_dirs)
        self._layout = self._parsed = None

    def request_problems(self) -> DataFrame:
        return I.request_problems(self.requests, self.layout)

    def valid_requests(self) -> DataFrame:
        return I.valid_requests(self.requests, self.request_problems(), self.parsed())

    def tagged(self) -> DataFrame:
        return I.tag_requests(self.parsed(), self.valid_requests())

    def samples(self) -> DataFrame:
        return I.clean_samples(self.tagged())


def extract_session_header(spark: SparkSession, folder: str) -> DataFrame:
    return I.session_header(LogBatch.from_tables(spark, folder).layout)


def extract_channel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return I.channel_catalog(LogBatch.from_tables(spark, folder).layout)


def validate_logs(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_logs(LogBatch.from_tables(spark, folder).layout)


def parse_samples(spark: SparkSession, folder: str) -> DataFrame:
    return LogBatch.from_tables(spark, folder).parsed()


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    return LogBatch.from_tables(spark, folder).request_problems()


def stage_logs(batch: LogBatch, store: TableStore) -> None:
    """Ingest a batch into `store` in one commit.

    Appends the cleaned samples (staged_samples), one race_meta row per accepted request, and the
    requests and files that were rejected, with their reasons.  Requests that the store has accepted
    before are left out, and so are rejects that it lists already, so a repeated call adds nothing.
    The batch's work tables are removed.
    """
    tx = store.begin()

    def unknown(rows: DataFrame, name: str, key: str) -> DataFrame:
        if name not in tx.tables:
            return rows
        return rows.join(store.read(name, tx.base).select(key), key, "left_anti").select(*rows.columns)

    batch.requests = unknown(batch.requests, "accepted_requests", "request_id")
    valid = materialize(batch.spark, batch.valid_requests(), "valid-requests", batch.work_dirs)
    if not valid.isEmpty() or "staged_samples" not in tx.tables:
        tx.append("staged_samples", I.clean_samples(I.tag_requests(batch.parsed(), valid)))
        meta = valid.select("race_id", "file_path").join(I.session_header(batch.layout), "file_path", "left")
        tx.append("race_meta", meta.withColumn("loaded_at", F.current_timestamp()).select(*RACE_META.names))
        tx.append("accepted_requests", valid.select("request_id"))
    tx.append("rejected_requests", unknown(batch.request_problems(), "rejected_requests", "request_id"))
    tx.append("rejected_files", unknown(I.validate_logs(batch.layout), "rejected_files", "file_path"))
    tx.commit()
    batch.release()


def ingest_logs(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Ingest every valid request into `store` (a new one by default) and return the staged samples."""
    store = store or TableStore(spark, new_work_dir(spark, "ingest"))
    stage_logs(LogBatch.from_tables(spark, folder), store)
    return store.read("staged_samples")


def ingest_log_files(spark: SparkSession, log_dir: str, requests: DataFrame) -> DataFrame:
    """Cleaned, race-tagged samples of `requests`, reading the logs straight from a folder of exports.

    Requests name files by the decoded URI that read_log_files gives each file.
    """
    return LogBatch(spark, read_log_files(spark, log_dir), requests).samples()


def ingest_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    batch = LogBatch.from_tables(spark, folder)
    valid = batch.valid_requests()
    return I.drop_report(I.tag_requests(batch.parsed(), valid), valid)
