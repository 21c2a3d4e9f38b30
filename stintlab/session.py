"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHUNK_CONF = "spark.stintlab.scan.chunkRows"
DEFAULT_CHUNK_ROWS = 1 << 20
# Work tables of this process that lazy results may still read.
_kept: list[str] = []


def build_session(master: str | None = None, app: str = "stintlab", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Checkpoint files go when nothing refers to them any more.

    Adaptive execution re-plans joins and partition counts from real shuffle sizes and
    splits skewed join partitions; the session time zone is UTC because stored times are.
    Streaming state (per race and lap, kept without a watermark so late tails still fold
    into their lap) lives in RocksDB, off the JVM heap, since it grows with the store.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def chunk_rows(spark: SparkSession) -> int:
    """Rows of one ordered series handled by one window partition (see operators.scan)."""
    return int(spark.conf.get(CHUNK_CONF, str(DEFAULT_CHUNK_ROWS)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by spark.checkpoint.dir.

    Jobs write intermediate tables and stores below it, never to a machine-local folder.
    A local-mode session (one machine, so its disk is shared by every task) that names
    no folder gets a fresh one, registered as the context's checkpoint folder; on a
    cluster an unset folder is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stintlab-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def checkpoint(df):
    """Compute `df` once and keep it in the shared checkpoint folder, with its partitioning.

    Used where several branches of one plan read the same shuffled rows: they then read
    the checkpoint instead of repeating the scan and shuffle, and the lineage stops here.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return f"{shared_dir(spark)}/stintlab/{label}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, label: str, made: list[str] | None = None):
    """Write `df` to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage where a result feeds several later steps, so it is computed once and
    survives the loss of any executor.  The folder is added to `made`, when given, so
    the job that asked for it can remove it with remove_work_dirs once it is done; others
    stay for the lazy results that read them, until a passing_work_tables block ends.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    (_kept if made is None else made).append(path)
    return spark.read.parquet(path)


@contextmanager
def passing_work_tables(spark: SparkSession):
    """Remove the work tables written inside the block when it ends.

    For callers who save or collect a job's result inside the block.
    """
    before = len(_kept)
    try:
        yield
    finally:
        made = _kept[before:]
        del _kept[before:]
        remove_work_dirs(spark, made)


def remove_work_dirs(spark: SparkSession, paths: list[str]) -> None:
    """Delete work folders this run created with materialize; callers pass only those."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
    paths.clear()
