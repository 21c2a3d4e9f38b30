"""Streaming reads of the project's tables and keyed upserts of micro-batches into the table store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.schema import TABLE_SCHEMAS
from stintlab.sources.store import TableStore
from stintlab.sources.tables import table_path

# Bucket folders of a table kept by upsert_by_key, fixed when the table is created; a
# session may choose another count for new tables with this setting.
BUCKETS = 16
BUCKETS_CONF = "spark.stintlab.upsert.buckets"
BUCKET_FOLDERS = "bucket_folders"
BUCKET_COUNT = "bucket_count"


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `name`: a folder named like the table, or the table's file in `folder`."""
    path = table_path(folder, name)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def upsert_by_key(
    store: TableStore,
    name: str,
    changes: DataFrame,
    keys: Sequence[str],
    buckets: int | None = None,
    replaced: DataFrame | None = None,
) -> None:
    """Replace the rows of `name` whose keys appear in `changes` by the changed rows, and add new keys.

    `replaced` may name the keys to replace instead, so that keys without changed rows lose theirs.

    Rows are hashed by key into buckets, one folder each; only the buckets a batch touches
    are rewritten and swapped in one commit, so an upsert costs the touched buckets, not
    the whole table.  The bucket count is chosen when the table is first written (the
    argument, else the session setting, else BUCKETS) and kept with the table; a large
    table wants more buckets, so each rewrite stays small.  Reapplying the same changes
    gives the same table.
    """
    keys = list(keys)
    stored = store.property(name, BUCKET_COUNT) if store.exists(name) else None
    if stored is None:
        stored = buckets or int(store.spark.conf.get(BUCKETS_CONF, str(BUCKETS)))
    buckets = int(stored)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    changes = changes.withColumn("_bucket", bucket)
    if replaced is None:
        # read for their keys too
        replaced = changes.persist()
    replaced = replaced.select(*keys)
    try:
        touched = sorted(r[0] for r in replaced.select(bucket).distinct().collect())
        if not touched:
            return
        store.create_if_absent(name, changes.drop("_bucket").schema)
        current = dict(store.property(name, BUCKET_FOLDERS, {}) or {})
        data = changes.drop("_bucket")
        old_folders = [current[str(b)] for b in touched if str(b) in current]
        if old_folders:
            old = store.spark.read.schema(data.schema).parquet(*old_folders)
            kept = old.join(replaced, keys, "left_anti")
            data = kept.unionByName(data)
        with store.transaction() as tx:
            target = tx._new_folder(name)
            data.withColumn("_bucket", bucket).write.partitionBy("_bucket").parquet(target)
            for b in touched:
                current[str(b)] = f"{target}/_bucket={b}"
            fs = store._fs
            written = set(fs.list_names(target[len(store.root) + 1:]))
            current = {b: f for b, f in current.items() if not f.startswith(target) or f.rsplit("/", 1)[1] in written}
            tx.tables[name]["folders"] = sorted(current.values())
            tx.set_property(name, BUCKET_FOLDERS, current)
            tx.set_property(name, BUCKET_COUNT, buckets)
    finally:
        changes.unpersist()
