"""CSV and JSON exports: the store's narrow sample form, lap tables, and metadata documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored column names of the narrow export, in file order, with the column each comes from.
# Two names keep the store's own spelling: maxcornerspeed holds the max straight speed,
# and fulel holds the fuel level.
NARROW_COLUMNS = [
    ("raceid", "race_id", None),
    ("timepoint", "time_s", "float"),
    ("lapnumber", "lap", "int"),
    ("maxcornerspeed", "max_straight_speed", "float"),
    ("mincornerspeed", "min_corner_speed", "float"),
    ("groundspeed", "ground_speed", "float"),
    ("tyrefl", "tyre_fl", "float"),
    ("tyrefr", "tyre_fr", "float"),
    ("tyrerl", "tyre_rl", "float"),
    ("tyrerr", "tyre_rr", "float"),
    ("fulel", "fuel", "float"),
]

NARROW_SCHEMA = T.StructType(
    [
        T.StructField(name, {None: T.StringType(), "float": T.FloatType(), "int": T.IntegerType()}[kind])
        for name, _, kind in NARROW_COLUMNS
    ]
)


def to_export_schema(samples: DataFrame) -> DataFrame:
    """Stored names and 32-bit floats (each value rounded to the nearest float)."""
    cols = [F.col(src) if kind is None else F.col(src).cast(kind) for _, src, kind in NARROW_COLUMNS]
    return samples.select(*[c.alias(name) for c, (name, _, _) in zip(cols, NARROW_COLUMNS)])


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def write_single_csv(spark: SparkSession, df: DataFrame, parts_dir: str, target: str, header: bool = False) -> str:
    """Write `df` in its current order as one headerless CSV file at `target`.

    The rows are written in parallel as ordered part files, then joined into one file: by
    the file system's metadata-only concat where it has one (HDFS), otherwise by an ordered
    byte copy of the parts into the target, part by part, without parsing them.
    """
    df.write.option("header", header).csv(parts_dir)
    jvm, folder, fs = _fs(spark, parts_dir)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    if fs.getScheme() == "hdfs" and parts:
        fs.rename(parts[0], target_path)
        if len(parts) > 1:
            rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for i, p in enumerate(parts[1:]):
                rest[i] = p
            fs.concat(target_path, rest)
        return target
    out = fs.create(target_path, False)
    try:
        for p in parts:
            stream = fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    return target


META_JSON_SCHEMA = T.StructType(
    [
        T.StructField(k, T.StringType())
        for k in [
            "UUID", "track", "vehicle-class", "vehicle-name", "driver", "date", "time",
            "samples-per-sec", "duration-seconds", "config-name",
        ]
    ]
)


@F.pandas_udf(T.StringType())
def shortest_number_text(values: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back to the same double (Python's repr)."""
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def metadata_documents(meta: DataFrame) -> DataFrame:
    """One indented JSON document per distinct metadata row, every scalar a string, nulls as JSON null.

    Returns race_id, doc (a hash of the whole row) and json.
    """
    distinct = meta.distinct()
    doc = F.struct(
        F.col("race_id").alias("UUID"),
        F.col("track").alias("track"),
        F.col("vehicle_class").alias("vehicle-class"),
        F.col("vehicle_name").alias("vehicle-name"),
        F.col("driver").alias("driver"),
        F.date_format("race_date", "dd.MM.yyyy").alias("date"),
        F.col("race_time").alias("time"),
        shortest_number_text(F.col("samples_per_sec")).alias("samples-per-sec"),
        shortest_number_text(F.col("duration_s")).alias("duration-seconds"),
        F.col("config_name").alias("config-name"),
    )
    # JSON text has times in milliseconds only
    exact = [F.unix_micros(f.name).alias(f.name) if f.dataType == T.TimestampType() else F.col(f.name) for f in meta.schema]
    row = F.sha2(F.to_json(F.struct(*exact)), 256)
    return distinct.select("race_id", row.alias("doc"), F.to_json(doc, {"pretty": "true", "ignoreNullFields": "false"}).alias("json"))


def write_metadata_documents(docs: DataFrame, path: str) -> None:
    """Write each document as its own file, one folder per metadata row."""
    docs.repartition("doc").select("doc", "json").write.partitionBy("doc").text(path)


def read_metadata_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back with the fixed schema (multi-line JSON, one document per file)."""
    return spark.read.schema(META_JSON_SCHEMA).option("multiLine", "true").json(path).select(*[F.col(f"`{c}`") for c in META_JSON_SCHEMA.names])
