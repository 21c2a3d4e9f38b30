"""Files on disk read with their row order: raw logger exports as numbered text lines
(file_path, line_no, line), and sample CSV files as typed samples with their position.

Files are read with Spark's text source, split over many tasks like any large input.
Line numbers are exact without ordering a file's lines in one place.  Within one input
split, rows get consecutive ids from monotonically_increasing_id, and each split of a
file starts at a known byte offset (``_metadata.file_block_start``).  A summary with
one row per split (its first id and its line count), and a running sum of the counts
over a file's earlier splits, gives every line its number:
split offset + (id - first id of the split) + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintlab.schema import SAMPLE_COLUMNS, SAMPLE_FIELDS


def decoded_path(uri: F.Column) -> F.Column:
    """A file URI as text: percent-escapes decoded, while a literal '+' stays a '+'."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Add `name`: each row's position (from 1) in its file, for rows read straight from a file scan.

    `rows` must carry file_path, _block (``_metadata.file_block_start``) and _id
    (``monotonically_increasing_id()``), all selected directly on the scan.  Returns the
    other columns plus `name`.
    """
    splits = rows.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = rows.join(splits, ["file_path", "_block"])
    position = (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("long")
    return numbered.withColumn(name, position).drop("_block", "_id", "_first", "_offset")


def scan_columns() -> list[F.Column]:
    """The file path, split start and row id that number_rows needs, to select on a file scan."""
    return [
        decoded_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    ]


def read_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of every file under `paths` as (file_path, line_no, line), line_no counting from 1.

    Lines are split on LF only, so a CRLF export keeps its carriage return in `line`,
    and stray blank lines are kept as empty lines.  `file_path` is the file's decoded URI.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    rows = raw.select(*scan_columns(), F.col("value").alias("line"))
    return number_rows(rows, "line_no").select("file_path", "line_no", "line")


# The staged and extended sample CSV: race id, then the ten channels, in this order.
SAMPLE_CSV_SCHEMA = T.StructType([T.StructField("race_id", T.StringType())] + SAMPLE_FIELDS)
# Header names of a staged sample CSV, in column order.
STAGING_HEADER = [
    "ID", "Time", "LapNumber", "MaxStraightSpeed", "MinCornerSpeed", "GroundSpeed",
    "TyreWearFL", "TyreWearFR", "TyreWearRL", "TyreWearRR", "FuelLevel",
]


def write_samples_csv(samples: DataFrame, path: str, header: bool = True) -> None:
    """Write samples as sample CSV part files in (race_id, seq) order, staged names in the header.

    Rows are range-partitioned on (race_id, seq), so a very long race is split over
    several part files; part files sort by name in row order, and each holds its rows in
    order, so read_samples_csv and a sort by (file_path, seq) give the rows back in order.
    """
    out = samples.repartitionByRange("race_id", "seq").sortWithinPartitions("race_id", "seq")
    cols = [F.col(c).alias(n) for c, n in zip(SAMPLE_CSV_SCHEMA.names, STAGING_HEADER)]
    out.select(*cols).write.option("header", header).csv(path)


def read_samples_csv(spark: SparkSession, paths: str | Sequence[str], header: bool) -> DataFrame:
    """Typed samples from sample CSV files: staged files carry a header row, extended ones do not.

    Columns are taken by position.  ``seq`` is a row's 0-based position among its file's
    data rows, so file order survives however the files are split; empty or
    non-numeric cells read as null.  Returns file_path, race_id, seq and the channels.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.schema(SAMPLE_CSV_SCHEMA)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .csv(paths)
    )
    rows = raw.select(*scan_columns(), *SAMPLE_CSV_SCHEMA.names)
    numbered = number_rows(rows, "_pos")
    return numbered.select("file_path", "race_id", (F.col("_pos") - 1).alias("seq"), *SAMPLE_COLUMNS)
