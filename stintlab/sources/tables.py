"""Typed reads of the project's Parquet tables from a folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintlab.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`, cast to its declared schema.

    Only the declared columns are selected, so later projections prune the Parquet scan.  Times stored
    without a zone are UTC, whatever the session's zone is.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    if any(f.dataType == T.TimestampNTZType() for f in df.schema):
        utc = [T.StructField(f.name, T.TimestampType() if f.dataType == T.TimestampNTZType() else f.dataType) for f in df.schema]
        df = spark.read.schema(T.StructType(utc)).parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
