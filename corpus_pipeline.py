"""Turns raw documents into packed training windows, stage by stage.

Every stage reads what the stage before it wrote, so a run that is interrupted loses one stage at
most and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.llm import mixing, packing, quality_model, quality_rules, shingle_join
from stintlab.llm.tokens import tokenizer_file
from stintlab.session import new_work_dir, passing_work_tables
from stintlab.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality model, learned from all labels, rejects."""
    return quality_model.keep_good(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.take(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' token ids into windows of 1,024."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in `folder` and return the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        with passing_work_tables(spark):
            stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
