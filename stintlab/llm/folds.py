"""Reproducible folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from 0: the CRC-32 of its id written as text, modulo `folds`.

    A null id belongs to fold 0.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def sample_by_id(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` of `rows`, always the same ones: those with the smallest hashes of doc_id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
