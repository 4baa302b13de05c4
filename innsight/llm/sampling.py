"""Choosing rows by a hash of their key, so that choices do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(key: str) -> Column:
    """Which of five folds (0 to 4) a row belongs to: CRC-32 of its key written as text, modulo 5."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most `max_rows` keys' rows of `rows`, those whose key hashes lowest.

    Only keys are ordered (each task keeps its own lowest `max_rows`), and the
    chosen keys, at most `max_rows` of them, are broadcast to fetch the rows.
    """
    keys = (
        rows.select(F.col(key).alias("_key"))
        .filter(F.col("_key").isNotNull())
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(max_rows)
    )
    return rows.join(F.broadcast(keys), F.col(key) == F.col("_key"), "left_semi")
