"""Overlap joins between half-open intervals that share a key.

A plain self-join on the key compares every pair of intervals with that key,
so a key holding a large share of all rows puts a quadratic amount of work
into one task. Here each interval is first exploded into the fixed-width
time buckets it touches, the join runs on (key, bucket), and a pair is
emitted only in the bucket that holds the start of its overlap. A hot key is
thereby split over as many join keys as it has buckets, while every
overlapping pair is still found exactly once per pair of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 7


def _bucket(ts: Column, bucket_days: int) -> Column:
    # Days since the epoch of the calendar date; time-zone free for timestamp_ntz.
    return F.floor(F.unix_date(F.to_date(ts)) / F.lit(bucket_days))


def bucketed_intervals(
    df: DataFrame, key: str, start: str, end: str, bucket_days: int = DEFAULT_BUCKET_DAYS
) -> DataFrame:
    """`df` with one row per time bucket each interval touches, in column `_bucket`."""
    b0, b1 = _bucket(F.col(start), bucket_days), _bucket(F.col(end), bucket_days)
    return df.withColumn("_bucket", F.explode(F.sequence(F.least(b0, b1), F.greatest(b0, b1))))


def overlapping_pairs(
    df: DataFrame,
    key: str,
    id_col: str,
    start: str,
    end: str,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every pair of rows with equal non-NULL key and overlapping half-open intervals.

    Rows pair when id_1 < id_2 (so each pair appears once and equal ids never
    pair), start_1 < end_2 and end_1 > start_2, with all four bounds non-NULL.
    Touching intervals do not pair; a zero-length interval strictly inside
    another does. Repeated input rows pair once per copy.

    Returns key, <id>_1, <id>_2, overlap_start (later start), overlap_end
    (earlier end), plus <col>_1 and <col>_2 for each column in `extra`.
    """
    cols = [key, id_col, start, end, *extra]
    nodes = df.select(*cols).filter(
        F.col(key).isNotNull() & F.col(id_col).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
    )
    exploded = bucketed_intervals(nodes, key, start, end, bucket_days)
    a = exploded.select(*[F.col(c).alias(f"{c}_a") for c in cols], F.col("_bucket"))
    b = exploded.select(*[F.col(c).alias(f"{c}_b") for c in cols], F.col("_bucket").alias("_bucket_b"))
    cond = (
        (F.col(f"{key}_a") == F.col(f"{key}_b"))
        & (F.col("_bucket") == F.col("_bucket_b"))
        & (F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
        & (F.col(f"{start}_a") < F.col(f"{end}_b"))
        & (F.col(f"{end}_a") > F.col(f"{start}_b"))
    )
    overlap_start = F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))
    overlap_end = F.least(F.col(f"{end}_a"), F.col(f"{end}_b"))
    pairs = a.join(b, cond).filter(_bucket(overlap_start, bucket_days) == F.col("_bucket"))
    return pairs.select(
        F.col(f"{key}_a").alias(key),
        F.col(f"{id_col}_a").alias(f"{id_col}_1"),
        F.col(f"{id_col}_b").alias(f"{id_col}_2"),
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        *[F.col(f"{c}_a").alias(f"{c}_1") for c in extra],
        *[F.col(f"{c}_b").alias(f"{c}_2") for c in extra],
    )


def overlapped(
    left: DataFrame,
    right: DataFrame,
    key: str,
    start: str,
    end: str,
    also: Column | None = None,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """The distinct rows of `left` that overlap at least one row of `right` with the same key.

    Overlaps are half-open as in `overlapping_pairs`. `also` is a further
    condition on a pair, in which columns of `right` carry the prefix
    `other_`. Only the existence of an overlap is looked for, so a key with
    very many overlapping rows does not multiply them.
    """

    def dated(df: DataFrame) -> DataFrame:
        return bucketed_intervals(df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()), key, start, end, bucket_days)

    others = dated(right).select(*[F.col(c).alias(f"other_{c}") for c in [*right.columns, "_bucket"]])
    meets = (
        (F.col(key) == F.col(f"other_{key}"))
        & (F.col("_bucket") == F.col("other__bucket"))
        & (F.col(start) < F.col(f"other_{end}"))
        & (F.col(end) > F.col(f"other_{start}"))
    )
    if also is not None:
        meets = meets & also
    return dated(left).join(others, meets, "left_semi").select(*left.columns).distinct()
