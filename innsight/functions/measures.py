"""Numeric helpers shared by the KPI, reporting and model jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, or 0.0 unless the denominator is positive."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def rounded_percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den rounded to 2 decimals, ties to even, as double; 0.0 when den <= 0."""
    num, den = _col(num), _col(den)
    pct = F.lit(100.0) * num.cast("double") / den.cast("double")
    return F.when(den > 0, F.rint(pct * 100.0) / 100.0).otherwise(F.lit(0.0))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from start to end, rounded down (15:00 to 10:00 next day is 0)."""
    # Without time zones, so that a clock change between the two does not add or take an hour.
    elapsed = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    return F.extract(F.lit("DAY"), elapsed).cast("int")


def hash_fraction_bucket(key: Column | str, seed: int | str, modulus: int) -> Column:
    """Deterministic bucket in [0, modulus) from the MD5 of `'<seed>:' || key`.

    The first 8 hex digits of the lower-case digest are read as an unsigned
    integer. The bucket depends only on the key, never on partitioning, so a
    row lands on the same side of a split on every run and every cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(modulus)
