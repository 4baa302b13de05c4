"""Column rules the cleaners apply after parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_interval(start: Column | str, end: Column | str) -> tuple[Column, Column]:
    """(start, end) swapped when start is later than end; a NULL side leaves both alone."""
    start, end = _col(start), _col(end)
    swap = start > end
    return F.when(swap, end).otherwise(start), F.when(swap, start).otherwise(end)


def negative_to_null(value: Column | str) -> Column:
    """NULL for values below zero; zero and positive values stay."""
    value = _col(value)
    return F.when(value >= 0, value)


def flag_orphan(total: Column | str) -> Column:
    """True when the looked-up booking total is NULL (no booking, or no usable total)."""
    return _col(total).isNull()


def flag_over_amount(amount: Column | str, total: Column | str) -> Column:
    """True when this one amount is larger than the total; false when either is NULL."""
    return F.coalesce(_col(amount) > _col(total), F.lit(False))
