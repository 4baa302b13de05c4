"""Keep one whole row per key, chosen by an explicit order.

"First row" has no meaning in a distributed table, so the order is always
spelled out. The row is chosen with `min`/`max` over a struct of the ordering
columns followed by the remaining columns. Struct comparison is
lexicographic with NULL lowest, and the aggregate runs partially on each
input partition before the shuffle, so a key holding a large share of all
rows costs one partial row per partition, not one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_one(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool, columns: Sequence[str] | None
) -> DataFrame:
    keys, columns = list(keys), list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    ordered = list(order) + [c for c in df.columns if c not in keys and c not in order]
    # Values are compared from left to right, so those after the last wanted column cannot change it.
    ordered = ordered[: max([ordered.index(c) for c in rest], default=0) + 1]
    packed = F.struct(*[F.col(c) for c in ordered])
    chosen = (F.max(packed) if largest else F.min(packed)).alias("_chosen")
    picked = df.groupBy(*keys).agg(chosen)
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_chosen.{c}").alias(c) for c in rest]).select(
        *columns
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the smallest by `order`, then by the other columns, NULL lowest.

    With `columns`, only those are returned, and columns that neither appear
    there nor decide between rows are not shuffled.
    """
    return _pick_one(df, keys, order, largest=False, columns=columns)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the largest by `order`, then by the other columns, NULL lowest; `columns` as in `keep_first`."""
    return _pick_one(df, keys, order, largest=True, columns=columns)
