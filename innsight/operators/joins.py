"""Join helpers that keep hot or NULL keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_SPREAD = 64


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Column | str,
    spread: int = NULL_KEY_SPREAD,
) -> DataFrame:
    """Left equi-join on `key` where `right` holds at most one row per key.

    Rows of `left` whose key is NULL can never match, but a plain outer join
    still hashes all of them to one reducer. They are spread over `spread`
    salt values derived from `spread_by` (a column unique enough to scatter
    them); the right side always carries salt 0, so matches are unchanged.
    """
    spread_col = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_col), F.lit(spread)) + 1).otherwise(F.lit(0))
    salted = left.withColumn("_salt", salt)
    keyed = right.filter(F.col(key).isNotNull()).withColumn("_salt", F.lit(0))
    joined = salted.join(keyed, on=[key, "_salt"], how="left")
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*left.columns, *right_cols)
