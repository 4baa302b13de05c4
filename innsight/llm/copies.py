"""Looking up what a group of equal rows shares, without sending all of them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 16


def look_up_copies(rows: DataFrame, groups: DataFrame, key: str, row_id: str, copies: str, first_id: str) -> DataFrame:
    """Left join of `rows` to `groups` on `key`, where a key may hold a large share of all rows.

    `groups` has one row per key, with the number of its rows in `copies` and
    the smallest `row_id` among them in `first_id`. Rows are dealt to SPREAD
    places by their id. A group of several waits in all places, a single row
    only in its own, so hardly anything is repeated.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SPREAD)).cast("int")

    everywhere = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    waiting = groups.withColumn("_place", F.explode(F.when(F.col(copies) > 1, everywhere).otherwise(F.array(place(first_id)))))
    return rows.withColumn("_place", place(row_id)).join(waiting, [key, "_place"], "left").drop("_place")
