"""Each row's successor in the order of its id, without sorting all rows in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)


def in_id_order(rows: DataFrame, key: str, buckets: int) -> tuple[DataFrame, Window]:
    """`rows` cut into ranges of ids, each closed by the first row of the next range.

    Adds `_range` and `_closing`. Over the returned window, `lead` gives every
    row its successor; the last row's successor is the first row. Drop the
    rows with `_closing` afterwards. Rows are shuffled once; the Spark driver
    handles two ids per range. `key` must be an integer without nulls.
    """
    shares = [i / buckets for i in range(1, buckets)]
    cuts = np.unique(rows.approxQuantile(key, shares, 0.25 / buckets) if shares else []).astype(np.int64)

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    ranged = rows.withColumn("_range", F.arrow_udf(place, "int")(F.col(key)))
    firsts = ranged.groupBy("_range").agg(F.min(key)).orderBy("_range").collect()
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    closing = rows.sparkSession.createDataFrame(before, "_first long, _range int")
    closers = rows.join(F.broadcast(closing), F.col(key) == F.col("_first")).drop("_first")
    both = ranged.withColumn("_closing", F.lit(False)).unionByName(closers.withColumn("_closing", F.lit(True)))
    return both, Window.partitionBy("_range").orderBy("_closing", key)
