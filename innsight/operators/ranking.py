"""Positions in a global order without funnelling all rows through one task.

`row_number()` over a window with no partitioning moves every row into a
single task. `number_rows` instead sorts with Spark's range-partitioned sort
and tags each row with `monotonically_increasing_id()`, whose upper bits are
the partition index and lower bits the row's place inside its partition.
The tagged rows are checkpointed to the session's shared checkpoint folder
(the tag depends on how rows were partitioned, so it must be computed once),
then each partition's row count is summed over the partitions before it and
added to the local place. Only one row per partition is broadcast, and the
running sum over partitions sees one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import checkpoint_dir

# monotonically_increasing_id() keeps the row's place in its partition in the lower 33 bits.
LOCAL_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """`df` plus `position_col` (bigint, from 1) numbering rows in the given order."""
    checkpoint_dir(df.sparkSession)
    tag = F.monotonically_increasing_id()
    # The range sort samples its input before sorting it; keep the input so it is computed once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        source.orderBy(*order)
        .withColumn("_tag", tag)
        .withColumns(
            {
                "_part": F.shiftright(F.col("_tag"), LOCAL_BITS),
                "_local": F.col("_tag").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)),
            }
        )
        .drop("_tag")
        .checkpoint(eager=True)
    )
    source.unpersist()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("_part", "_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(position_col)
    return numbered.select(position, *df.columns)
