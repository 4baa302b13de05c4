"""Every version of a room with the period in which it was valid.

Rooms are sent again when something about them is corrected. The cleaned room
list keeps what came first; this history keeps all of it. The lake stores what
each landing file said about a room (`room_sightings`), and the history is
derived from that, so files may be added one by one, in any order, and give
the same history as all of them at once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions import parse_whole_number
from innsight.operators.dedupe import keep_first
from innsight.plans.sql_text import parse_whole_number as parse_whole_number_sql
from innsight.sources.sinks import Lake, as_lake, create_layer_schemas, is_stored, materialize_table
from innsight.tables import BUSINESS_COLUMNS, LINEAGE_COLUMNS

SIGHTINGS_TABLE = "room_sightings"
HISTORY_TABLE = "room_history"

ROOM_HISTORY_SQL = f"""
WITH seen AS (
  SELECT room_id, landed_at, hotel_id, room_type_code, room_type_desc, {parse_whole_number_sql('max_occupancy')} AS max_occupancy
  FROM rooms QUALIFY row_number() OVER (
    PARTITION BY room_id, landed_at
    ORDER BY source_file, hotel_id NULLS FIRST, room_type_code NULLS FIRST, room_type_desc NULLS FIRST, max_occupancy NULLS FIRST) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY landed_at) AS i FROM seen),
versions AS (
  SELECT n.* FROM numbered n LEFT JOIN numbered b ON b.room_id = n.room_id AND b.i = n.i - 1
  WHERE n.i = 1 OR (n.hotel_id, n.room_type_code, n.room_type_desc, n.max_occupancy)
    IS DISTINCT FROM (b.hotel_id, b.room_type_code, b.room_type_desc, b.max_occupancy))
SELECT room_id, hotel_id, room_type_code, room_type_desc, max_occupancy, landed_at AS valid_from,
       (SELECT min(l.landed_at) FROM versions l WHERE l.room_id = v.room_id AND l.landed_at > v.landed_at) AS valid_to
FROM versions v
"""


def _one_per_landing(rooms: DataFrame) -> DataFrame:
    """Of a room's rows that landed at the same time, the one that the cleaned room list would choose."""
    key, *described = BUSINESS_COLUMNS["rooms"]
    rows = rooms.select(key, *described, *LINEAGE_COLUMNS)
    return keep_first(rows, [key, "landed_at"], ["source_file", *described])


def room_history(rooms: DataFrame) -> DataFrame:
    """The versions of every room in `rooms` (rows as landed), each with valid_from and valid_to.

    A version starts when a room's values differ from those that landed just
    before, NULL being a value like any other. The last one has no valid_to.
    A room's rows are reduced to one per landing time before they are ordered.
    """
    key, *values = BUSINESS_COLUMNS["rooms"]
    typed = _one_per_landing(rooms).withColumn("max_occupancy", parse_whole_number("max_occupancy"))
    in_order = Window.partitionBy(key).orderBy("landed_at")
    before = F.lag(F.struct(*values)).over(in_order)
    seen = typed.withColumn("_before", before)
    changed = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in values])
    versions = seen.filter(F.col("_before").isNull() | changed)
    return versions.select(key, *values, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"))


def update_room_history(spark: SparkSession, lake: Lake | str, rooms: DataFrame) -> DataFrame:
    """Add the landing files in `rooms` that the lake's room history does not know yet; returns the stored history.

    What files say is only ever appended, and the history replaced from it, so
    a run that was stopped midway is mended by running it again.
    """
    lake = as_lake(lake)
    create_layer_schemas(spark, lake, ["silver"])
    folder = lake.path("silver", SIGHTINGS_TABLE)
    new = _one_per_landing(rooms)
    if is_stored(spark, f"{folder}/_SUCCESS"):
        new = _one_per_landing(rooms.join(spark.read.parquet(folder).select("source_file").distinct(), "source_file", "left_anti"))
    new.write.mode("append").parquet(folder)
    history = room_history(spark.read.parquet(folder))
    return materialize_table(history, lake, "silver", HISTORY_TABLE, "Every version of a room and when it was valid")
