"""Where layer tables are stored: a lake folder with one namespace per layer.

Tables are Parquet folders under `<lake>/<layer>/<name>`, registered in the
session catalog as `<namespace>.<name>` with a one-line description. Writes
replace a table's rows and schema. Parquet overwrites are not atomic, so a
table is never overwritten while the same job reads it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("landing", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """A lake folder and the catalog namespaces of its layers.

    `prefix` lets several lakes share one session catalog (for example
    `dev_` gives namespaces dev_bronze, dev_silver and dev_gold).
    """

    root: str
    prefix: str = ""

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"


def as_lake(lake: Lake | str) -> Lake:
    """A `Lake` for a lake object or a plain folder path."""
    return lake if isinstance(lake, Lake) else Lake(lake)


def create_layer_schemas(spark: SparkSession, lake: Lake, layers=LAYERS) -> None:
    """Create the namespaces of `layers` if they are missing."""
    for layer in layers:
        location = f"{lake.root.rstrip('/')}/{layer}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {lake.namespace(layer)} LOCATION '{location}'")


def materialize_table(df: DataFrame, lake: Lake, layer: str, name: str, description: str) -> DataFrame:
    """Store `df` as table `name` of `layer`, replacing rows and schema; returns the stored table."""
    spark = df.sparkSession
    full = lake.table(layer, name)
    df.write.mode("overwrite").option("path", lake.path(layer, name)).saveAsTable(full)
    escaped = description.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('comment' = '{escaped}')")
    return spark.read.table(full)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at `path`, on whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def rewrite(df: DataFrame, folder: str, store) -> None:
    """Replace a stored table with `df`, which may be computed from that very table.

    `store(rows)` overwrites the table. The new rows are first written to a
    folder of their own under `folder`, which is removed once the table is
    replaced. If replacing fails, that copy stays and the error names it.
    """
    spark = df.sparkSession
    copy = f"{folder.rstrip('/')}/_rewrite-{uuid.uuid4().hex}"
    df.write.parquet(copy)
    try:
        store(spark.read.parquet(copy))
    except Exception as error:
        raise RuntimeError(f"a table was not replaced; all of its new rows are in {copy}") from error
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def read_layer_table(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    """Read a stored table of the lake by its folder, so it works in any session."""
    return spark.read.parquet(lake.path(layer, name))


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder `path` with `df` as UTF-8 CSV part files, each with a header line."""
    df.write.mode("overwrite").option("header", "true").option("encoding", "UTF-8").csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV folder back with every column as text."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def write_if_nonempty(df: DataFrame, path: str) -> bool:
    """Write `df` as Parquet to `path` only when it has rows; return whether it wrote.

    An empty result leaves the previous contents of `path` untouched. What the
    test for rows has computed is kept for the write.
    """
    df = df.persist()
    try:
        if df.isEmpty():
            return False
        df.write.mode("overwrite").parquet(path)
        return True
    finally:
        df.unpersist()


def stamp_ingestion(df: DataFrame, column: str, value) -> DataFrame:
    """Add a load-time column; pass one run timestamp so every table of a run shares it."""
    return df.withColumn(column, F.lit(value).cast("timestamp"))
