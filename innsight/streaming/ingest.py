"""Incremental bronze ingestion: each landing file is loaded exactly once across runs.

One Structured Streaming query per table watches the landing folder and its
subfolders for new CSV files. The stream carries file paths only; each
micro-batch reads its files with the same header-bound scan as the full load,
stamps them with one load time, and replaces the batch's own folder
`batch_id=<n>` of the table. The checkpoint records which files were taken, so
a rerun with no new files adds nothing, a new file adds exactly its lines, a
batch that was stopped midway is written anew on restart, and a file edited in
place after loading is not loaded again.

Checkpoints and the bronze folder belong together: batches are numbered by the
checkpoint, so a new checkpoint needs a new lake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innsight.plans.erasure import without_erased
from innsight.sources.landing import CSV_GLOB, new_columns, read_landing_files, with_table_name
from innsight.sources.sinks import Lake, as_lake, is_stored, stamp_ingestion
from innsight.tables import BUSINESS_COLUMNS, INGESTION_COLUMN, LINEAGE_COLUMNS, RESCUE_COLUMN, TABLES

STREAM_LAYER = "bronze_stream"

# The paths of a micro-batch pass through the Spark driver, so their number is bounded.
FILES_PER_BATCH = 10_000

# Files are taken oldest first; a landing file that arrives with an old
# modification time must still be loaded, so files never age out of the source.
NEVER_EXPIRE = "36500d"

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(
    spark: SparkSession, landing: str, table: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream of (path, file_name, table_name) of the new landing files of `table`; no file is opened."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("pathGlobFilter", table + CSV_GLOB)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NEVER_EXPIRE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    return with_table_name(reader.load(landing).select("path")).filter(F.col("table_name") == table)


def start_ingestion(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    checkpoints: str,
    table: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion query of one table; with `available_now` it stops when caught up."""
    folder = lake.path(STREAM_LAYER, f"{table}_bronze")

    def load(files: DataFrame, batch_id: int) -> None:
        rows, other_headers = read_landing_files(files, table)
        stamped = stamp_ingestion(without_erased(rows, lake, table), INGESTION_COLUMN, dt.datetime.now(dt.timezone.utc))
        stamped.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        gained = new_columns(other_headers, table)
        gained.write.mode("overwrite").parquet(f"{lake.path(STREAM_LAYER, 'new_columns')}/{table}/{batch_id}")
        names = files.select(F.col("file_name").alias("source_file"))
        names.write.mode("overwrite").parquet(f"{_file_list(lake, table)}/batch_id={batch_id}")

    writer = (
        landing_stream(spark, landing, table, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{table}")
        .queryName(f"ingest_{table}_{abs(hash((lake.root, table))) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, lake: Lake | str, table: str) -> DataFrame:
    """The bronze rows of `table` loaded so far, with the columns of the full load.

    Columns that only some files have come last, and are NULL for the others.
    """
    known = [*BUSINESS_COLUMNS[table], RESCUE_COLUMN, *LINEAGE_COLUMNS, INGESTION_COLUMN]
    folder = as_lake(lake).path(STREAM_LAYER, f"{table}_bronze")
    rows = spark.read.option("mergeSchema", "true").parquet(folder).drop("batch_id")
    return rows.select(*known, *[c for c in rows.columns if c not in known])


def read_new_columns(spark: SparkSession, lake: Lake | str) -> DataFrame:
    """(table_name, column_name, source_file): landing columns beyond the known ones, and the loaded files that brought them."""
    folder = as_lake(lake).path(STREAM_LAYER, "new_columns")
    schema = "table_name string, column_name string, source_file string"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def _file_list(lake: Lake, table: str) -> str:
    return f"{lake.path(STREAM_LAYER, 'loaded_files')}/{table}"


def loaded_files(spark: SparkSession, lake: Lake | str, table: str) -> DataFrame:
    """(source_file, batch_id) of every landing file of `table` loaded so far, files without data lines included."""
    lake = as_lake(lake)
    rows = spark.read.parquet(lake.path(STREAM_LAYER, f"{table}_bronze")).select("source_file", "batch_id")
    if is_stored(spark, _file_list(lake, table)):
        rows = rows.unionByName(spark.read.parquet(_file_list(lake, table)))
    return rows.distinct()


def empty_batch(spark: SparkSession, table: str) -> DataFrame:
    """Bronze rows of no file."""
    rows, _ = read_landing_files(spark.createDataFrame([], "path string"), table)
    return stamp_ingestion(rows, INGESTION_COLUMN, None)


def _ensure_table(spark: SparkSession, lake: Lake, table: str) -> None:
    """Give `table` an empty batch, so that it can be read before its first file arrives."""
    empty_batch(spark, table).write.mode("overwrite").parquet(f"{lake.path(STREAM_LAYER, f'{table}_bronze')}/batch_id=-1")


def bronze_summary(spark: SparkSession, lake: Lake, tables=TABLES) -> DataFrame:
    """(table_name, row_count, files_loaded) of the incrementally loaded bronze tables."""
    rows = []
    for table in tables:
        r = read_ingested(spark, lake, table).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("source_file").alias("f")).first()
        rows.append((f"{table}_bronze", r["n"], r["f"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_loaded bigint")


def ingest_incremental(
    spark: SparkSession,
    landing: str,
    lake: Lake | str,
    checkpoints: str,
    tables=TABLES,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append every landing file not loaded before to its bronze table, then stop.

    Returns (table_name, row_count, files_loaded) after the run.
    """
    lake = as_lake(lake)
    for table in tables:
        _ensure_table(spark, lake, table)
    # The tables are independent, so their queries run side by side.
    queries = {table: start_ingestion(spark, landing, lake, checkpoints, table, max_files_per_trigger) for table in tables}
    for query in queries.values():
        query.awaitTermination()
    failed = {table: q.exception() for table, q in queries.items() if q.exception() is not None}
    if failed:
        raise RuntimeError(f"ingestion failed: {failed}")
    return bronze_summary(spark, lake, tables)
