"""Landing files that were corrected after they had been loaded: replacing exactly their old rows in bronze.

Incremental ingestion takes every file once, so a file that is overwritten
under its old name stays in bronze as it was. Here the data lines of all
loaded files are compared with their stored rows, whatever their order, and
only the files that differ are loaded again. Rows of other files keep their
load time, and files that were not loaded before are left to the next
ingestion.

The new state of every touched batch is written to a folder of its own first,
followed by the list of what is to be replaced. A run that was stopped while
replacing is finished by the next one, so rows are neither lost nor doubled.

Files are told apart by their names, which must be unique within a table.
Files that are no longer in the landing folder keep their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.plans.erasure import without_erased
from innsight.session import checkpoint_dir
from innsight.sources.landing import discover_landing_files, scan_landing_csv
from innsight.sources.sinks import Lake, as_lake, is_stored, stamp_ingestion
from innsight.streaming.ingest import STREAM_LAYER, empty_batch, loaded_files
from innsight.tables import INGESTION_COLUMN, LINEAGE_COLUMNS

REPLACED = "source_file string, rows_before long, rows_after long, batch_id int"
REPORT = ["source_file", "rows_before", "rows_after"]


def _contents(rows: DataFrame, count: str, digest: str) -> DataFrame:
    """Per source_file: number of lines, and a digest of them that does not depend on their order.

    A column that only other files have is NULL here, which counts like a missing one.
    """
    values = sorted({*rows.columns} - {*LINEAGE_COLUMNS, INGESTION_COLUMN, "batch_id"})
    line = F.to_json(F.struct(*values))
    sums = [F.sum(F.xxhash64(F.lit(seed), line).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias(count), F.struct(*sums).alias(digest))


def _changed_files(landed: DataFrame, stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Loaded files whose lines differ from their stored rows, with one row for each batch that holds them."""
    before, after = _contents(stored, "rows_before", "digest_before"), _contents(landed, "rows_after", "digest_after")
    both = loaded.join(before, "source_file", "left").join(after, "source_file", "left")
    zero = F.lit(0).cast("long")
    return both.filter(~F.col("digest_before").eqNullSafe(F.col("digest_after"))).select(
        "source_file",
        F.coalesce("rows_before", zero).alias("rows_before"),
        F.coalesce("rows_after", zero).alias("rows_after"),
        F.col("batch_id").cast("int").alias("batch_id"),
    )


def _staging(lake: Lake, table: str) -> tuple[str, str]:
    """Folders of the new rows, and of the list of what they replace."""
    folder = lake.path(STREAM_LAYER, f"corrections/{table}")
    return f"{folder}/rows", f"{folder}/replaced"


def _stage(landed: DataFrame, stored: DataFrame, changed: DataFrame, lake: Lake, table: str) -> None:
    """Write the new state of every batch that holds a changed file, then the list of changed files."""
    rows_folder, list_folder = _staging(lake, table)
    # A batch can hold most of the table, so stored rows are never dealt out by batch; the list of files is small.
    batches, files = F.broadcast(changed.select("batch_id").distinct()), F.broadcast(changed.select("source_file"))
    kept = stored.join(batches, "batch_id", "left_semi").join(files, "source_file", "left_anti")
    homes = changed.groupBy("source_file").agg(F.min("batch_id").alias("batch_id"))
    now = dt.datetime.now(dt.timezone.utc)
    renewed = stamp_ingestion(landed.join(F.broadcast(homes), "source_file"), INGESTION_COLUMN, now)
    rows = kept.unionByName(renewed, allowMissingColumns=True).hint("rebalance", "batch_id", "source_file")
    rows.write.mode("overwrite").partitionBy("batch_id").parquet(rows_folder)
    changed.coalesce(1).write.mode("overwrite").parquet(list_folder)


def _replace_staged(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Put the staged batches in place, if there are any, and empty the staging folders; returns the files replaced."""
    rows_folder, list_folder = _staging(lake, table)
    nothing = spark.createDataFrame([], REPLACED)
    if not is_stored(spark, f"{list_folder}/_SUCCESS"):
        return nothing.select(*REPORT)
    replaced = spark.read.schema(REPLACED).parquet(list_folder).checkpoint()
    batches = [r.batch_id for r in replaced.select("batch_id").distinct().collect()]
    for batch in batches:
        staged = f"{rows_folder}/batch_id={batch}"
        rows = spark.read.parquet(staged) if is_stored(spark, staged) else empty_batch(spark, table)
        # Customers may have been erased since a stopped run staged these rows.
        current = without_erased(rows, lake, table)
        current.write.mode("overwrite").parquet(f"{lake.path(STREAM_LAYER, f'{table}_bronze')}/batch_id={batch}")
    if batches:
        nothing.write.mode("overwrite").parquet(list_folder)
        empty_batch(spark, table).write.mode("overwrite").parquet(rows_folder)
    return replaced.select(*REPORT).distinct()


def reload_corrected_files(spark: SparkSession, landing: str, lake: Lake | str, table: str) -> DataFrame:
    """Find the loaded landing files of `table` that were changed since, and replace their rows in incremental bronze.

    Returns (source_file, rows_before, rows_after) of every file replaced. Do
    not run it while files of the same table are being ingested.
    """
    lake = as_lake(lake)
    checkpoint_dir(spark)
    finished = _replace_staged(spark, lake, table)
    present = discover_landing_files(spark, landing).select(F.col("file_name").alias("source_file")).distinct()
    loaded = loaded_files(spark, lake, table).join(present, "source_file", "left_semi")
    landed = without_erased(scan_landing_csv(spark, landing, table)[0], lake, table)
    stored = spark.read.option("mergeSchema", "true").parquet(lake.path(STREAM_LAYER, f"{table}_bronze"))
    changed = _changed_files(landed, stored, loaded).checkpoint()
    if changed.isEmpty():
        return finished
    _stage(landed, stored, changed, lake, table)
    return finished.unionByName(_replace_staged(spark, lake, table))
