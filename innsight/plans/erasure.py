"""Customers' erasure requests: removing them from every stored layer, and keeping them out of later loads.

Erasing removes a customer's own rows (the customer list and the value per
customer). Their bookings stay, because revenue, cancellations and occupancy
count them, but lose what points to the person: the customer id, free text,
and surplus text of malformed lines.

Requests are kept in the lake as SHA-256 digests of the customer ids. Every
load of landing files reads that list, so old files that still hold a customer
do not bring them back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.joins import left_lookup
from innsight.sources.sinks import Lake, as_lake, is_stored, materialize_table, read_layer_table, rewrite
from innsight.tables import RESCUE_COLUMN

REQUESTS_TABLE = "erased_customers"
PERSONAL_COLUMNS = ("customer_id", "special_requests", RESCUE_COLUMN)

# Stored tables that name customers, by layer, and whether a customer's rows go or are blanked.
REMOVED, BLANKED = "removed", "blanked"
CUSTOMER_TABLES = {
    ("bronze", "customers_bronze"): REMOVED,
    ("bronze", "bookings_bronze"): BLANKED,
    ("bronze_stream", "customers_bronze"): REMOVED,
    ("bronze_stream", "bookings_bronze"): BLANKED,
    ("silver", "customers_silver"): REMOVED,
    ("silver", "bookings_silver"): BLANKED,
    ("gold", "kpi_customer_value_gold"): REMOVED,
    ("gold", "bookings_predictions_final"): BLANKED,
}


def _digest(customer_id: str) -> F.Column:
    return F.sha2(F.col(customer_id).cast("binary"), 256)


def record_requests(requests: DataFrame, lake: Lake) -> None:
    """Add the customers in `requests` (column customer_id) to the lake's list of erased ones."""
    digests = requests.filter(F.col("customer_id").isNotNull()).select(_digest("customer_id").alias("digest")).distinct()
    digests.write.mode("append").parquet(lake.path("bronze", REQUESTS_TABLE))


def _marked(rows: DataFrame, lake: Lake) -> DataFrame:
    """`rows` plus `_erased`: whether the row's customer is on the lake's list."""
    erased = read_layer_table(rows.sparkSession, lake, "bronze", REQUESTS_TABLE).distinct().withColumn("_listed", F.lit(True))
    spread = F.xxhash64(*[c for c in rows.columns if c != "digest"])
    found = left_lookup(rows.withColumn("digest", _digest("customer_id")), erased, "digest", spread_by=spread)
    return found.withColumn("_erased", F.coalesce("_listed", F.lit(False))).drop("digest", "_listed")


def _erased_from(marked: DataFrame, effect: str) -> DataFrame:
    if effect == REMOVED:
        return marked.filter(~F.col("_erased")).drop("_erased")
    blanks = {c: F.when(~F.col("_erased"), F.col(c)) for c in PERSONAL_COLUMNS if c in marked.columns}
    return marked.withColumns(blanks).drop("_erased")


def without_erased(rows: DataFrame, lake: Lake | str, table: str) -> DataFrame:
    """Landed rows of `table` as they may be stored: without what belongs to erased customers."""
    lake = as_lake(lake)
    effect = CUSTOMER_TABLES.get(("bronze", f"{table}_bronze"))
    if effect is None or not is_stored(rows.sparkSession, lake.path("bronze", REQUESTS_TABLE)):
        return rows
    return _erased_from(_marked(rows, lake), effect)


def _store_batches(folder: str, rows: DataFrame) -> None:
    rows.write.mode("overwrite").partitionBy("batch_id").parquet(folder)


def erase_customers(spark: SparkSession, lake: Lake | str, requests: DataFrame) -> DataFrame:
    """Carry out erasure requests (column customer_id, exact text) in every stored table that names customers.

    The requests are recorded first, so a run that is stopped midway can be
    repeated, and loads in between respect them. Tables are rewritten only if
    they hold an erased customer; no older version of them is kept. Returns
    (table_name, rows_before, rows_after, rows_erased) per table, where
    rows_erased counts the rows removed or blanked.
    """
    lake = as_lake(lake)
    record_requests(requests, lake)
    summary = []
    for (layer, table), effect in CUSTOMER_TABLES.items():
        folder = lake.path(layer, table)
        if not is_stored(spark, folder):
            continue
        stream = layer == "bronze_stream"
        marked = _marked(spark.read.option("mergeSchema", str(stream)).parquet(folder), lake)
        before, erased = marked.agg(F.count(F.lit(1)), F.count_if("_erased")).first()
        if erased:
            description = "Stored without erased customers"
            store = partial(_store_batches, folder) if stream else partial(
                materialize_table, lake=lake, layer=layer, name=table, description=description
            )
            rewrite(_erased_from(marked, effect), lake.root, store)
        name = f"{layer}.{table}" if stream else table
        summary.append((name, before, before - erased if effect == REMOVED else before, erased))
    return spark.createDataFrame(summary, "table_name string, rows_before long, rows_after long, rows_erased long")
