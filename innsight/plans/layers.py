"""Layer jobs: landing CSV to bronze, bronze to silver, silver to gold.

Each job reads the previous layer from storage, computes with the DataFrame
functions of the silver and gold modules, stores its tables, and returns a
small summary frame of what it wrote (one row per table). Any scheduler can
call them in order; `refresh_all` does so and stops at the first failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.plans import erasure, gold, silver
from innsight.plans import reports_sql as rs
from innsight.plans.silver import with_clean_tables
from innsight.sources.landing import new_columns, scan_landing_csv
from innsight.sources.sinks import (
    Lake,
    as_lake,
    create_layer_schemas,
    materialize_table,
    read_layer_table,
    stamp_ingestion,
)
from innsight.tables import INGESTION_COLUMN, TABLES

SILVER_DESCRIPTIONS = {
    "hotels": "Hotels without withdrawn ones; stars typed",
    "customers": "One row per customer, first landed; blank emails as NULL",
    "rooms": "One row per room, first landed; occupancy typed",
    "bookings": "Bookings with typed dates and totals, inverted stays repaired",
    "payments": "Payments typed and flagged against the cleaned bookings",
}

GOLD_DESCRIPTIONS = {
    "daily_revenue": "Confirmed revenue and bookings per check-in day",
    "cancellation_rate_by_source": "Bookings, cancellations and cancellation percent per channel",
    "collection_rate_by_hotel": "Booked value, paid value and collected share per hotel",
    "overbooking_alerts": "Pairs of overlapping stays in one room",
    "customer_value": "Bookings, revenue and average ticket per known customer",
}


def load_bronze(spark: SparkSession, landing: str, lake: Lake | str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Reload every landing CSV into string-typed bronze tables with one shared load time.

    A table without landing files is stored empty, so nothing an earlier run
    held stays behind. Customers on the lake's list of erased ones stay out.
    Header columns that are not known yet are kept, and the table
    `new_columns` lists them with the files that brought them. Returns (table_name, row_count, ingestion_date) per
    bronze table written.
    """
    lake = as_lake(lake)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    create_layer_schemas(spark, lake, ["bronze"])
    rows, gained = [], None
    for table in TABLES:
        data, other_headers = scan_landing_csv(spark, landing, table)
        found = new_columns(other_headers, table)
        gained = found if gained is None else gained.unionByName(found)
        stamped = stamp_ingestion(erasure.without_erased(data, lake, table), INGESTION_COLUMN, run_ts)
        stored = materialize_table(stamped, lake, "bronze", f"{table}_bronze", f"Raw {table} rows as landed")
        rows.append((f"{table}_bronze", stored.count(), run_ts))
    materialize_table(gained, lake, "bronze", "new_columns", "Landing columns beyond the known ones, and their files")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, ingestion_date timestamp")


def build_silver_from(spark: SparkSession, bronze: dict[str, DataFrame], lake: Lake | str) -> DataFrame:
    """Clean five bronze DataFrames and store them as `<table>_silver`.

    Bookings are stored before payments are cleaned, and payments are flagged
    against the stored silver bookings. Returns (table_name, row_count).
    """
    lake = as_lake(lake)
    create_layer_schemas(spark, lake, ["silver"])
    cleaners = {
        "hotels": lambda: silver.clean_hotels(bronze["hotels"]),
        "customers": lambda: silver.clean_customers(bronze["customers"]),
        "rooms": lambda: silver.clean_rooms(bronze["rooms"]),
        "bookings": lambda: silver.clean_bookings(bronze["bookings"]),
        "payments": lambda: silver.clean_payments(
            bronze["payments"], read_layer_table(spark, lake, "silver", "bookings_silver")
        ),
    }
    rows = []
    for table in TABLES:
        stored = materialize_table(cleaners[table](), lake, "silver", f"{table}_silver", SILVER_DESCRIPTIONS[table])
        rows.append((f"{table}_silver", stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_silver(spark: SparkSession, lake: Lake | str) -> DataFrame:
    """Build silver from the lake's stored bronze tables."""
    lake = as_lake(lake)
    bronze = {t: read_layer_table(spark, lake, "bronze", f"{t}_bronze") for t in TABLES}
    return build_silver_from(spark, bronze, lake)


def build_gold(spark: SparkSession, lake: Lake | str) -> DataFrame:
    """Compute the five KPIs from stored silver and store them as `kpi_<name>_gold`.

    An empty KPI is stored as an empty table. Returns (table_name, row_count).
    """
    lake = as_lake(lake)
    create_layer_schemas(spark, lake, ["gold"])
    s = {t: read_layer_table(spark, lake, "silver", f"{t}_silver") for t in TABLES}
    kpis = {
        "daily_revenue": lambda: gold.daily_revenue(s["bookings"]),
        "cancellation_rate_by_source": lambda: gold.cancellation_rate_by_source(s["bookings"]),
        "collection_rate_by_hotel": lambda: gold.collection_rate_by_hotel(s["bookings"], s["payments"]),
        "overbooking_alerts": lambda: gold.overbooking_alerts(s["bookings"]),
        "customer_value": lambda: gold.customer_value(s["bookings"], s["customers"]),
    }
    rows = []
    for name, compute in kpis.items():
        table = f"kpi_{name}_gold"
        stored = materialize_table(compute(), lake, "gold", table, GOLD_DESCRIPTIONS[name])
        rows.append((table, stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_all(
    spark: SparkSession,
    landing: str,
    lake: Lake | str,
    checkpoints: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Take landing files through bronze, silver and gold, stopping at the first failed layer.

    With `incremental`, bronze is appended file by file by the streaming
    ingestion (checkpoints under `checkpoints`, default `<lake>/_checkpoints`)
    into its own bronze folder; otherwise every landing file is reloaded.
    Returns (layer, table_name, row_count) for all fifteen tables.
    """
    from innsight.streaming.ingest import ingest_incremental, read_ingested

    lake = as_lake(lake)
    create_layer_schemas(spark, lake, ["bronze", "silver", "gold"])
    if incremental:
        checkpoints = checkpoints or f"{lake.root.rstrip('/')}/_checkpoints"
        bronze_summary = ingest_incremental(spark, landing, lake, checkpoints).select("table_name", "row_count")
        silver_summary = build_silver_from(spark, {t: read_ingested(spark, lake, t) for t in TABLES}, lake)
    else:
        bronze_summary = load_bronze(spark, landing, lake).select("table_name", "row_count")
        silver_summary = build_silver(spark, lake)
    gold_summary = build_gold(spark, lake)
    parts = [
        bronze_summary.withColumn("layer", F.lit("bronze")),
        silver_summary.withColumn("layer", F.lit("silver")),
        gold_summary.withColumn("layer", F.lit("gold")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("layer", "table_name", "row_count")


# Reference SQL over the raw tables: the row counts the layer jobs report.

BUILD_SILVER_SQL = with_clean_tables(
    """
SELECT 'hotels_silver' AS table_name, count(*) AS row_count FROM clean_hotels
UNION ALL SELECT 'customers_silver', count(*) FROM clean_customers
UNION ALL SELECT 'rooms_silver', count(*) FROM clean_rooms
UNION ALL SELECT 'bookings_silver', count(*) FROM clean_bookings
UNION ALL SELECT 'payments_silver', count(*) FROM clean_payments
"""
)

_GOLD_COUNTS = """
SELECT 'kpi_daily_revenue_gold' AS table_name, count(*) AS row_count FROM daily
UNION ALL SELECT 'kpi_cancellation_rate_by_source_gold', count(*) FROM by_source
UNION ALL SELECT 'kpi_collection_rate_by_hotel_gold', count(*) FROM collection
UNION ALL SELECT 'kpi_overbooking_alerts_gold', count(*) FROM alerts
UNION ALL SELECT 'kpi_customer_value_gold', count(*) FROM customer_value
"""

BUILD_GOLD_SQL = with_clean_tables(
    rs.DAILY_CTE + rs.BY_SOURCE_CTE + rs.COLLECTION_CTE + rs.ALERTS_CTE + rs.CUSTOMER_VALUE_CTE + _GOLD_COUNTS
)

REFRESH_ALL_SQL = with_clean_tables(
    rs.DAILY_CTE
    + rs.BY_SOURCE_CTE
    + rs.COLLECTION_CTE
    + rs.ALERTS_CTE
    + rs.CUSTOMER_VALUE_CTE
    + """
SELECT 'bronze' AS layer, 'hotels_bronze' AS table_name, count(*) AS row_count FROM hotels
UNION ALL SELECT 'bronze', 'rooms_bronze', count(*) FROM rooms
UNION ALL SELECT 'bronze', 'customers_bronze', count(*) FROM customers
UNION ALL SELECT 'bronze', 'bookings_bronze', count(*) FROM bookings
UNION ALL SELECT 'bronze', 'payments_bronze', count(*) FROM payments
UNION ALL SELECT 'silver', 'hotels_silver', count(*) FROM clean_hotels
UNION ALL SELECT 'silver', 'customers_silver', count(*) FROM clean_customers
UNION ALL SELECT 'silver', 'rooms_silver', count(*) FROM clean_rooms
UNION ALL SELECT 'silver', 'bookings_silver', count(*) FROM clean_bookings
UNION ALL SELECT 'silver', 'payments_silver', count(*) FROM clean_payments
UNION ALL SELECT 'gold', table_name, row_count FROM ("""
    + _GOLD_COUNTS
    + """)
"""
)
