"""Names and columns of the five landing tables, and how to read them.

Every landing table carries its business columns as text plus two lineage
columns: `source_file`, the landing file a row came in, and `landed_at`, when
that file arrived. Bronze tables loaded from CSV also carry `_rescued_data`
(surplus fields of a malformed line) and `ingestion_date` (load time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("hotels", "rooms", "customers", "bookings", "payments")

BUSINESS_COLUMNS = {
    "hotels": ["hotel_id", "hotel_name", "stars", "country"],
    "rooms": ["room_id", "hotel_id", "room_type_code", "room_type_desc", "max_occupancy"],
    "customers": ["customer_id", "first_name", "last_name", "email"],
    "bookings": [
        "booking_id",
        "booked_at",
        "customer_id",
        "hotel_id",
        "room_id",
        "checkin_date",
        "checkout_date",
        "total_amount",
        "currency",
        "status",
        "source",
        "special_requests",
    ],
    "payments": ["payment_id", "booking_id", "amount", "currency"],
}

LINEAGE_COLUMNS = ["source_file", "landed_at"]
RESCUE_COLUMN = "_rescued_data"
INGESTION_COLUMN = "ingestion_date"

# Valid booking and payment currencies, and the country code of a withdrawn hotel.
VALID_CURRENCIES = ("EUR", "USD", "GBP")
WITHDRAWN_COUNTRY = "XX"


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under `folder`."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=TABLES) -> dict[str, DataFrame]:
    """Read several tables from `folder`, keyed by name."""
    return {n: read_table(spark, folder, n) for n in names}
