"""A small hand-made hotel dataset with one instance of each cleaning case.

All names, ids and e-mail addresses are made up for the tests. Each table
arrives in two landing files; rows of the second file land later, so "first
landed" is well defined.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FIRST = dt.datetime(2024, 2, 1, 4, 0)
SECOND = dt.datetime(2024, 3, 1, 4, 0)

HOTELS = [
    ("H1", "Alpha", "4", "XX"),
    ("H2", "Beta", "3", "IT"),
    ("H3", "Gamma", "5", None),
]

ROOMS = [
    ("R1", "H1", "STD", "Standard", "2"),
    ("R2", "H2", "STE", "Suite", "4 "),
    ("R3", "H3", "DLX", "Deluxe", "3"),
    ("R3", "H3", "STD", "Standard", "2"),
    ("R4", "H2", "STD", "Standard", "2"),
]
ROOMS_SECOND_FILE = {3}

CUSTOMERS = [
    ("C1", "Ada", "Neri", "ada@example.com"),
    ("C2", "Bo", "Riva", " "),
    ("C3", "Cy", "Sala", "cy@example.com"),
    ("C1", "Ada", "Neri", "other@example.com"),
    ("C4", "Di", "Toma", "di@example.com"),
]
CUSTOMERS_SECOND_FILE = {3}

BOOKINGS = [
    ("B1", "C1", "H2", "R2", "2024-03-01", "2024-03-05", "400.00", "EUR", "confirmed", "web"),
    ("B2", "C2", "H2", "R2", "2024-03-07", "2024-03-04", "300.00", "USD", "cancelled", "web"),
    ("B3", "C1", "H2", "R2", "2024-03-07", "2024-03-09", "100.00", "XXX", "confirmed", "web"),
    ("B4", "C3", "H3", "R3", "2024-03-02", "2024-03-04", "-0.50", "EUR", "confirmed", "agency"),
    ("B5", "C1", "H1", "R1", "2024-03-01", "2024-03-03", "200.00", "GBP", "confirmed", "agency"),
    ("B6", "C9", "H2", "R4", "not-a-date", "2024-03-04", "50.00", "EUR", "confirmed", None),
    ("B7", "C2", "H2", "R2", "2024-03-02", "2024-03-02", "0.00", "EUR", "pending", "phone"),
]

PAYMENTS = [
    ("P1", "B1", "90.00", "EUR"),
    ("P2", "B1", "140.00", "EUR"),
    ("P3", "B3", "150.00", "BTC"),
    ("P4", "B4", "20.00", "EUR"),
    ("P5", "B99", "70.00", "EUR"),
    ("P6", "B2", "300.00", "USD"),
]

SCHEMAS = {
    "hotels": "hotel_id string, hotel_name string, stars string, country string",
    "rooms": "room_id string, hotel_id string, room_type_code string, room_type_desc string, max_occupancy string",
    "customers": "customer_id string, first_name string, last_name string, email string",
    "bookings": (
        "booking_id string, customer_id string, hotel_id string, room_id string, checkin_date string, "
        "checkout_date string, total_amount string, currency string, status string, source string"
    ),
    "payments": "payment_id string, booking_id string, amount string, currency string",
}
LINEAGE = ", source_file string, landed_at timestamp_ntz"


def _with_lineage(name, rows, second=frozenset()):
    out = []
    for i, row in enumerate(rows):
        landed = SECOND if i in second else FIRST
        out.append(row + (f"{name}_{landed:%Y%m}_000.csv", landed))
    return out


def frame(spark: SparkSession, name: str, rows, second=frozenset()) -> DataFrame:
    return spark.createDataFrame(_with_lineage(name, rows, second), SCHEMAS[name] + LINEAGE)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "hotels": frame(spark, "hotels", HOTELS),
        "rooms": frame(spark, "rooms", ROOMS, ROOMS_SECOND_FILE),
        "customers": frame(spark, "customers", CUSTOMERS, CUSTOMERS_SECOND_FILE),
        "bookings": frame(spark, "bookings", BOOKINGS),
        "payments": frame(spark, "payments", PAYMENTS),
    }
