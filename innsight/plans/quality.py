"""Data-quality reports: what cleaning changed, and references that lead nowhere.

Quality flags in silver record problems without failing a run; these
reports count them. Each per-table count is one conditional aggregate over a
single scan, and lookups against cleaned tables aggregate per id first, so
a hot id is reduced to one row before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import parse_amount, parse_timestamp
from innsight.functions.parsing import BLANK_PATTERN
from innsight.tables import VALID_CURRENCIES, WITHDRAWN_COUNTRY


def _stack(table_name: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of rule counts into (table_name, rule, rows) rows."""
    rules = counts.columns
    melted = counts.unpivot([], rules, "rule", "rows")
    return melted.select(F.lit(table_name).alias("table_name"), "rule", F.col("rows").cast("bigint"))


def silver_quality_report(
    hotels: DataFrame,
    customers: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    payments: DataFrame,
    clean_rooms: DataFrame,
    clean_payments: DataFrame,
    currencies=VALID_CURRENCIES,
    withdrawn: str = WITHDRAWN_COUNTRY,
) -> DataFrame:
    """Rows each cleaning rule touched, per table and rule, zero counts included.

    The first five inputs are the bronze tables; `clean_rooms` and
    `clean_payments` are the cleaned tables the remaining rules are read from.
    A duplicate count is input rows minus distinct ids (a NULL id counts as
    one id, as it forms one cleaned row).
    """
    allowed = list(currencies)

    def bad_currency(c: str) -> F.Column:
        return F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(allowed)).alias("bad_currency")

    def duplicates(c: str) -> F.Column:
        return (F.count(F.lit(1)) - F.count_distinct(F.struct(c))).alias("duplicate")

    hotel_counts = hotels.agg(F.count_if(F.col("country") == withdrawn).alias("withdrawn"))
    customer_counts = customers.agg(
        F.count_if(F.col("email").isNotNull() & F.col("email").rlike(BLANK_PATTERN)).alias("blank_email"),
        duplicates("customer_id"),
    )
    room_counts = rooms.agg(duplicates("room_id"))
    occupancy_counts = clean_rooms.agg(F.count_if(F.col("max_occupancy").isNull()).alias("bad_occupancy"))
    ci, co, amount = parse_timestamp("checkin_date"), parse_timestamp("checkout_date"), parse_amount("total_amount")
    booking_counts = bookings.agg(
        F.count_if(F.col("checkin_date").isNotNull() & ci.isNull()).alias("bad_checkin"),
        F.count_if(F.col("checkout_date").isNotNull() & co.isNull()).alias("bad_checkout"),
        F.count_if(ci > co).alias("swapped"),
        F.count_if(amount < 0).alias("negative_total"),
        F.count_if(F.col("total_amount").isNotNull() & amount.isNull()).alias("bad_total"),
        bad_currency("currency"),
    )
    payment_counts = payments.agg(bad_currency("currency"))
    flag_counts = clean_payments.agg(
        F.count_if(F.col("dq_orphan")).alias("orphan"),
        F.count_if(F.col("dq_over_amount")).alias("over_amount"),
    )
    parts = [
        _stack("hotels", hotel_counts),
        _stack("customers", customer_counts),
        _stack("rooms", room_counts),
        _stack("rooms", occupancy_counts),
        _stack("bookings", booking_counts),
        _stack("payments", payment_counts),
        _stack("payments", flag_counts),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _reference_counts(clean_bookings: DataFrame, column: str, known_ids: DataFrame, name: str) -> DataFrame:
    """One row: booking rows whose `column` is NULL, and rows whose id is not in `known_ids`."""
    per_id = clean_bookings.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    known = known_ids.select(column).filter(F.col(column).isNotNull()).distinct().withColumn("_known", F.lit(True))
    tagged = per_id.join(known, column, "left")
    ref = F.col(column)
    return tagged.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum(F.when(ref.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(ref.isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("unknown_refs"),
    )


def orphan_references_report(
    clean_bookings: DataFrame, clean_customers: DataFrame, clean_rooms: DataFrame, clean_hotels: DataFrame
) -> DataFrame:
    """Per reference (customer, room, hotel): booking rows with a NULL id and with an unknown id."""
    return (
        _reference_counts(clean_bookings, "customer_id", clean_customers, "customer")
        .unionByName(_reference_counts(clean_bookings, "room_id", clean_rooms, "room"))
        .unionByName(_reference_counts(clean_bookings, "hotel_id", clean_hotels, "hotel"))
    )


def duplicate_booking_report(bookings: DataFrame) -> DataFrame:
    """Booking ids found in two or more rows, with how their copies differ.

    The few statuses and files of an id are kept as sets: two distinct counts
    would make three copies of every row first.
    """
    grouped = bookings.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set("status")).cast("bigint").alias("status_count"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return grouped.filter(F.col("row_count") >= 2)


def booking_room_hotel_mismatch(clean_bookings: DataFrame, clean_rooms: DataFrame) -> DataFrame:
    """Bookings of a known room whose hotel_id is NULL or differs from the room's hotel."""
    rooms = clean_rooms.select("room_id", F.col("hotel_id").alias("room_hotel_id"))
    joined = clean_bookings.select("booking_id", "room_id", "hotel_id").join(rooms, "room_id")
    differs = F.col("hotel_id").isNull() | (F.col("hotel_id") != F.col("room_hotel_id"))
    return joined.filter(differs).select(
        "booking_id", "room_id", F.col("hotel_id").alias("booking_hotel_id"), "room_hotel_id"
    )
