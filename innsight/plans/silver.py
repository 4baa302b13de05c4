"""Silver layer: typed, cleaned tables with quality flags.

Each cleaner takes a bronze DataFrame (every business value as text) and
returns the cleaned table. Cleaning never fails on a bad value: text that
does not parse becomes NULL, and rows are only removed where a stated rule
says so (withdrawn hotels, repeated customers and rooms).

Columns a cleaner does not name pass through unchanged, except the bronze
rescue column, which silver drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import (
    blank_to_null,
    flag_orphan,
    flag_over_amount,
    in_allowlist,
    negative_to_null,
    repair_interval,
    parse_amount,
    parse_timestamp,
    parse_whole_number,
)
from innsight.operators.dedupe import keep_first
from innsight.operators.joins import left_lookup
from innsight.plans import sql_text as q
from innsight.tables import (
    BUSINESS_COLUMNS,
    INGESTION_COLUMN,
    LINEAGE_COLUMNS,
    RESCUE_COLUMN,
    VALID_CURRENCIES,
    WITHDRAWN_COUNTRY,
)

LANDING_ORDER = ["landed_at", "source_file"]


def _without_rescue(df: DataFrame) -> DataFrame:
    return df.drop(RESCUE_COLUMN) if RESCUE_COLUMN in df.columns else df


def _first_landed(df: DataFrame, table: str) -> DataFrame:
    """The first-landed row of each id with its business columns and those that its files gained since."""
    key, *known = BUSINESS_COLUMNS[table]
    gained = [c for c in df.columns if c not in {key, *known, *LINEAGE_COLUMNS, RESCUE_COLUMN, INGESTION_COLUMN}]
    columns = [key, *known, *gained]
    first = keep_first(df.select(*columns, *LANDING_ORDER), [key], LANDING_ORDER + columns[1:])
    return first.select(*columns)


def clean_hotels(hotels: DataFrame, withdrawn: str = WITHDRAWN_COUNTRY) -> DataFrame:
    """Drop hotels whose country is exactly `withdrawn`; type the star rating.

    NULL and other spellings of the country stay. Hotels are not deduplicated.
    """
    kept = _without_rescue(hotels).filter(~F.col("country").eqNullSafe(withdrawn))
    return kept.withColumn("stars", parse_whole_number("stars"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id, the first landed; blank emails become NULL.

    Landing order is landed_at, then source_file; remaining ties are broken on
    first_name, last_name, email and then any other columns, NULL lowest.
    """
    return _first_landed(customers, "customers").withColumn("email", blank_to_null("email"))


def clean_rooms(rooms: DataFrame) -> DataFrame:
    """One row per room_id, the first landed; occupancy typed as int."""
    return _first_landed(rooms, "rooms").withColumn("max_occupancy", parse_whole_number("max_occupancy"))


def clean_bookings(bookings: DataFrame, currencies=VALID_CURRENCIES) -> DataFrame:
    """Type dates and totals, repair inverted stays, null bad totals and currencies.

    Every input row is kept, repeats included. A stay whose check-in is later
    than its check-out has the two swapped; a NULL side leaves both alone.
    Negative totals and currencies outside `currencies` become NULL.

    The three parsed values come out of a one-row generator, so each is
    computed once per row: later filters on the cleaned dates stop at the
    generator instead of being rewritten in terms of the raw text, which
    would repeat the parsing inside every predicate.
    """
    base = _without_rescue(bookings)
    parsed = F.struct(
        parse_timestamp("checkin_date").alias("_ci"),
        parse_timestamp("checkout_date").alias("_co"),
        parse_amount("total_amount").alias("_amount"),
    )
    typed = base.select("*", F.inline(F.array(parsed)))
    checkin, checkout = repair_interval("_ci", "_co")
    cleaned = {
        "checkin_date": checkin,
        "checkout_date": checkout,
        "total_amount": negative_to_null("_amount"),
        "currency": in_allowlist("currency", currencies),
    }
    return typed.select(*[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in base.columns])


def booking_totals(clean_bookings_df: DataFrame) -> DataFrame:
    """Largest non-NULL total per non-NULL booking_id (one row per id)."""
    return (
        clean_bookings_df.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.max("total_amount").alias("_booking_total"))
    )


def clean_payments(payments: DataFrame, clean_bookings_df: DataFrame, currencies=VALID_CURRENCIES) -> DataFrame:
    """Type amounts, null bad currencies and flag each payment against its booking.

    The booking total is the largest total of the cleaned booking rows with the
    same booking_id. `dq_orphan` is true when that total is NULL (no booking,
    or only NULL totals); `dq_over_amount` is true when this one payment is
    larger than the total, false when either side is NULL. No row is dropped.
    """
    base = _without_rescue(payments)
    looked_up = left_lookup(base, booking_totals(clean_bookings_df), "booking_id", spread_by="payment_id")
    amount = parse_amount("amount")
    total = F.col("_booking_total")
    flagged = looked_up.withColumn("amount", amount).withColumns(
        {
            "currency": in_allowlist("currency", currencies),
            "dq_orphan": flag_orphan(total),
            "dq_over_amount": flag_over_amount("amount", total),
        }
    )
    out = []
    for c in base.columns:
        out.append(c)
        if c == "currency":
            out += ["dq_orphan", "dq_over_amount"]
    return flagged.select(*out)


# Reference SQL over the raw tables, restating each cleaner.

CLEAN_HOTELS_SQL = f"""
SELECT hotel_id, hotel_name, {q.parse_whole_number('stars')} AS stars, country, source_file, landed_at
FROM hotels
WHERE country IS DISTINCT FROM '{WITHDRAWN_COUNTRY}'
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, {q.blank_to_null('email')} AS email
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, email NULLS FIRST) AS rn
  FROM customers)
WHERE rn = 1
"""

CLEAN_ROOMS_SQL = f"""
SELECT room_id, hotel_id, room_type_code, room_type_desc,
       {q.parse_whole_number('max_occupancy')} AS max_occupancy
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY room_id
    ORDER BY landed_at NULLS FIRST, source_file NULLS FIRST, hotel_id NULLS FIRST,
             room_type_code NULLS FIRST, room_type_desc NULLS FIRST, max_occupancy NULLS FIRST) AS rn
  FROM rooms)
WHERE rn = 1
"""

CLEAN_BOOKINGS_SQL = f"""
SELECT booking_id, booked_at, customer_id, hotel_id, room_id,
       CASE WHEN ci > co THEN co ELSE ci END AS checkin_date,
       CASE WHEN ci > co THEN ci ELSE co END AS checkout_date,
       CASE WHEN amt >= 0 THEN amt END AS total_amount,
       {q.valid_currency('currency')} AS currency,
       status, source, special_requests, source_file, landed_at
FROM (
  SELECT *, {q.parse_timestamp('checkin_date')} AS ci, {q.parse_timestamp('checkout_date')} AS co,
         {q.parse_amount('total_amount')} AS amt
  FROM bookings)
"""

CLEAN_PAYMENTS_SQL = f"""
WITH clean_bookings AS ({CLEAN_BOOKINGS_SQL}),
totals AS (
  SELECT booking_id, max(total_amount) AS total FROM clean_bookings
  WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT p.payment_id, p.booking_id, p.amt AS amount, {q.valid_currency('p.currency')} AS currency,
       t.total IS NULL AS dq_orphan, coalesce(p.amt > t.total, false) AS dq_over_amount,
       p.source_file, p.landed_at
FROM (SELECT *, {q.parse_amount('amount')} AS amt FROM payments) p
LEFT JOIN totals t ON p.booking_id = t.booking_id
"""


def with_clean_tables(sql: str, recursive: bool = False) -> str:
    """Prefix `sql` with CTEs naming every cleaned table (clean_hotels, ...)."""
    head = "WITH RECURSIVE" if recursive else "WITH"
    return f"""
{head} clean_hotels AS ({CLEAN_HOTELS_SQL}),
clean_customers AS ({CLEAN_CUSTOMERS_SQL}),
clean_rooms AS ({CLEAN_ROOMS_SQL}),
clean_bookings AS ({CLEAN_BOOKINGS_SQL}),
clean_payments AS (SELECT * FROM ({CLEAN_PAYMENTS_SQL}))
{sql}
"""
