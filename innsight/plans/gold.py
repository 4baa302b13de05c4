"""Gold layer: the five KPI tables computed from silver.

All inputs are cleaned (silver) DataFrames. Grouping keys are exact text and
a NULL key forms its own group. Sums of money are decimals, so they do not
depend on partitioning; ratios are doubles. Rows are returned unsorted.

Every KPI aggregates before it joins, so hot keys (a tour operator's account,
a popular hotel) are reduced by partial aggregation on each partition before
any shuffle, and joins only ever see one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import rounded_percent, safe_ratio
from innsight.operators.intervals import DEFAULT_BUCKET_DAYS, overlapping_pairs
from innsight.plans import sql_text as q
from innsight.plans.silver import with_clean_tables

MONEY_SUM = "decimal(28,2)"
CONFIRMED = "confirmed"
CANCELLED = "cancelled"


def money_sum(col: F.Column | str) -> F.Column:
    """Sum of the non-NULL values of a decimal(18,2) column, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def confirmed(clean_bookings: DataFrame) -> DataFrame:
    """Bookings whose status is exactly `confirmed` (case-sensitive)."""
    return clean_bookings.filter(F.col("status") == CONFIRMED)


def daily_revenue(clean_bookings: DataFrame) -> DataFrame:
    """Revenue and count of confirmed bookings per check-in date.

    A stay's whole total goes to its check-in day; a NULL check-in forms one
    NULL-date row; days without confirmed bookings have no row.
    """
    return (
        confirmed(clean_bookings)
        .groupBy(F.to_date("checkin_date").alias("date"))
        .agg(money_sum("total_amount").alias("gross_revenue"), F.count(F.lit(1)).alias("bookings_count"))
    )


def cancellation_counts(clean_bookings: DataFrame, key: str) -> DataFrame:
    """Per value of `key`: all booking rows, cancelled rows and the rounded percentage."""
    counted = clean_bookings.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
    )
    return counted.withColumn("cancellation_rate_pct", rounded_percent("cancelled", "total_bookings"))


def cancellation_rate_by_source(clean_bookings: DataFrame) -> DataFrame:
    """Per sales channel (exact text, NULL its own row): bookings, cancellations, percent."""
    return cancellation_counts(clean_bookings, "source")


def hotel_totals(clean_bookings: DataFrame) -> DataFrame:
    """Per hotel, in one pass: rows, cancelled rows, value booked, and confirmed rows and their value."""
    is_confirmed = F.col("status") == CONFIRMED
    return clean_bookings.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        money_sum("total_amount").alias("total_bookings_value"),
        F.count_if(is_confirmed).alias("confirmed_bookings"),
        money_sum(F.when(is_confirmed, F.col("total_amount"))).alias("confirmed_revenue"),
    )


def paid_by_hotel(clean_bookings: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Value paid per non-NULL hotel with payments: hotel_id and total_payments_value.

    A payment counts once per booking row with its booking_id and the hotel,
    which is computed as (payments summed per booking_id) x (booking rows per
    booking_id and hotel), so no many-to-many join is ever materialised.
    """
    rows_per_booking = (
        clean_bookings.filter(F.col("booking_id").isNotNull() & F.col("hotel_id").isNotNull())
        .groupBy("booking_id", "hotel_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    paid_per_booking = (
        clean_payments.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("_paid"))
        .filter(F.col("_paid").isNotNull())
    )
    return (
        rows_per_booking.join(paid_per_booking, "booking_id")
        .groupBy("hotel_id")
        .agg(F.sum(F.col("_paid") * F.col("_rows")).cast(MONEY_SUM).alias("total_payments_value"))
    )


def collection_rate_by_hotel(clean_bookings: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Per hotel of the bookings: value booked, value paid and paid / booked.

    Booked and paid values are summed separately. Payments matching no
    booking are left out; the NULL hotel is always paid 0.
    """
    booked = clean_bookings.groupBy("hotel_id").agg(money_sum("total_amount").alias("total_bookings_value"))
    joined = booked.join(paid_by_hotel(clean_bookings, clean_payments), "hotel_id", "left")
    paid_value = F.coalesce(F.col("total_payments_value"), F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "hotel_id",
        "total_bookings_value",
        paid_value.alias("total_payments_value"),
        safe_ratio(paid_value, F.col("total_bookings_value")).alias("collection_rate"),
    )


def overbooking_alerts(clean_bookings: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Every pair of stays in the same room whose half-open periods overlap.

    Pairs have booking_id_1 < booking_id_2; every status counts; the shared
    period runs from the later check-in to the earlier check-out.
    """
    return overlapping_pairs(
        clean_bookings, "room_id", "booking_id", "checkin_date", "checkout_date", bucket_days=bucket_days
    )


def customer_value(clean_bookings: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Per known customer: booking rows, revenue and revenue / booking rows.

    Bookings are aggregated per customer before the join, so an account that
    makes a large share of all bookings is reduced to one row first.
    """
    per_customer = (
        clean_bookings.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("bookings_count"), money_sum("total_amount").alias("revenue_sum"))
    )
    joined = per_customer.join(clean_customers, "customer_id")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "bookings_count",
        "revenue_sum",
        safe_ratio("revenue_sum", "bookings_count").alias("avg_ticket"),
    )


# Reference SQL over the raw tables.

DAILY_REVENUE_SQL = with_clean_tables(
    """
SELECT CAST(checkin_date AS DATE) AS date, coalesce(sum(total_amount), 0) AS gross_revenue,
       count(*) AS bookings_count
FROM clean_bookings WHERE status = 'confirmed' GROUP BY 1
"""
)

CANCELLATION_RATE_BY_SOURCE_SQL = with_clean_tables(
    f"""
SELECT source, count(*) AS total_bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       {q.rounded_percent("count(*) FILTER (WHERE status = 'cancelled')", "count(*)")} AS cancellation_rate_pct
FROM clean_bookings GROUP BY source
"""
)

COLLECTION_RATE_BY_HOTEL_SQL = with_clean_tables(
    f"""
, booked AS (SELECT hotel_id, coalesce(sum(total_amount), 0) AS v FROM clean_bookings GROUP BY hotel_id),
paid AS (
  SELECT b.hotel_id, sum(p.amount) AS v
  FROM clean_bookings b JOIN clean_payments p ON b.booking_id = p.booking_id
  WHERE b.hotel_id IS NOT NULL GROUP BY b.hotel_id)
SELECT booked.hotel_id, booked.v AS total_bookings_value, coalesce(paid.v, 0) AS total_payments_value,
       {q.safe_ratio("coalesce(paid.v, 0)", "booked.v")} AS collection_rate
FROM booked LEFT JOIN paid ON booked.hotel_id = paid.hotel_id
"""
)

OVERBOOKING_ALERTS_SQL = with_clean_tables(
    """
SELECT a.room_id, a.booking_id AS booking_id_1, b.booking_id AS booking_id_2,
       greatest(a.checkin_date, b.checkin_date) AS overlap_start,
       least(a.checkout_date, b.checkout_date) AS overlap_end
FROM clean_bookings a JOIN clean_bookings b
  ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.checkin_date < b.checkout_date AND a.checkout_date > b.checkin_date
"""
)

CUSTOMER_VALUE_SQL = with_clean_tables(
    f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, count(*) AS bookings_count,
       coalesce(sum(b.total_amount), 0) AS revenue_sum,
       {q.safe_ratio("coalesce(sum(b.total_amount), 0)", "count(*)")} AS avg_ticket
FROM clean_bookings b JOIN clean_customers c ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email
"""
)
