"""Reports built on the silver tables: current state, per-hotel views,
occupancy, and the feeds behind the dashboard.

All functions take cleaned DataFrames (or results of other reports) and
return DataFrames. As in the gold layer, each report aggregates before it
joins, so hot hotels, rooms and accounts are reduced by partial aggregation
before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import hash_fraction_bucket, rounded_percent, safe_ratio, whole_days_between
from innsight.operators.components import connected_components
from innsight.operators.dedupe import keep_first, keep_last
from innsight.operators.intervals import DEFAULT_BUCKET_DAYS, overlapping_pairs
from innsight.operators.ranking import number_rows
from innsight.plans.gold import MONEY_SUM, cancellation_counts, confirmed, money_sum

# --- Current state -----------------------------------------------------------


def latest_booking_snapshot(clean_bookings: DataFrame, *columns: str) -> DataFrame:
    """The last-landed version of each booking_id (latest landed_at, then source_file).

    Rows still tied are compared on the remaining columns in order, NULL
    lowest, and the largest is kept, so the result is deterministic and
    applying it to its own output changes nothing. Name the `columns` that are
    needed to keep long texts such as special requests out of the shuffle.
    """
    return keep_last(clean_bookings, ["booking_id"], ["landed_at", "source_file"], columns or None)


def payments_once(clean_payments: DataFrame) -> DataFrame:
    """One row per payment_id; repeated deliveries of a payment are identical rows."""
    return clean_payments.dropDuplicates(["payment_id"])


def booking_payment_balance(snapshot: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Per booking of the snapshot: total paid (each payment once), payment count, balance."""
    per_booking = (
        payments_once(clean_payments)
        .filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_n"))
    )
    joined = snapshot.select("booking_id", "status", "total_amount").join(per_booking, "booking_id", "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "booking_id",
        "status",
        "total_amount",
        paid.alias("paid"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("payments_count"),
        (F.col("total_amount") - paid).cast("decimal(29,2)").alias("balance"),
    )


def payment_currency_mismatch(clean_payments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Payments whose currency differs from their booking's (NULL on one side differs)."""
    bookings = snapshot.select("booking_id", F.col("currency").alias("booking_currency"))
    joined = clean_payments.join(bookings, "booking_id")
    return joined.filter(~F.col("currency").eqNullSafe(F.col("booking_currency"))).select(
        "payment_id",
        "booking_id",
        F.col("currency").alias("payment_currency"),
        "booking_currency",
        "amount",
    )


# --- Revenue views -----------------------------------------------------------


def daily_revenue_by_currency(clean_bookings: DataFrame) -> DataFrame:
    """Confirmed revenue and bookings per check-in date and currency (NULLs their own groups)."""
    return (
        confirmed(clean_bookings)
        .groupBy(F.to_date("checkin_date").alias("date"), "currency")
        .agg(money_sum("total_amount").alias("gross_revenue"), F.count(F.lit(1)).alias("bookings_count"))
    )


def monthly_revenue_by_hotel(clean_bookings: DataFrame) -> DataFrame:
    """Confirmed revenue and bookings per hotel and check-in month (first day of month)."""
    return (
        confirmed(clean_bookings)
        .groupBy("hotel_id", F.trunc(F.to_date("checkin_date"), "month").alias("month"))
        .agg(money_sum("total_amount").alias("gross_revenue"), F.count(F.lit(1)).alias("bookings_count"))
    )


def cancellation_rate_by_hotel(clean_bookings: DataFrame) -> DataFrame:
    """Per hotel (exact text, NULL its own row): bookings, cancellations and percent."""
    return cancellation_counts(clean_bookings, "hotel_id")


def sampled_revenue_estimate(clean_bookings: DataFrame, seed: int = 7, one_in: int = 10) -> DataFrame:
    """Confirmed revenue per check-in month estimated from a 1-in-`one_in` sample.

    A booking is sampled when the MD5 bucket of `'<seed>:' || booking_id`
    modulo `one_in` is 0, so the sample is the same on every run and the scan
    needs no shuffle before the monthly aggregate.
    """
    sampled = confirmed(clean_bookings).filter(
        F.col("checkin_date").isNotNull() & (hash_fraction_bucket("booking_id", seed, one_in) == 0)
    )
    return sampled.groupBy(F.trunc(F.to_date("checkin_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.lit(float(one_in)) * F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double")).alias("est_revenue"),
    )


def approx_distinct_customers_by_hotel(clean_bookings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per hotel: exact booking rows and an estimate of distinct customers from a HyperLogLog sketch.

    2^14 registers keep the estimate well within 5% of the exact count, in
    fixed memory per hotel; small counts are exact.
    """
    return clean_bookings.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(sketch_bits))), F.lit(0)).alias("approx_customers"),
    )


# --- Rooms and occupancy -----------------------------------------------------


def room_inventory_by_hotel(clean_rooms: DataFrame) -> DataFrame:
    """Rooms, known guest capacity and rooms of unknown capacity per hotel and room type."""
    return clean_rooms.groupBy("hotel_id", "room_type_desc").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.coalesce(F.sum("max_occupancy"), F.lit(0)).cast("bigint").alias("guest_capacity"),
        F.count_if(F.col("max_occupancy").isNull()).alias("unknown_capacity"),
    )


def occupied_nights(snapshot: DataFrame) -> DataFrame:
    """One row per (confirmed stay, night it occupies): dates d with checkin <= d < checkout."""
    stays = confirmed(snapshot).filter(F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull())
    first, last_excl = F.to_date("checkin_date"), F.to_date("checkout_date")
    nights = F.when(last_excl > first, F.sequence(first, F.date_sub(last_excl, 1)))
    return stays.select("hotel_id", "room_id", F.explode(nights).alias("night"))


def nightly_room_occupancy(snapshot: DataFrame) -> DataFrame:
    """Per hotel and night: rooms occupied, stays, and rooms holding two or more stays."""
    per_room = occupied_nights(snapshot).groupBy("hotel_id", "night", "room_id").agg(
        F.count(F.lit(1)).alias("_stays")
    )
    has_room = F.col("room_id").isNotNull()
    return per_room.groupBy("hotel_id", "night").agg(
        F.count_if(has_room).alias("occupied_rooms"),
        F.sum("_stays").cast("bigint").alias("stays"),
        F.count_if(has_room & (F.col("_stays") >= 2)).alias("double_booked_rooms"),
    )


def occupancy_rate_by_hotel_month(
    nightly: DataFrame,
    clean_rooms: DataFrame,
    first_month: dt.date = dt.date(2022, 1, 1),
    last_month: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Share of each hotel's room-nights sold per calendar month, months without stays included.

    Every hotel of the room list gets one row per month of the reporting
    range (generated per hotel, no cross join); sold nights are summed per
    hotel and month before they are joined on.
    """
    hotels = clean_rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = hotels.select("hotel_id", "rooms", F.explode(months).alias("month"))
    sold = (
        nightly.filter(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id", F.trunc("night", "month").alias("month"))
        .agg(F.sum("occupied_rooms").alias("_occupied"))
    )
    available = F.col("rooms") * F.dayofmonth(F.last_day("month"))
    occupied = F.coalesce(F.col("_occupied"), F.lit(0)).cast("bigint")
    return grid.join(sold, ["hotel_id", "month"], "left").select(
        "hotel_id",
        "month",
        "rooms",
        available.cast("bigint").alias("available_nights"),
        occupied.alias("occupied_nights"),
        safe_ratio(occupied, available).alias("occupancy_rate"),
    )


def revpar_by_hotel_month(
    snapshot: DataFrame,
    clean_rooms: DataFrame,
    first_month: dt.date = dt.date(2022, 1, 1),
    last_month: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Average daily rate and revenue per available room, per hotel and calendar month.

    Confirmed current stays with both dates, a known total and at least one
    night spread their total over their nights (check-in date up to the
    night before the check-out date) in whole cents: each night gets the
    total divided by the nights, rounded down, and the first nights one cent
    more until the total is used up, so a stay across a month end pays into
    both months and no cent is lost. Per hotel of the room list and month of
    the range: available_nights (rooms x days), sold_nights, room_revenue,
    adr = room_revenue / sold_nights and revpar = room_revenue /
    available_nights, 0.0 when a denominator is 0. Nights are summed per
    hotel and month before they are joined on.
    """
    stays = confirmed(snapshot).filter(
        F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull() & F.col("total_amount").isNotNull()
    )
    first, last_excl = F.to_date("checkin_date"), F.to_date("checkout_date")
    nights = F.datediff(last_excl, first)
    cents = (F.col("total_amount") * 100).cast("long")
    split = stays.filter(nights > 0).select(
        "hotel_id",
        first.alias("_first"),
        nights.alias("_n"),
        F.expr("cast(total_amount * 100 as bigint) div datediff(to_date(checkout_date), to_date(checkin_date))")
        .alias("_each"),
        F.pmod(cents, nights).alias("_extra"),
    )
    per_night = split.select(
        "hotel_id",
        F.posexplode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k", "_offset"),
        "_first",
        "_each",
        "_extra",
    ).select(
        "hotel_id",
        F.date_add("_first", F.col("_offset")).alias("_night"),
        (F.col("_each") + F.when(F.col("_k") < F.col("_extra"), 1).otherwise(0)).alias("_cents"),
    )
    sold = (
        per_night.filter(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id", F.trunc("_night", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_sold"), F.sum("_cents").alias("_cents"))
    )
    hotels = clean_rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = hotels.select("hotel_id", "rooms", F.explode(months).alias("month"))
    available = (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("bigint")
    sold_nights = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    revenue = (F.coalesce(F.col("_cents"), F.lit(0)).cast("decimal(30,0)") / 100).cast(MONEY_SUM)
    return grid.join(sold, ["hotel_id", "month"], "left").select(
        "hotel_id",
        "month",
        available.alias("available_nights"),
        sold_nights.alias("sold_nights"),
        revenue.alias("room_revenue"),
        safe_ratio(revenue, sold_nights).alias("adr"),
        safe_ratio(revenue, available).alias("revpar"),
    )


def stay_length_distribution(clean_bookings: DataFrame) -> DataFrame:
    """Booking rows per whole-day stay length, and each length's share of all rows.

    The share is taken over the aggregated rows (one per distinct length),
    so the window that totals them sees a handful of rows, not the bookings.
    """
    dated = clean_bookings.filter(F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull())
    counts = dated.groupBy(whole_days_between("checkin_date", "checkout_date").alias("duration_of_stay")).agg(
        F.count(F.lit(1)).alias("bookings")
    )
    total = F.sum("bookings").over(Window.partitionBy())
    return counts.withColumn("share", F.col("bookings").cast("double") / total.cast("double"))


# --- Overbooking views -------------------------------------------------------


def overbooking_by_hotel(alerts: DataFrame, clean_rooms: DataFrame) -> DataFrame:
    """Per hotel of the alerted rooms: alert pairs, rooms affected and doubly booked days.

    Alerts are summed per room where they arise, so pairs are never shuffled to their hotel.
    """
    per_room = alerts.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("_pairs"), F.sum(whole_days_between("overlap_start", "overlap_end")).alias("_days")
    )
    located = per_room.join(clean_rooms.select("room_id", "hotel_id"), "room_id", "left")
    return located.groupBy("hotel_id").agg(
        F.sum("_pairs").alias("alert_pairs"),
        F.count("room_id").alias("rooms_affected"),
        F.coalesce(F.sum("_days"), F.lit(0)).cast("bigint").alias("overlap_days"),
    )


def overbooking_conflict_groups(clean_bookings: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Chains of overlapping stays in one room merged into conflict groups.

    Nodes are distinct (room_id, booking_id, checkin_date, checkout_date)
    values; two nodes are linked when they would form an overbooking alert.
    A group is a connected set of at least two linked nodes. One row per
    group: room, earliest check-in, latest check-out, distinct bookings and
    linked node pairs.
    """
    nodes = (
        clean_bookings.select("room_id", "booking_id", "checkin_date", "checkout_date")
        .filter(F.col("room_id").isNotNull() & F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull())
        .distinct()
        .withColumn("node", F.struct("room_id", "booking_id", "checkin_date", "checkout_date"))
    )
    pairs = overlapping_pairs(
        nodes, "room_id", "booking_id", "checkin_date", "checkout_date", bucket_days=bucket_days, extra=("node",)
    )
    edges = pairs.select(F.col("node_1").alias("src"), F.col("node_2").alias("dst")).distinct()
    labels = connected_components(edges)
    members = labels.select("label", F.col("node.*"))
    groups = members.groupBy("label").agg(
        F.min("checkin_date").alias("group_start"),
        F.max("checkout_date").alias("group_end"),
        F.countDistinct("booking_id").alias("bookings"),
    )
    links = (
        edges.join(labels.select(F.col("node").alias("src"), "label"), "src")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return groups.join(links, "label").select(
        F.col("label.room_id").alias("room_id"), "group_start", "group_end", "bookings", "pairs"
    )


def overbooking_detail(alerts: DataFrame) -> DataFrame:
    """The alert list numbered in reading order (overlap_start, room_id, booking ids).

    overlap_end breaks the remaining ties, so positions never depend on partitioning.
    """
    return number_rows(alerts, ["overlap_start", "room_id", "booking_id_1", "booking_id_2", "overlap_end"])


# --- Hotel scorecard ---------------------------------------------------------


def hotel_scorecard(
    clean_hotels: DataFrame, totals: DataFrame, paid: DataFrame, overbooking_hotels: DataFrame
) -> DataFrame:
    """One row per kept hotel: name, country, revenue, cancellation, collection, alerts.

    `totals` and `paid` are the gold layer's `hotel_totals` and `paid_by_hotel`.
    """
    first = keep_first(
        clean_hotels.select("hotel_id", "hotel_name", "country", "landed_at", "source_file"),
        ["hotel_id"],
        ["landed_at", "source_file", "hotel_name"],
    ).select("hotel_id", "hotel_name", "country")
    alerts = overbooking_hotels.select("hotel_id", F.col("alert_pairs").alias("_alerts"))
    joined = first
    for part in (totals, paid, alerts):
        joined = joined.join(part, "hotel_id", "left")
    paid_value = F.coalesce(F.col("total_payments_value"), F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "hotel_id",
        "hotel_name",
        "country",
        F.coalesce(F.col("confirmed_revenue"), F.lit(0)).cast("decimal(38,2)").alias("confirmed_revenue"),
        F.coalesce(rounded_percent("cancelled", "total_bookings"), F.lit(0.0)).alias("cancellation_rate_pct"),
        F.coalesce(safe_ratio(paid_value, F.col("total_bookings_value")), F.lit(0.0)).alias("collection_rate"),
        F.coalesce(F.col("_alerts"), F.lit(0)).cast("bigint").alias("alert_pairs"),
    )


# --- Dashboard feeds ---------------------------------------------------------


def headline_kpis(totals: DataFrame, paid: DataFrame) -> DataFrame:
    """One row: total confirmed revenue, confirmed bookings, overall collection rate.

    The inputs are the gold layer's `hotel_totals` and `paid_by_hotel`. Both
    are stacked into one frame and reduced by a single global aggregate, so no
    join between them is needed.
    """
    dec = "decimal(38,2)"
    stacked = totals.select(
        F.col("confirmed_revenue").cast(dec).alias("rev"),
        F.col("confirmed_bookings").alias("cnt"),
        F.lit(None).cast(dec).alias("paid"),
        F.col("total_bookings_value").cast(dec).alias("booked"),
    ).unionByName(
        paid.select(
            F.lit(None).cast(dec).alias("rev"),
            F.lit(None).cast("bigint").alias("cnt"),
            F.col("total_payments_value").cast(dec).alias("paid"),
            F.lit(None).cast(dec).alias("booked"),
        )
    )
    sums = stacked.agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast(dec).alias("total_revenue"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("confirmed_bookings"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("_paid"),
        F.coalesce(F.sum("booked"), F.lit(0)).alias("_booked"),
    )
    return sums.select("total_revenue", "confirmed_bookings", safe_ratio("_paid", "_booked").alias("collection_rate"))


def kpi_series(daily: DataFrame, by_source: DataFrame, by_hotel: DataFrame) -> DataFrame:
    """Ordered label/value series for the dashboard charts.

    Revenue by day (dates ascending, NULL last), cancellation percent by
    channel and collection rate by hotel (value descending, then label).
    The three series are stacked and numbered by one distributed sort with
    the series name first (the day and hotel series grow with the data);
    each row's position is then counted from its series' first row.
    """
    stacked = (
        daily.select(
            F.lit("daily_revenue").alias("series"),
            F.date_format("date", "yyyy-MM-dd").alias("label"),
            F.col("gross_revenue").cast("double").alias("value"),
        )
        .unionByName(
            by_source.select(
                F.lit("cancellation_rate_by_source").alias("series"),
                F.col("source").alias("label"),
                F.col("cancellation_rate_pct").alias("value"),
            )
        )
        .unionByName(
            by_hotel.select(
                F.lit("collection_rate_by_hotel").alias("series"),
                F.col("hotel_id").alias("label"),
                F.col("collection_rate").alias("value"),
            )
        )
    )
    by_date = F.col("series") == "daily_revenue"
    order = [
        F.col("series"),
        F.when(by_date, F.col("label")).asc_nulls_last(),
        F.when(~by_date, F.col("value")).desc_nulls_last(),
        F.col("label").asc_nulls_last(),
    ]
    numbered = number_rows(stacked, order, "_global")
    starts = numbered.groupBy("series").agg(F.min("_global").alias("_start"))
    return numbered.join(F.broadcast(starts), "series").select(
        "series", (F.col("_global") - F.col("_start") + 1).cast("int").alias("position"), "label", "value"
    )


def daily_revenue_by_date(daily: DataFrame) -> DataFrame:
    """Daily revenue in date order, the NULL date last (a distributed range sort)."""
    return daily.orderBy(F.col("date").asc_nulls_last())


def customers_by_revenue(customer_value_df: DataFrame) -> DataFrame:
    """Customer value from highest revenue down, ties by customer_id (a distributed range sort)."""
    return customer_value_df.orderBy(F.col("revenue_sum").desc(), F.col("customer_id").asc())


def customer_ranking(customer_value_df: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest revenue, ties by customer_id; rank from 1."""
    top = customer_value_df.orderBy(F.col("revenue_sum").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue_sum").desc(), F.col("customer_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "customer_id", "bookings_count", "revenue_sum", "avg_ticket"
    )


def late_arrival_report(clean_bookings: DataFrame, grace_days: int = 31) -> DataFrame:
    """Per bookings file: rows, rows landed more than `grace_days` after check-out, max lateness."""
    late = F.col("checkout_date").isNotNull() & (
        F.timestamp_add("DAY", F.lit(grace_days), F.col("checkout_date")) < F.col("landed_at")
    )
    days_late = whole_days_between("checkout_date", "landed_at")
    return clean_bookings.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, days_late)).cast("bigint").alias("max_days_late"),
    )

