"""Reports on how bookings, payments and guests develop over time.

Landing files tell a history: a booking is sent again when its status changes,
payments trickle in, customers correct their e-mail address. These reports
read that history instead of the current state. As in the gold layer, rows are
aggregated per key and file or day first, so that the windows that follow see
at most one row per landing day or file of a key, however often it was sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import blank_to_null, parse_timestamp
from innsight.operators.dedupe import keep_last
from innsight.operators.intervals import overlapped
from innsight.plans.gold import CANCELLED, CONFIRMED, MONEY_SUM, confirmed, money_sum
from innsight.plans.reports import latest_booking_snapshot, payments_once


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def booking_pace_by_hotel(clean_bookings: DataFrame) -> DataFrame:
    """Confirmed bookings and revenue per hotel and stay month, as known some months before the month began.

    The state at a cut-off (the first day of the stay month, moved back by
    `months_before` months) counts every booking with its last version landed
    by then. A version holds from its landing day until the next version's,
    so it covers a run of cut-offs; bookings with the same run are summed
    before the runs are spread over their months. Nothing is kept per
    cut-off and booking.
    """
    columns = ["booking_id", "_day", "hotel_id", "checkin_date", "total_amount", "status"]
    landed = clean_bookings.filter(F.col("landed_at").isNotNull()).withColumn("_day", F.to_date("landed_at"))
    versions = keep_last(landed, ["booking_id", "_day"], ["landed_at", "source_file"], columns).withColumn(
        "_next", F.lead("_day").over(Window.partitionBy("booking_id").orderBy("_day"))
    )
    stay = F.trunc(F.to_date("checkin_date"), "month")
    # The first cut-off a version is known at is the next first of a month; the last one lies before the next version.
    first_known = _month_number(F.col("_day")) + F.when(F.dayofmonth("_day") > 1, 1).otherwise(0)
    runs = (
        versions.filter((F.col("status") == CONFIRMED) & F.col("checkin_date").isNotNull())
        .select(
            "hotel_id",
            stay.alias("stay_month"),
            (_month_number(stay) - first_known).alias("_most"),
            F.greatest(F.lit(0), _month_number(stay) - _month_number(F.date_sub("_next", 1))).alias("_least"),
            "total_amount",
        )
        .filter(F.col("_least") <= F.col("_most"))
        .groupBy("hotel_id", "stay_month", "_least", "_most")
        .agg(F.count(F.lit(1)).alias("_n"), money_sum("total_amount").alias("_revenue"))
    )
    return (
        runs.select("hotel_id", "stay_month", F.explode(F.sequence("_least", "_most")).alias("months_before"), "_n", "_revenue")
        .groupBy("hotel_id", "stay_month", "months_before")
        .agg(F.sum("_n").alias("bookings"), F.sum("_revenue").cast(MONEY_SUM).alias("revenue"))
    )


def forecast_bookings_by_hotel(clean_bookings: DataFrame, cutoff: dt.date, months: int = 6, past_months: int = 12) -> DataFrame:
    """Confirmed bookings that each hotel will end up with in the `months` stay months from `cutoff` (the first of a month) on.

    To the bookings on the books at the cut-off comes what the hotel usually
    gains from that long before a stay month begins: the mean over its last
    `past_months` stay months, or since its first stay among them. Nothing
    that landed after the cut-off is used.
    """
    begin = F.lit(cutoff)
    known = clean_bookings.filter(F.to_date("landed_at") <= begin)
    stay = F.trunc(F.to_date("checkin_date"), "month")
    is_past = (F.col("stay_month") < begin) & (F.col("stay_month") >= F.add_months(begin, -past_months))
    finals = (
        confirmed(latest_booking_snapshot(known, "booking_id", "hotel_id", "checkin_date", "status"))
        .select("hotel_id", stay.alias("stay_month"))
        .filter(is_past)
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("_final"), (_month_number(begin) - _month_number(F.min("stay_month"))).alias("_months"))
    )
    pace = booking_pace_by_hotel(known)
    is_coming = F.col("stay_month") == F.add_months(begin, F.col("months_before"))
    booked = (
        pace.filter((F.col("months_before") < months) & (is_past | is_coming))
        .groupBy("hotel_id", "months_before")
        .agg(
            F.sum(F.when(is_coming, F.col("bookings"))).alias("_on_books"),
            F.sum(F.when(is_past, F.col("bookings"))).alias("_booked_then"),
        )
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("months_before")
    on_books = F.coalesce("_on_books", F.lit(0))
    gained = F.coalesce((F.col("_final") - F.coalesce("_booked_then", F.lit(0))) / F.col("_months"), F.lit(0.0))
    return (
        known.filter(F.col("hotel_id").isNotNull())
        .select("hotel_id")
        .distinct()
        .select("hotel_id", ahead)
        .join(booked, ["hotel_id", "months_before"], "left")
        .join(finals, "hotel_id", "left")
        .select(
            "hotel_id",
            F.add_months(begin, F.col("months_before")).alias("stay_month"),
            on_books.alias("on_books"),
            F.greatest(on_books + gained, F.lit(0.0)).alias("expected_bookings"),
        )
    )


def payment_timeline_by_booking(snapshot: DataFrame, payments: DataFrame) -> DataFrame:
    """Per booking and payment landing file: what came in and went back, the total paid by then, and the open balance.

    `payments` needs typed amounts only. Payments count once however often
    they were delivered; those of unknown bookings are left out.
    """
    amount = F.col("amount")
    per_file = (
        payments_once(payments.select("payment_id", "booking_id", "amount", "landed_at", "source_file"))
        .filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id", "landed_at", "source_file")
        .agg(
            F.count(F.lit(1)).alias("payments_count"),
            money_sum(F.when(amount > 0, amount)).alias("received"),
            money_sum(F.when(amount < 0, amount)).alias("refunded"),
        )
    )
    so_far = Window.partitionBy("booking_id").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, 0)
    running = per_file.withColumn("paid_to_date", F.sum(F.col("received") + F.col("refunded")).over(so_far).cast(MONEY_SUM))
    return running.join(snapshot.select("booking_id", "total_amount"), "booking_id").select(
        "booking_id",
        "landed_at",
        "source_file",
        "payments_count",
        "received",
        "refunded",
        "paid_to_date",
        (F.col("total_amount") - F.col("paid_to_date")).cast("decimal(29,2)").alias("balance"),
    )


def cancellation_lead_time(snapshot: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per sales channel and days before check-in: cancelled bookings, their value, and the share cancelled this late or later.

    A booking's cancellation time is its latest known change to `cancelled`
    in the status log. Bookings without one have NULL days and do not count
    in `late_share`.
    """
    changed = (
        statuses.filter((F.col("status") == CANCELLED) & F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.max(parse_timestamp("changed_at")).alias("_changed"))
    )
    cancelled = snapshot.filter((F.col("status") == CANCELLED) & F.col("checkin_date").isNotNull())
    days = F.datediff(F.to_date("checkin_date"), F.to_date("_changed"))
    counted = (
        cancelled.select("booking_id", "source", "checkin_date", "total_amount")
        .join(changed, "booking_id", "left")
        .groupBy("source", days.alias("days_before"))
        .agg(F.count(F.lit(1)).alias("cancellations"), money_sum("total_amount").alias("lost_value"))
    )
    known = F.when(F.col("days_before").isNotNull(), F.col("cancellations"))
    channel = Window.partitionBy("source")
    this_late = F.sum(known).over(channel.orderBy("days_before").rangeBetween(Window.unboundedPreceding, 0))
    share = F.when(F.col("days_before").isNotNull(), this_late / F.sum(known).over(channel))
    return counted.withColumn("late_share", share)


def guest_retention_by_cohort(snapshot: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Guests by the quarter of their first stay, and how many of them stay in each later quarter.

    Stays are confirmed ones of known customers. An account that books for
    many people is one guest, and is reduced to one row per quarter before
    anything else is computed.
    """
    quarter = F.trunc(F.to_date("checkin_date"), "quarter")
    stays = confirmed(snapshot).filter(F.col("checkin_date").isNotNull()).select("customer_id", quarter.alias("_quarter"))
    visits = stays.distinct().join(clean_customers.select("customer_id"), "customer_id", "left_semi")
    cohort = F.min("_quarter").over(Window.partitionBy("customer_id"))
    after = ((_month_number(F.col("_quarter")) - _month_number(F.col("cohort"))) / 3).cast("int")
    counted = visits.withColumn("cohort", cohort).groupBy("cohort", after.alias("quarters_after")).agg(F.count(F.lit(1)).alias("guests"))
    size = F.max(F.when(F.col("quarters_after") == 0, F.col("guests"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("retention", F.col("guests") / size)


def customer_email_changes(customers: DataFrame) -> DataFrame:
    """Customers whose known e-mail address changed from one of their landing files to the next.

    `customers` are the rows as landed. Blank addresses are unknown and
    skipped; if one file gives several, the smallest counts.
    """
    per_file = (
        customers.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "landed_at", "source_file", blank_to_null("email").alias("email"))
        .filter(F.col("email").isNotNull())
        .groupBy("customer_id", "landed_at", "source_file")
        .agg(F.min("email").alias("email"))
    )
    before = F.lag("email").over(Window.partitionBy("customer_id").orderBy("landed_at", "source_file"))
    changed = F.col("email") != before
    when = F.struct("landed_at", "source_file")
    return (
        per_file.withColumn("_changed", F.coalesce(changed, F.lit(False)))
        .groupBy("customer_id")
        .agg(
            F.min_by("email", when).alias("first_email"),
            F.max_by("email", when).alias("last_email"),
            F.count_if("_changed").alias("changes"),
            F.max(F.when(F.col("_changed"), F.col("landed_at"))).alias("last_changed_at"),
        )
        .filter(F.col("changes") > 0)
    )


def overbooking_rebooking_options(snapshot: DataFrame, clean_rooms: DataFrame) -> DataFrame:
    """For every guest displaced by a double booking: how many rooms of the same type in the hotel are free, and the first of them.

    A confirmed stay is displaced when it overlaps one with a smaller
    booking_id in the same room. Each displaced stay is judged alone, so two
    of them may be offered the same room.
    """
    rooms = clean_rooms.select("room_id", "hotel_id", "room_type_code")
    stays = (
        confirmed(snapshot)
        .select("booking_id", "room_id", "checkin_date", "checkout_date")
        .join(rooms.select("room_id"), "room_id", "left_semi")
    )
    dates = ("checkin_date", "checkout_date")
    displaced = overlapped(stays, stays, "room_id", *dates, also=F.col("other_booking_id") < F.col("booking_id")).join(rooms, "room_id")
    others = rooms.withColumnRenamed("room_id", "option_id")
    options = (
        displaced.join(others, ["hotel_id", "room_type_code"])
        .filter(F.col("option_id") != F.col("room_id"))
        .select("booking_id", F.col("option_id").alias("room_id"), *dates)
    )
    taken = overlapped(options, stays, "room_id", *dates).select("booking_id", "room_id")
    free = (
        options.join(taken, ["booking_id", "room_id"], "left_anti")
        .groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("free_rooms"), F.min("room_id").alias("suggested_room_id"))
    )
    return displaced.join(free, "booking_id", "left").select(
        "booking_id", "hotel_id", "room_id", *dates, F.coalesce("free_rooms", F.lit(0)).alias("free_rooms"), "suggested_room_id"
    )
