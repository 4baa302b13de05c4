"""Developments over time on a few rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from innsight import jobs
from innsight.plans import timelines


def at(year, month, day, hour=0):
    return dt.datetime(year, month, day, hour)


def rows(df):
    return {tuple(r) for r in df.collect()}


def bookings(spark, values):
    """Cleaned bookings (id, hotel, check-in, total, status, landed_at); files are named by their day."""
    schema = (
        "booking_id string, hotel_id string, checkin_date timestamp_ntz, total_amount decimal(18,2), status string, "
        "landed_at timestamp_ntz, source_file string"
    )
    return spark.createDataFrame([(*v, f"f{v[-1]:%Y%m%d%H}") for v in values], schema)


def test_pace_follows_each_booking_from_file_to_file(spark):
    stay = at(2024, 5, 20)
    found = timelines.booking_pace_by_hotel(
        bookings(
            spark,
            [
                # Known from 1 March on at 100, and cancelled on the day after the April cut-off.
                ("B1", "H1", stay, Decimal("100.00"), "confirmed", at(2024, 2, 10)),
                ("B1", "H1", stay, Decimal("100.00"), "cancelled", at(2024, 4, 2)),
                # Lands on a cut-off day, first pending, then confirmed in a later file of that day.
                ("B2", "H1", stay, Decimal("40.00"), "pending", at(2024, 4, 1, 6)),
                ("B2", "H1", stay, Decimal("50.00"), "confirmed", at(2024, 4, 1, 7)),
                # Moves to another hotel before May begins.
                ("B3", "H1", stay, None, "confirmed", at(2024, 3, 20)),
                ("B3", "H2", stay, None, "confirmed", at(2024, 4, 20)),
                # Lands after the stay month began.
                ("B4", "H1", stay, Decimal("9.00"), "confirmed", at(2024, 5, 2)),
                ("B5", None, None, Decimal("9.00"), "confirmed", at(2024, 1, 1)),
            ],
        )
    )
    may = dt.date(2024, 5, 1)
    assert rows(found) == {
        ("H1", may, 2, 1, Decimal("100.00")),
        ("H1", may, 1, 3, Decimal("150.00")),
        ("H1", may, 0, 1, Decimal("50.00")),
        ("H2", may, 0, 1, Decimal("0.00")),
    }


def test_payments_add_up_file_by_file(spark):
    snapshot = spark.createDataFrame([("B1", Decimal("100.00")), ("B2", None)], "booking_id string, total_amount decimal(18,2)")
    values = [
        ("P1", "B1", "30.00", 1, "a"),
        ("P1", "B1", "30.00", 1, "a"),
        ("P2", "B1", None, 1, "a"),
        ("P3", "B1", "80.00", 2, "a"),
        ("P4", "B1", "-10.00", 2, "a"),
        ("P5", "B1", "5.00", 2, "b"),
        ("P6", "B2", None, 1, "a"),
        ("P7", "B9", "1.00", 1, "a"),
        ("P8", None, "1.00", 1, "a"),
    ]
    payments = spark.createDataFrame(
        [(p, b, a and Decimal(a), at(2024, 1, day), file) for p, b, a, day, file in values],
        "payment_id string, booking_id string, amount decimal(18,2), landed_at timestamp_ntz, source_file string",
    )
    found = timelines.payment_timeline_by_booking(snapshot, payments)
    money = [(r.booking_id, r.landed_at.day, r.source_file, r.payments_count, *map(float, r[4:7]), r.balance) for r in found.collect()]
    assert sorted(money, key=str) == [
        ("B1", 1, "a", 2, 30.0, 0.0, 30.0, Decimal("70.00")),
        ("B1", 2, "a", 2, 80.0, -10.0, 100.0, Decimal("0.00")),
        ("B1", 2, "b", 1, 5.0, 0.0, 105.0, Decimal("-5.00")),
        ("B2", 1, "a", 1, 0.0, 0.0, 0.0, None),
    ]


def test_lead_time_takes_the_last_cancellation(spark):
    snapshot = spark.createDataFrame(
        [(f"B{i}", "web", s, at(2024, 5, 10, 15), Decimal("10.00")) for i, s in enumerate(["cancelled"] * 4 + ["confirmed"])]
        + [("B9", None, "cancelled", at(2024, 5, 10), None)],
        "booking_id string, source string, status string, checkin_date timestamp_ntz, total_amount decimal(18,2)",
    )
    statuses = spark.createDataFrame(
        [
            ("B0", "cancelled", "2024-05-01 23:59:59"),
            ("B0", "cancelled", "2024-05-08T00:00:00"),
            ("B0", "confirmed", "2024-05-09 00:00:00"),
            ("B1", "cancelled", "2024-05-08 12:00:00"),
            ("B1", "cancelled", "2024-05-08 12:00:00"),
            ("B2", "cancelled", "2024-05-11 00:00:00"),
            ("b3", "cancelled", "2024-05-01 00:00:00"),
            ("B4", "cancelled", "2024-05-01 00:00:00"),
            ("B9", "cancelled", "soon"),
        ],
        "booking_id string, status string, changed_at string",
    )
    assert rows(timelines.cancellation_lead_time(snapshot, statuses)) == {
        ("web", 2, 2, Decimal("20.00"), 1.0),
        ("web", -1, 1, Decimal("10.00"), 1 / 3),
        ("web", None, 1, Decimal("10.00"), None),
        (None, None, 1, Decimal("0.00"), None),
    }


def test_retention_counts_a_guest_once_a_quarter(spark):
    stays = [("C1", 2023, 11), ("C1", 2023, 12), ("C1", 2024, 1), ("C1", 2025, 1), ("C2", 2023, 10), ("C3", 2024, 2), ("C9", 2024, 2)]
    snapshot = spark.createDataFrame(
        [(c, "confirmed", at(y, m, 5)) for c, y, m in stays] + [("C2", "cancelled", at(2024, 1, 5)), ("C2", "confirmed", None)],
        "customer_id string, status string, checkin_date timestamp_ntz",
    )
    customers = spark.createDataFrame([("C1",), ("C2",), ("C3",)], "customer_id string")
    assert rows(timelines.guest_retention_by_cohort(snapshot, customers)) == {
        (dt.date(2023, 10, 1), 0, 2, 1.0),
        (dt.date(2023, 10, 1), 1, 1, 0.5),
        (dt.date(2023, 10, 1), 5, 1, 0.5),
        (dt.date(2024, 1, 1), 0, 1, 1.0),
    }


def test_email_changes_skip_unknown_addresses(spark):
    # All addresses are made up for the test.
    values = [
        ("C1", "b@example.com", 1), ("C1", "a@example.com", 1), ("C1", " ", 2), ("C1", "a@example.com", 3),
        ("C1", "A@example.com", 4), ("C1", "a@example.com", 5),
        ("C2", None, 1), ("C2", "c@example.com", 2), ("C2", "c@example.com", 3),
    ]
    customers = spark.createDataFrame(
        [(c, e, at(2024, 1, d), f"f{d}") for c, e, d in values], "customer_id string, email string, landed_at timestamp_ntz, source_file string"
    )
    assert rows(timelines.customer_email_changes(customers)) == {("C1", "a@example.com", "a@example.com", 2, at(2024, 1, 5))}


def test_displaced_guests_get_a_free_room_of_their_type(spark):
    def stay(booking, room, first, last, status="confirmed"):
        return booking, room, status, at(2024, 5, first), at(2024, 5, last)

    snapshot = spark.createDataFrame(
        [
            stay("B1", "R1", 1, 5), stay("B2", "R1", 4, 8), stay("B3", "R1", 8, 9),
            stay("B4", "R2", 1, 4), stay("B5", "R3", 7, 20), stay("B6", "R4", 1, 30, "cancelled"),
            stay("B7", "R6", 1, 3), stay("B8", "R6", 2, 3), stay("B9", "R9", 1, 3), stay("B91", "R9", 1, 3),
        ],
        "booking_id string, room_id string, status string, checkin_date timestamp_ntz, checkout_date timestamp_ntz",
    )
    rooms = spark.createDataFrame(
        [("R1", "H1", "STD"), ("R2", "H1", "STD"), ("R3", "H1", "STD"), ("R4", "H1", "STD"), ("R5", "H1", "DLX"), ("R6", "H2", None), ("R7", "H2", None)],
        "room_id string, hotel_id string, room_type_code string",
    )
    assert rows(timelines.overbooking_rebooking_options(snapshot, rooms)) == {
        ("B2", "H1", "R1", at(2024, 5, 4), at(2024, 5, 8), 2, "R2"),
        ("B8", "H2", "R6", at(2024, 5, 2), at(2024, 5, 3), 0, None),
    }


def test_forecast_adds_what_a_hotel_usually_gains(spark):
    def stay(booking, hotel, month, landed, status="confirmed"):
        return (booking, hotel, at(2024, month, 10), Decimal("1.00"), status, landed)

    given = [
        # April: one booked before it began, two during it. May: one booked a month before, one during it.
        stay("B1", "H1", 4, at(2024, 3, 20)),
        stay("B2", "H1", 4, at(2024, 4, 5)),
        stay("B3", "H1", 4, at(2024, 4, 6)),
        stay("B4", "H1", 5, at(2024, 4, 1)),
        stay("B5", "H1", 5, at(2024, 5, 3)),
        # On the books for June; H2 has no past stays.
        stay("B6", "H1", 6, at(2024, 5, 30)),
        stay("B7", "H2", 7, at(2024, 6, 1)),
        stay("B8", "H2", 7, at(2024, 5, 1), "cancelled"),
    ]
    later = [stay("B6", "H1", 6, at(2024, 6, 2), "cancelled"), stay("B9", "H3", 6, at(2024, 6, 2))]
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    expected = {("H1", june, 1, 1 + 3 / 2), ("H1", july, 0, 4 / 2), ("H2", june, 0, 0.0), ("H2", july, 1, 1.0)}
    for values in (given, given + later):
        assert rows(timelines.forecast_bookings_by_hotel(bookings(spark, values), june, months=2)) == expected


def test_forecast_comes_close_to_final_numbers(spark, data_root):
    folder = f"{data_root}/sf0.1"
    final = (
        jobs.latest_booking_snapshot(spark, folder)
        .filter("status = 'confirmed'")
        .groupBy("hotel_id", F.trunc(F.to_date("checkin_date"), "month").alias("stay_month"))
        .agg(F.count("*").alias("final"))
    )
    both = jobs.forecast_bookings_by_hotel(spark, folder).join(final, ["hotel_id", "stay_month"], "left").fillna(0, ["final"])
    error, total = both.agg(F.sum(F.abs(F.col("expected_bookings") - F.col("final"))), F.sum("final")).first()
    assert error <= 0.13 * total
