"""Reports on a few bookings and payments whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from innsight.plans import gold, reports


def day(d, hour=12):
    return dt.datetime(2024, 5, d, hour)


@pytest.fixture(scope="module")
def bookings(spark):
    """B1 landed twice (first confirmed at 100, then at 120); B2 shares its room for a night; B4 has no hotel."""
    rows = [
        ("B1", "H1", "R1", day(1), day(3), Decimal("100.00"), "EUR", "confirmed", "late", day(1), "a"),
        ("B1", "H1", "R1", day(1), day(3), Decimal("120.00"), "EUR", "confirmed", None, day(2), "b"),
        ("B2", "H1", "R1", day(2), day(4), Decimal("50.00"), None, "confirmed", None, day(1), "a"),
        ("B3", "H1", "R2", day(2), day(5), Decimal("70.00"), "USD", "cancelled", None, day(1), "a"),
        ("B4", None, "R3", day(2), day(2, 20), None, "USD", "confirmed", None, day(1), "a"),
    ]
    return spark.createDataFrame(
        rows,
        "booking_id string, hotel_id string, room_id string, checkin_date timestamp, checkout_date timestamp, "
        "total_amount decimal(18,2), currency string, status string, special_requests string, "
        "landed_at timestamp, source_file string",
    )


@pytest.fixture(scope="module")
def payments(spark):
    """P1 was delivered twice; P4 belongs to no booking."""
    rows = [
        ("P1", "B1", Decimal("60.00"), "EUR"),
        ("P1", "B1", Decimal("60.00"), "EUR"),
        ("P2", "B1", Decimal("10.00"), "USD"),
        ("P3", "B2", Decimal("50.00"), "EUR"),
        ("P4", "B9", Decimal("5.00"), "EUR"),
        ("P5", None, Decimal("5.00"), "EUR"),
    ]
    return spark.createDataFrame(rows, "payment_id string, booking_id string, amount decimal(18,2), currency string")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_snapshot_keeps_last_landed_row(bookings):
    kept = {r.booking_id: (r.total_amount, r.source_file) for r in reports.latest_booking_snapshot(bookings).collect()}
    assert len(kept) == 4 and kept["B1"] == (Decimal("120.00"), "b")


def test_narrow_snapshot_has_the_same_values(bookings):
    columns = ["booking_id", "status", "total_amount"]
    narrow = reports.latest_booking_snapshot(bookings, *columns)
    assert narrow.columns == columns
    assert rows(narrow) == rows(reports.latest_booking_snapshot(bookings).select(columns))
    plan = narrow._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aggregates = [line for line in plan if "Aggregate" in line]
    assert aggregates and not any("special_requests" in line for line in aggregates)
    assert rows(reports.latest_booking_snapshot(bookings, "booking_id")) == {("B1",), ("B2",), ("B3",), ("B4",)}


def test_balance_counts_each_payment_once(bookings, payments):
    balance = reports.booking_payment_balance(reports.latest_booking_snapshot(bookings), payments)
    assert rows(balance) == {
        ("B1", "confirmed", Decimal("120.00"), Decimal("70.00"), 2, Decimal("50.00")),
        ("B2", "confirmed", Decimal("50.00"), Decimal("50.00"), 1, Decimal("0.00")),
        ("B3", "cancelled", Decimal("70.00"), Decimal("0.00"), 0, Decimal("70.00")),
        ("B4", "confirmed", None, Decimal("0.00"), 0, None),
    }


def test_currency_mismatch_includes_a_missing_currency(bookings, payments):
    found = reports.payment_currency_mismatch(payments, reports.latest_booking_snapshot(bookings))
    assert rows(found) == {
        ("P2", "B1", "USD", "EUR", Decimal("10.00")),
        ("P3", "B2", "EUR", None, Decimal("50.00")),
    }


def test_nightly_occupancy_finds_the_shared_night(bookings):
    nightly = reports.nightly_room_occupancy(reports.latest_booking_snapshot(bookings))
    assert rows(nightly) == {
        ("H1", dt.date(2024, 5, 1), 1, 1, 0),
        ("H1", dt.date(2024, 5, 2), 1, 2, 1),
        ("H1", dt.date(2024, 5, 3), 1, 1, 0),
    }


def test_headline_sums_every_booking_row(bookings, payments):
    """270 confirmed; paid: B1's 130 once per row of B1, and 50; booked 340."""
    head = reports.headline_kpis(gold.hotel_totals(bookings), gold.paid_by_hotel(bookings, payments)).first()
    assert (head.total_revenue, head.confirmed_bookings) == (Decimal("270.00"), 4)
    assert head.collection_rate == pytest.approx(310 / 340)


def test_scorecard_has_zeros_for_a_hotel_without_bookings(spark, bookings, payments):
    hotels = spark.createDataFrame(
        [("H1", "One", "IT", day(1), "a"), ("H1", "One again", "IT", day(2), "b"), ("H2", "Two", None, day(1), "a")],
        "hotel_id string, hotel_name string, country string, landed_at timestamp, source_file string",
    )
    alerts = spark.createDataFrame([("H1", 2)], "hotel_id string, alert_pairs long")
    card = reports.hotel_scorecard(
        hotels, gold.hotel_totals(bookings), gold.paid_by_hotel(bookings, payments), alerts
    )
    assert rows(card) == {
        ("H1", "One", "IT", Decimal("270.00"), 25.0, 310 / 340, 2),
        ("H2", "Two", None, Decimal("0.00"), 0.0, 0.0, 0),
    }
