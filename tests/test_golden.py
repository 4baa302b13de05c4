"""Silver, gold and feature results on the hand-made dataset, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from innsight.plans import gold, pricing, reports, silver

from golden import golden_tables


def d(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


@pytest.fixture(scope="module")
def layers(spark):
    t = golden_tables(spark)
    cb = silver.clean_bookings(t["bookings"])
    return {
        "hotels": silver.clean_hotels(t["hotels"]),
        "customers": silver.clean_customers(t["customers"]),
        "rooms": silver.clean_rooms(t["rooms"]),
        "bookings": cb,
        "payments": silver.clean_payments(t["payments"], cb),
    }


def by(rows, key):
    return {r[key]: r for r in rows}


def test_clean_hotels_drops_withdrawn_only(layers):
    rows = layers["hotels"].collect()
    assert sorted(r.hotel_id for r in rows) == ["H2", "H3"]
    assert by(rows, "hotel_id")["H3"].stars == 5


def test_clean_customers_keeps_first_landed_and_nulls_blank(layers):
    rows = by(layers["customers"].collect(), "customer_id")
    assert len(rows) == 4
    assert rows["C1"].email == "ada@example.com"
    assert rows["C2"].email is None


def test_clean_rooms_first_landed_and_typed(layers):
    rows = by(layers["rooms"].collect(), "room_id")
    assert len(rows) == 4
    assert rows["R3"].room_type_desc == "Deluxe"
    assert rows["R2"].max_occupancy == 4


def test_clean_bookings_repairs_without_dropping(layers):
    rows = by(layers["bookings"].collect(), "booking_id")
    assert len(rows) == 7
    assert (rows["B2"].checkin_date, rows["B2"].checkout_date) == (d(4), d(7))
    assert rows["B3"].currency is None
    assert rows["B4"].total_amount is None
    assert rows["B6"].checkin_date is None and rows["B6"].checkout_date == d(4)
    assert rows["B7"].total_amount == Decimal("0.00")


def test_clean_payments_flags(layers):
    rows = by(layers["payments"].collect(), "payment_id")
    assert len(rows) == 6
    assert {p for p, r in rows.items() if r.dq_orphan} == {"P4", "P5"}
    assert {p for p, r in rows.items() if r.dq_over_amount} == {"P3"}
    assert rows["P3"].currency is None
    assert layers["payments"].columns == [
        "payment_id", "booking_id", "amount", "currency", "dq_orphan", "dq_over_amount", "source_file", "landed_at"
    ]


def test_daily_revenue(layers):
    rows = {(r.date, r.gross_revenue, r.bookings_count) for r in gold.daily_revenue(layers["bookings"]).collect()}
    assert rows == {
        (dt.date(2024, 3, 1), Decimal("600.00"), 2),
        (dt.date(2024, 3, 2), Decimal("0.00"), 1),
        (dt.date(2024, 3, 7), Decimal("100.00"), 1),
        (None, Decimal("50.00"), 1),
    }


def test_cancellation_rate_by_source(layers):
    rows = {tuple(r) for r in gold.cancellation_rate_by_source(layers["bookings"]).collect()}
    assert rows == {("web", 3, 1, 33.33), ("agency", 2, 0, 0.0), ("phone", 1, 0, 0.0), (None, 1, 0, 0.0)}


def test_collection_rate_by_hotel(layers):
    rows = {tuple(r) for r in gold.collection_rate_by_hotel(layers["bookings"], layers["payments"]).collect()}
    assert rows == {
        ("H1", Decimal("200.00"), Decimal("0.00"), 0.0),
        ("H2", Decimal("850.00"), Decimal("680.00"), 0.8),
        ("H3", Decimal("0.00"), Decimal("20.00"), 0.0),
    }


def test_overbooking_alerts(layers):
    rows = {tuple(r) for r in gold.overbooking_alerts(layers["bookings"]).collect()}
    assert rows == {("R2", "B1", "B2", d(4), d(5)), ("R2", "B1", "B7", d(2), d(2))}


def test_customer_value(layers):
    rows = by(gold.customer_value(layers["bookings"], layers["customers"]).collect(), "customer_id")
    assert set(rows) == {"C1", "C2", "C3"}
    assert (rows["C1"].bookings_count, rows["C1"].revenue_sum) == (3, Decimal("700.00"))
    assert rows["C1"].avg_ticket == pytest.approx(700 / 3)
    assert (rows["C2"].bookings_count, rows["C2"].revenue_sum, rows["C2"].avg_ticket) == (2, Decimal("300.00"), 150.0)
    assert (rows["C3"].revenue_sum, rows["C3"].avg_ticket) == (Decimal("0.00"), 0.0)
    assert rows["C2"].email is None


def test_booking_features(layers):
    rows = pricing.booking_features(layers["bookings"], layers["rooms"], layers["hotels"]).collect()
    got = {(r.booking_id, r.duration_of_stay, r.booking_month, r.day_of_week_checkin) for r in rows}
    assert got == {("B1", 4, 3, 4), ("B2", 3, 3, 0), ("B3", 2, 3, 3)}


def test_conflict_groups_merge_chain(layers):
    rows = reports.overbooking_conflict_groups(layers["bookings"]).collect()
    assert [(r.room_id, r.group_start, r.group_end, r.bookings, r.pairs) for r in rows] == [
        ("R2", d(1), d(7), 3, 2)
    ]


def test_silver_is_idempotent(layers):
    again = silver.clean_bookings(layers["bookings"].selectExpr(
        "booking_id", "customer_id", "hotel_id", "room_id",
        "cast(checkin_date as string) checkin_date", "cast(checkout_date as string) checkout_date",
        "cast(total_amount as string) total_amount", "currency", "status", "source", "source_file", "landed_at",
    ))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, layers["bookings"].collect()), key=str)


def test_sorted_views(layers):
    daily = reports.daily_revenue_by_date(gold.daily_revenue(layers["bookings"])).collect()
    assert [r.date for r in daily] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 7), None]
    ranked = reports.customers_by_revenue(gold.customer_value(layers["bookings"], layers["customers"])).collect()
    assert [r.customer_id for r in ranked] == ["C1", "C2", "C3"]
    top = reports.customer_ranking(gold.customer_value(layers["bookings"], layers["customers"]), k=2).collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, "C1"), (2, "C2")]


def test_revpar_spreads_cents_over_nights(spark, layers):
    rows = {
        (r.hotel_id, r.month): r
        for r in reports.revpar_by_hotel_month(reports.latest_booking_snapshot(layers["bookings"]), layers["rooms"])
        .filter("month = date'2024-03-01'")
        .collect()
    }
    h2 = rows[("H2", dt.date(2024, 3, 1))]
    assert (h2.available_nights, h2.sold_nights, h2.room_revenue) == (62, 6, Decimal("500.00"))
    assert h2.adr == pytest.approx(500 / 6) and h2.revpar == pytest.approx(500 / 62)
    assert rows[("H3", dt.date(2024, 3, 1))].sold_nights == 0

    # A made-up stay of 100.00 over three nights across a month end.
    stay = spark.createDataFrame(
        [("B9", "H9", "R9", dt.datetime(2024, 1, 30, 15), dt.datetime(2024, 2, 2, 10), Decimal("100.00"), "confirmed")],
        "booking_id string, hotel_id string, room_id string, checkin_date timestamp_ntz, "
        "checkout_date timestamp_ntz, total_amount decimal(18,2), status string",
    )
    room = spark.createDataFrame([("R9", "H9")], "room_id string, hotel_id string")
    got = {
        r.month: (r.sold_nights, r.room_revenue)
        for r in reports.revpar_by_hotel_month(stay, room, dt.date(2024, 1, 1), dt.date(2024, 2, 1)).collect()
    }
    assert got == {dt.date(2024, 1, 1): (2, Decimal("66.67")), dt.date(2024, 2, 1): (1, Decimal("33.33"))}
