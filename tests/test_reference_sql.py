"""Every exactly defined job against its reference SQL, run by DuckDB on the same tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from innsight import jobs
from innsight.plans import gold, layers, pricing_sql, reports_sql, room_history, silver, timelines_sql
from innsight.tables import TABLES

CASES = {
    "clean_hotels": (jobs.clean_hotels, silver.CLEAN_HOTELS_SQL),
    "clean_customers": (jobs.clean_customers, silver.CLEAN_CUSTOMERS_SQL),
    "clean_rooms": (jobs.clean_rooms, silver.CLEAN_ROOMS_SQL),
    "clean_bookings": (jobs.clean_bookings, silver.CLEAN_BOOKINGS_SQL),
    "clean_payments": (jobs.clean_payments, silver.CLEAN_PAYMENTS_SQL),
    "daily_revenue": (jobs.daily_revenue, gold.DAILY_REVENUE_SQL),
    "cancellation_rate_by_source": (jobs.cancellation_rate_by_source, gold.CANCELLATION_RATE_BY_SOURCE_SQL),
    "collection_rate_by_hotel": (jobs.collection_rate_by_hotel, gold.COLLECTION_RATE_BY_HOTEL_SQL),
    "overbooking_alerts": (jobs.overbooking_alerts, gold.OVERBOOKING_ALERTS_SQL),
    "customer_value": (jobs.customer_value, gold.CUSTOMER_VALUE_SQL),
    "latest_booking_snapshot": (jobs.latest_booking_snapshot, reports_sql.LATEST_BOOKING_SNAPSHOT_SQL),
    "duplicate_booking_report": (jobs.duplicate_booking_report, reports_sql.DUPLICATE_BOOKING_REPORT_SQL),
    "cancellation_rate_by_hotel": (jobs.cancellation_rate_by_hotel, reports_sql.CANCELLATION_RATE_BY_HOTEL_SQL),
    "daily_revenue_by_currency": (jobs.daily_revenue_by_currency, reports_sql.DAILY_REVENUE_BY_CURRENCY_SQL),
    "monthly_revenue_by_hotel": (jobs.monthly_revenue_by_hotel, reports_sql.MONTHLY_REVENUE_BY_HOTEL_SQL),
    "booking_payment_balance": (jobs.booking_payment_balance, reports_sql.BOOKING_PAYMENT_BALANCE_SQL),
    "overbooking_by_hotel": (jobs.overbooking_by_hotel, reports_sql.OVERBOOKING_BY_HOTEL_SQL),
    "room_inventory_by_hotel": (jobs.room_inventory_by_hotel, reports_sql.ROOM_INVENTORY_BY_HOTEL_SQL),
    "nightly_room_occupancy": (jobs.nightly_room_occupancy, reports_sql.NIGHTLY_ROOM_OCCUPANCY_SQL),
    "occupancy_rate_by_hotel_month": (jobs.occupancy_rate_by_hotel_month, reports_sql.OCCUPANCY_RATE_BY_HOTEL_MONTH_SQL),
    "hotel_scorecard": (jobs.hotel_scorecard, reports_sql.HOTEL_SCORECARD_SQL),
    "revpar_by_hotel_month": (jobs.revpar_by_hotel_month, reports_sql.REVPAR_BY_HOTEL_MONTH_SQL),
    "payment_currency_mismatch": (jobs.payment_currency_mismatch, reports_sql.PAYMENT_CURRENCY_MISMATCH_SQL),
    "late_arrival_report": (jobs.late_arrival_report, reports_sql.LATE_ARRIVAL_REPORT_SQL),
    "stay_length_distribution": (jobs.stay_length_distribution, reports_sql.STAY_LENGTH_DISTRIBUTION_SQL),
    "silver_quality_report": (jobs.silver_quality_report, reports_sql.SILVER_QUALITY_REPORT_SQL),
    "orphan_references_report": (jobs.orphan_references_report, reports_sql.ORPHAN_REFERENCES_REPORT_SQL),
    "booking_room_hotel_mismatch": (jobs.booking_room_hotel_mismatch, reports_sql.BOOKING_ROOM_HOTEL_MISMATCH_SQL),
    "headline_kpis": (jobs.headline_kpis, reports_sql.HEADLINE_KPIS_SQL),
    "kpi_series": (jobs.kpi_series, reports_sql.KPI_SERIES_SQL),
    "customer_ranking": (jobs.customer_ranking, reports_sql.CUSTOMER_RANKING_SQL),
    "overbooking_detail": (jobs.overbooking_detail, reports_sql.OVERBOOKING_DETAIL_SQL),
    "overbooking_conflict_groups": (jobs.overbooking_conflict_groups, reports_sql.OVERBOOKING_CONFLICT_GROUPS_SQL),
    "sampled_revenue_estimate": (jobs.sampled_revenue_estimate, reports_sql.SAMPLED_REVENUE_ESTIMATE_SQL),
    "booking_pace_by_hotel": (jobs.booking_pace_by_hotel, timelines_sql.BOOKING_PACE_BY_HOTEL_SQL),
    "payment_timeline_by_booking": (jobs.payment_timeline_by_booking, timelines_sql.PAYMENT_TIMELINE_BY_BOOKING_SQL),
    "cancellation_lead_time": (jobs.cancellation_lead_time, timelines_sql.CANCELLATION_LEAD_TIME_SQL),
    "guest_retention_by_cohort": (jobs.guest_retention_by_cohort, timelines_sql.GUEST_RETENTION_BY_COHORT_SQL),
    "customer_email_changes": (jobs.customer_email_changes, timelines_sql.CUSTOMER_EMAIL_CHANGES_SQL),
    "overbooking_rebooking_options": (jobs.overbooking_rebooking_options, timelines_sql.OVERBOOKING_REBOOKING_OPTIONS_SQL),
    "room_history": (jobs.room_history, room_history.ROOM_HISTORY_SQL),
    "booking_features": (jobs.booking_features, pricing_sql.BOOKING_FEATURES_SQL),
    "train_test_split": (jobs.train_test_split, pricing_sql.TRAIN_TEST_SPLIT_SQL),
    "one_hot_encode": (jobs.one_hot_encode, pricing_sql.ONE_HOT_ENCODE_SQL),
    "nightly_rate_by_room_type": (jobs.nightly_rate_by_room_type, pricing_sql.NIGHTLY_RATE_BY_ROOM_TYPE_SQL),
    "build_silver": (jobs.build_silver, layers.BUILD_SILVER_SQL),
    "build_gold": (jobs.build_gold, layers.BUILD_GOLD_SQL),
}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    return v


def canonical(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def folders(root):
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in folders(data_root):
        con = duckdb.connect()
        for t in [*TABLES, "statuses"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, name):
    job, sql = CASES[name]
    for folder, con in duck.items():
        got = canonical(job(spark, folder).collect())
        want = canonical(con.execute(sql).fetchall())
        assert got == want, f"{name} differs on {folder}"
