"""Results must not depend on how the input rows are split into partitions."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.plans import gold, reports, silver
from innsight.tables import TABLES, read_table


def canonical(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else (float(v) if isinstance(v, Decimal) else v)

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


def kpis(t):
    cb = silver.clean_bookings(t["bookings"])
    cp = silver.clean_payments(t["payments"], cb)
    cc = silver.clean_customers(t["customers"])
    cr = silver.clean_rooms(t["rooms"])
    return {
        "daily_revenue": gold.daily_revenue(cb),
        "collection_rate_by_hotel": gold.collection_rate_by_hotel(cb, cp),
        "customer_value": gold.customer_value(cb, cc),
        "overbooking_alerts": gold.overbooking_alerts(cb),
        "latest_booking_snapshot": reports.latest_booking_snapshot(cb),
        "clean_rooms": cr,
    }


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_changes_nothing(spark, data_root, parts):
    folder = os.path.join(data_root, "sf0.001")
    base = {n: read_table(spark, folder, n) for n in TABLES}
    shuffled = {n: df.repartition(parts, F.rand(seed=parts)) for n, df in base.items()}
    want, got = kpis(base), kpis(shuffled)
    for name in want:
        assert canonical(got[name]) == canonical(want[name]), name
