"""Erasure requests on a small lake. All customers, bookings and files are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from innsight.plans import erasure, gold, layers
from innsight.sources.sinks import Lake, read_layer_table, rewrite
from innsight.streaming import ingest

FILES = {
    "customers_1.csv": "customer_id,first_name,last_name,email\nC1,Ada,Neri,ada@example.com\nC2,Bo,Riva,\nC1,Ada,Neri,a@example.com\n",
    "bookings_1.csv": (
        "booking_id,booked_at,customer_id,hotel_id,room_id,checkin_date,checkout_date,total_amount,currency,status,source,special_requests\n"
        "B1,,C1,H1,R1,2024-02-01,2024-02-03,100.00,EUR,confirmed,web,call Ada,surplus\n"
        "B2,,C2,H1,R1,2024-02-02,2024-02-04,50.00,EUR,confirmed,web,quiet\n"
        "B3,,,H1,R2,2024-02-02,2024-02-04,50.00,EUR,cancelled,web,\n"
    ),
}


@pytest.fixture
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.mkdir(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    return folder


def requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id string")


def erase(spark, lake, *ids):
    return {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(spark, lake, requests(spark, *ids)).collect()}


def kpis(bookings):
    tables = [gold.daily_revenue(bookings), gold.cancellation_rate_by_source(bookings), gold.overbooking_alerts(bookings)]
    return [sorted(map(tuple, t.collect()), key=str) for t in tables]


def test_every_layer_forgets_the_customer_but_not_the_revenue(spark, landing, scratch):
    lake = Lake(os.path.join(scratch, "lake"), prefix="erase_")
    layers.refresh_all(spark, landing, lake)
    before = kpis(read_layer_table(spark, lake, "silver", "bookings_silver"))
    assert erase(spark, lake, "C1", "C1", "c2", None) == {
        "customers_bronze": (3, 1, 2),
        "bookings_bronze": (3, 3, 1),
        "customers_silver": (2, 1, 1),
        "bookings_silver": (3, 3, 1),
        "kpi_customer_value_gold": (2, 1, 1),
    }
    stored = [read_layer_table(spark, lake, layer, name) for layer, name in erasure.CUSTOMER_TABLES if layer in ("bronze", "silver")]
    assert all("C1" not in str(table.collect()) and "Ada" not in str(table.collect()) for table in stored)
    assert spark.read.table(lake.table("bronze", "bookings_bronze")).filter("booking_id = 'B1'").first()._rescued_data is None
    assert kpis(read_layer_table(spark, lake, "silver", "bookings_silver")) == before
    assert {erased for _, _, erased in erase(spark, lake, "C1").values()} == {0}

    # The same files again must not bring the customer back.
    layers.refresh_all(spark, landing, lake)
    assert {erased for _, _, erased in erase(spark, lake, "C1").values()} == {0}
    assert not [name for name in os.listdir(lake.root) if name.startswith("_rewrite")]


def test_incremental_bronze_forgets_too(spark, landing, scratch):
    lake, checkpoints = Lake(os.path.join(scratch, "lake"), prefix="erase2_"), os.path.join(scratch, "checkpoints")
    ingest.ingest_incremental(spark, landing, lake, checkpoints, ["customers", "bookings"])
    assert erase(spark, lake, "C1") == {"bronze_stream.customers_bronze": (3, 1, 2), "bronze_stream.bookings_bronze": (3, 3, 1)}
    with open(os.path.join(landing, "customers_2.csv"), "w", encoding="utf-8") as file:
        file.write("customer_id,first_name,last_name,email\nC1,Ada,Neri,ada@example.com\nC3,Cy,Sala,\n")
    ingest.ingest_incremental(spark, landing, lake, checkpoints, ["customers", "bookings"])
    customers = ingest.read_ingested(spark, lake, "customers")
    assert sorted(r.customer_id for r in customers.collect()) == ["C2", "C3"]
    assert ingest.read_ingested(spark, lake, "bookings").filter(F.col("customer_id") == "C1").isEmpty()


def test_a_failed_rewrite_keeps_the_new_rows(spark, scratch):
    def fail(rows):
        raise OSError("disk full")

    with pytest.raises(RuntimeError, match="_rewrite-"):
        rewrite(spark.range(3), scratch, fail)
    (copy,) = os.listdir(scratch)
    assert spark.read.parquet(os.path.join(scratch, copy)).count() == 3
