"""Landing CSV sources, sinks and layer jobs on small files the tests write.

All rows are made up for the tests; one line deliberately carries surplus
fields and one file lists its columns in another order.
"""

import os

import pytest
from pyspark.sql import functions as F

from innsight.plans import layers
from innsight.sources import landing, sinks
from innsight.sources.sinks import Lake
from innsight.tables import BUSINESS_COLUMNS

BOOKING_HEADER = ",".join(BUSINESS_COLUMNS["bookings"])


def write(folder, name, text, mtime=None):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))
    return path


def booking_line(bid, extra=""):
    line = f"{bid},2024-01-01 10:00:00,C1,H1,H1-R001,2024-02-01,2024-02-03,100.00,EUR,confirmed,web,"
    return line + ("" if not extra else "," + extra)


@pytest.fixture
def landing_dir(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    write(folder, "bookings_202401_000.csv",
          "\n".join([BOOKING_HEADER, booking_line("B1"), booking_line("B2", "promo=SPRING"), booking_line("B1")]) + "\n",
          mtime=1_700_000_000)
    reordered = list(reversed(BUSINESS_COLUMNS["bookings"]))
    values = dict(zip(BUSINESS_COLUMNS["bookings"], booking_line("B3").split(",")))
    write(folder, "bookings_202402_000.csv",
          ",".join(reordered) + "\n" + ",".join(values[c] for c in reordered) + "\n", mtime=1_700_100_000)
    write(folder, "hotels_202401_000.csv", "hotel_id,hotel_name,stars,country\nH1,\"Alpha, Old Town\",4.0,NA\n")
    write(folder, "notes.txt", "not a landing file\n")
    write(folder, "rooms.CSV", "room_id\nR1\n")
    return folder


def test_discover_lists_only_csv(spark, landing_dir):
    rows = sorted((r.file_name, r.table_name) for r in landing.discover_landing_files(spark, landing_dir).collect())
    assert rows == [("bookings_202401_000.csv", "bookings"), ("bookings_202402_000.csv", "bookings"),
                    ("hotels_202401_000.csv", "hotels")]


def test_scan_binds_by_header_name_and_rescues_surplus(spark, landing_dir):
    rows, mismatched = landing.scan_landing_csv(spark, landing_dir, "bookings")
    got = rows.collect()
    assert sorted(r.booking_id for r in got) == ["B1", "B1", "B2", "B3"]
    b3 = [r for r in got if r.booking_id == "B3"][0]
    assert (b3.customer_id, b3.total_amount, b3.status, b3.source_file) == ("C1", "100.00", "confirmed",
                                                                             "bookings_202402_000.csv")
    rescued = landing.rescued_lines(rows, "booking_id").collect()
    assert [r.booking_id for r in rescued] == ["B2"] and "promo=SPRING" in rescued[0]._rescued_data
    assert [os.path.basename(r.path) for r in mismatched.collect()] == ["bookings_202402_000.csv"]


def test_scan_keeps_text_untouched(spark, landing_dir):
    rows, _ = landing.scan_landing_csv(spark, landing_dir, "hotels")
    r = rows.collect()[0]
    assert (r.hotel_name, r.stars, r.country) == ("Alpha, Old Town", "4.0", "NA")


def test_csv_export_round_trip_replaces(spark, scratch):
    df = spark.createDataFrame([("2024-01-01", "10.50", 2)], "date string, gross_revenue string, bookings_count long")
    path = os.path.join(scratch, "out")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)
    back = sinks.read_csv_text(spark, path).collect()
    assert [tuple(r) for r in back] == [("2024-01-01", "10.50", "2")]


def test_write_if_nonempty_keeps_last_good(spark, scratch):
    path = os.path.join(scratch, "kpi")
    df = spark.createDataFrame([(1,)], "a int")
    assert sinks.write_if_nonempty(df, path)
    assert not sinks.write_if_nonempty(df.filter(F.lit(False)), path)
    assert spark.read.parquet(path).count() == 1


def test_refresh_all_twice_gives_same_tables(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    write(folder, "hotels_202401_000.csv", "hotel_id,hotel_name,stars,country\nH1,Alpha,4,IT\nH2,Beta,3,XX\n")
    write(folder, "rooms_202401_000.csv",
          "room_id,hotel_id,room_type_code,room_type_desc,max_occupancy\nH1-R001,H1,STD,Standard,2 \n")
    write(folder, "customers_202401_000.csv", "customer_id,first_name,last_name,email\nC1,Ada,Neri,\t\n")
    write(folder, "bookings_202401_000.csv", BOOKING_HEADER + "\n" + booking_line("B1") + "\n" + booking_line("B2") + "\n")
    write(folder, "payments_202401_000.csv", "payment_id,booking_id,amount,currency\nP1,B1,50.00,EUR\n")
    lake = Lake(os.path.join(scratch, "lake"), prefix="t1_")
    first = {r.table_name: r.row_count for r in layers.refresh_all(spark, folder, lake).collect()}
    second = {r.table_name: r.row_count for r in layers.refresh_all(spark, folder, lake).collect()}
    assert first == second
    assert first["hotels_silver"] == 1 and first["kpi_overbooking_alerts_gold"] == 1
    assert len(first) == 15
    gold = spark.read.parquet(lake.path("gold", "kpi_daily_revenue_gold")).collect()
    assert [(str(r.date), float(r.gross_revenue), r.bookings_count) for r in gold] == [("2024-02-01", 200.0, 2)]
    incremental = Lake(os.path.join(scratch, "lake2"), prefix="t2_")
    inc = {r.table_name: r.row_count for r in layers.refresh_all(spark, folder, incremental, incremental=True).collect()}
    assert inc == first
