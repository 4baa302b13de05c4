"""Rules of landing files and day counts, each with a worked example."""

import os
import time

from pyspark.sql import functions as F

from innsight.functions import whole_days_between
from innsight.plans import layers, reports
from innsight.sources import landing
from innsight.sources.sinks import Lake, read_layer_table


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def test_only_surplus_text_is_rescued_and_short_lines_are_not(spark, scratch):
    lines = ["hotel_id,hotel_name,stars,country", 'H1,"A, ""B""",4,FR,extra,"more, text"', "H2,Short", "H3,Full,5,IT"]
    write(scratch, "hotels_202401_000.csv", "\n".join(lines) + "\n")
    rows = {r.hotel_id: r for r in landing.scan_landing_csv(spark, scratch, "hotels")[0].collect()}
    assert {k: r._rescued_data for k, r in rows.items()} == {"H1": 'extra,"more, text"', "H2": None, "H3": None}
    assert rows["H1"].country == "FR" and rows["H2"].country is None


def test_quoted_commas_do_not_make_surplus_fields(spark, scratch):
    lines = ["hotel_id,hotel_name,stars,country", 'H1,"A, B, C",FR', 'H2,"A, B",4,FR,"x, y"', 'H3, "C, D" ,4,FR,z', 'H4,a "b", c,FR,w']
    write(scratch, "hotels_202401_000.csv", "\n".join(lines) + "\n")
    rows = {r.hotel_id: r._rescued_data for r in landing.scan_landing_csv(spark, scratch, "hotels")[0].collect()}
    assert rows == {"H1": None, "H2": '"x, y"', "H3": "z", "H4": "w"}


def test_a_short_line_of_many_quoted_fields_is_matched_at_once(spark):
    line = ",".join(['"a, b"'] * 40)
    start = time.time()
    df = spark.createDataFrame([(line,)], "line string")
    matches = [df.select(F.col("line").rlike(landing.expected_fields(n))).first()[0] for n in (39, 40, 60)]
    assert matches == [True, False, False] and time.time() - start < 10


def test_files_with_other_headers_are_bound_by_name(spark, scratch):
    """Blanks and percent signs in folder names must not hide a file with another header from the folder scan."""
    nested = os.path.join(scratch, "new feed 5%20")
    os.mkdir(nested)
    write(scratch, "hotels_1.csv", "hotel_id,hotel_name,stars,country\nH1,A,4,FR\n")
    write(nested, "hotels_2.csv", "country,chain,hotel_id\nIT,Blue,H2\n")
    write(nested, "hotels_3.csv", "")
    write(scratch, "hotelsold_1.csv", "hotel_id,hotel_name,stars,country\nH9,Z,1,DE\n")
    rows, other = landing.scan_landing_csv(spark, scratch, "hotels")
    assert sorted((r.hotel_id, r.country, r.chain) for r in rows.collect()) == [("H1", "FR", None), ("H2", "IT", "Blue")]
    assert [tuple(r) for r in landing.new_columns(other, "hotels").collect()] == [("hotels", "chain", "hotels_2.csv")]


def test_bronze_keeps_new_columns_and_forgets_removed_files(spark, scratch):
    files, lake = os.path.join(scratch, "landing"), Lake(os.path.join(scratch, "lake"))
    os.mkdir(files)
    write(files, "hotels_202401_000.csv", "hotel_id,hotel_name,stars,country,chain\nH1,A,4,FR,Blue\n")
    write(files, "rooms_202401_000.csv", "room_id,hotel_id\nR1,H1\n")
    before = time.time()
    counts = {r.table_name: r for r in layers.load_bronze(spark, files, lake).collect()}
    assert counts["hotels_bronze"].row_count == counts["rooms_bronze"].row_count == 1
    assert abs(counts["hotels_bronze"].ingestion_date.timestamp() - before) < 300
    assert landing.scan_landing_csv(spark, files, "hotels")[0].first().chain == "Blue"
    gained = {r.table_name: (r.column_name, r.source_file) for r in read_layer_table(spark, lake, "bronze", "new_columns").collect()}
    assert gained == {"hotels": ("chain", "hotels_202401_000.csv")}
    os.rename(os.path.join(files, "rooms_202401_000.csv"), os.path.join(scratch, "rooms_202401_000.csv"))
    counts = {r.table_name: r.row_count for r in layers.load_bronze(spark, files, lake).collect()}
    assert counts["rooms_bronze"] == 0


def test_a_clock_change_takes_no_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        stay = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:00' AS a, timestamp_ntz'2024-04-01 02:45:00' AS b")
        assert stay.select(whole_days_between("a", "b").alias("n")).first().n == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_distinct_counts_are_exact(spark):
    bookings = spark.range(50_000).select((F.col("id") % 5000).alias("hotel_id"), F.col("id").cast("string").alias("customer_id"))
    estimates = reports.approx_distinct_customers_by_hotel(bookings)
    assert estimates.filter("approx_customers != 10").count() == 0
