"""Incremental ingestion and running KPIs: exactly once across reruns and restarts.

The landing files and bookings are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from innsight.plans import gold, layers, silver
from innsight.sources.sinks import Lake
from innsight.streaming import continuous as cont
from innsight.streaming import ingest

from golden import BOOKINGS, frame


def write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


HEADER = "hotel_id,hotel_name,stars,country\n"


def test_ingest_loads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    lake, checkpoints = Lake(os.path.join(scratch, "lake")), os.path.join(scratch, "cp")
    write(landing, "hotels_202401_000.csv", HEADER + "H1,A,4,IT\nH2,B,3,FR\n", 1_700_000_000)

    def count():
        return ingest.ingest_incremental(spark, landing, lake, checkpoints, tables=["hotels"]).first()

    assert (count().row_count, count().row_count) == (2, 2)
    write(landing, "hotels_202402_000.csv", HEADER + "H3,C,5,ES\n", 1_700_100_000)
    write(landing, "hotels_202401_000.csv", HEADER + "H1,A,4,IT\nH2,B,3,FR\nH9,Z,1,DE\n", 1_700_200_000)
    after = count()
    assert (after.row_count, after.files_loaded) == (3, 2)
    bronze = ingest.read_ingested(spark, lake, "hotels")
    stamps = bronze.groupBy("source_file").agg(F.countDistinct("ingestion_date").alias("n")).collect()
    assert all(r.n == 1 for r in stamps)
    assert bronze.filter(F.col("ingestion_date").isNull()).count() == 0


def _arrivals(spark, scratch):
    folder = os.path.join(scratch, "arrivals")
    df = frame(spark, "bookings", BOOKINGS)
    for i, row in enumerate(df.collect()):
        part = os.path.join(folder, f"part{i}")
        spark.createDataFrame([row], df.schema).coalesce(1).write.parquet(part)
    return folder, df


def test_stream_matches_batch_after_restart(spark, scratch):
    folder, batch = _arrivals(spark, scratch)
    schema = batch.schema
    sink, cp = os.path.join(scratch, "kpi"), os.path.join(scratch, "cp")
    silver_sink, silver_cp = os.path.join(scratch, "silver"), os.path.join(scratch, "silver_cp")

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).option("recursiveFileLookup", "true").parquet(folder)

    q = cont.upsert_running(cont.running_daily_revenue(stream()), sink, cp, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = cont.upsert_running(cont.running_daily_revenue(stream()), sink, cp)
    q.awaitTermination()
    got = sorted(map(tuple, cont.daily_revenue_table(spark, sink).collect()), key=str)
    want = sorted(map(tuple, gold.daily_revenue(silver.clean_bookings(batch)).collect()), key=str)
    assert got == want

    q = cont.stream_clean_bookings(stream(), silver_sink, silver_cp)
    q.awaitTermination()
    q = cont.stream_clean_bookings(stream(), silver_sink, silver_cp)
    q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(silver_sink).collect()), key=str)
    assert got == sorted(map(tuple, silver.clean_bookings(batch).collect()), key=str)


def test_ingest_keeps_malformed_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    lake, checkpoints = Lake(os.path.join(scratch, "lake")), os.path.join(scratch, "cp")
    # The second line carries a made-up surplus field.
    write(landing, "hotels_202401_000.csv", HEADER + "H1,A,4,IT\nH2,B,3,FR,surplus text\n", 1_700_000_000)
    ingest.ingest_incremental(spark, landing, lake, checkpoints, tables=["hotels"])
    rows = {r.hotel_id: r for r in ingest.read_ingested(spark, lake, "hotels").collect()}
    assert rows["H1"]._rescued_data is None
    assert rows["H2"]._rescued_data == "surplus text" and rows["H2"].country == "FR"
    assert rows["H2"].source_file == "hotels_202401_000.csv"


def test_incremental_bronze_equals_full_load(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "2024", "feb"))
    lake, checkpoints = Lake(os.path.join(scratch, "lake"), prefix="inc_"), os.path.join(scratch, "cp")
    write(landing, "hotels_202401_000.csv", HEADER + "H1,A,4,IT\n", 1_700_000_000)
    write(landing, "hotels_202401_001.csv", "country,hotel_id,stars,hotel_name\nFR,H2,3,B\n", 1_700_000_100)

    def rows(bronze):
        kept = bronze.select("hotel_id", "hotel_name", "stars", "country", "_rescued_data", "source_file", "landed_at", "chain")
        return sorted(map(tuple, kept.collect()))

    ingest.ingest_incremental(spark, landing, lake, checkpoints, tables=["hotels"])
    nested = os.path.join(landing, "2024", "feb")
    write(nested, "hotels_202402_000.csv", "hotel_id,hotel_name,stars,country,chain\nH3,C,5,ES,Blue\n", 1_700_000_200)
    summary = ingest.ingest_incremental(spark, landing, lake, checkpoints, tables=["hotels", "rooms"]).collect()
    assert [(r.row_count, r.files_loaded) for r in summary] == [(3, 3), (0, 0)]
    assert [tuple(r) for r in ingest.read_new_columns(spark, lake).collect()] == [("hotels", "chain", "hotels_202402_000.csv")]
    layers.load_bronze(spark, landing, lake)
    full = rows(spark.read.parquet(lake.path("bronze", "hotels_bronze")))
    assert rows(ingest.read_ingested(spark, lake, "hotels")) == full
    assert [(r[0], r[3], r[7]) for r in full] == [("H1", "IT", None), ("H2", "FR", None), ("H3", "ES", "Blue")]


def test_payment_flags_stream_matches_batch(spark, scratch):
    from golden import PAYMENTS

    bookings = silver.clean_bookings(frame(spark, "bookings", BOOKINGS))
    payments = frame(spark, "payments", PAYMENTS)
    folder = os.path.join(scratch, "payments")
    payments.repartition(3).write.parquet(folder)
    stream = spark.readStream.schema(payments.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    sink, cp = os.path.join(scratch, "flags"), os.path.join(scratch, "flags_cp")
    cont.stream_payment_flags(stream, bookings, sink, cp).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()), key=str)
    assert got == sorted(map(tuple, silver.clean_payments(payments, bookings).collect()), key=str)
