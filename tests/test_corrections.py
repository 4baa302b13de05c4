"""Corrected landing files replace exactly their old rows. All hotels are made up for the tests."""

import os

import pytest

from innsight.plans import layers
from innsight.sources.sinks import Lake
from innsight.streaming import corrections, ingest

HEADER = "hotel_id,hotel_name,stars,country\n"


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(HEADER + "".join(f"{line}\n" for line in lines))


@pytest.fixture
def loaded(spark, scratch):
    """A landing folder with four loaded files, two of which are corrected afterwards, one is sorted anew, and one is filled."""
    landing, lake, checkpoints = os.path.join(scratch, "landing"), Lake(os.path.join(scratch, "lake"), "cor_"), os.path.join(scratch, "cp")
    os.mkdir(landing)
    write(landing, "hotels_1.csv", ["H1,A,4,IT", "H1,A,4,IT", "H2,B,3,FR"])
    write(landing, "hotels_2.csv", ["H3,C,5,ES", "H4,D,2,ES"])
    write(landing, "hotels_3.csv", ["H5,E,1,DE"])
    write(landing, "hotels_4.csv", [])
    ingest.ingest_incremental(spark, landing, lake, checkpoints, ["hotels"], max_files_per_trigger=3)
    write(landing, "hotels_1.csv", ["H1,A,4,IT", "H2,B,3,FR"])
    write(landing, "hotels_2.csv", ["H4,D,2,ES", "H3,C,5,ES"])
    write(landing, "hotels_3.csv", [])
    write(landing, "hotels_4.csv", ["H6,F,4,PT"])
    write(landing, "hotels_5.csv", ["H7,G,4,PT"])
    return landing, lake, checkpoints


WANTED = [("hotels_1.csv", 3, 2), ("hotels_3.csv", 1, 0), ("hotels_4.csv", 0, 1)]


def stored(spark, lake):
    rows = ingest.read_ingested(spark, lake, "hotels").collect()
    return sorted((r.hotel_id, r.source_file) for r in rows), {r.source_file: r.ingestion_date for r in rows}


def check_reloaded(spark, landing, lake, checkpoints, untouched):
    rows, stamps = stored(spark, lake)
    assert rows == [("H1", "hotels_1.csv"), ("H2", "hotels_1.csv"), ("H3", "hotels_2.csv"), ("H4", "hotels_2.csv"), ("H6", "hotels_4.csv")]
    assert stamps["hotels_2.csv"] == untouched < stamps["hotels_1.csv"] == stamps["hotels_4.csv"]
    assert corrections.reload_corrected_files(spark, landing, lake, "hotels").count() == 0
    assert stored(spark, lake) == (rows, stamps)
    ingest.ingest_incremental(spark, landing, lake, checkpoints, ["hotels"])
    layers.load_bronze(spark, landing, lake)
    full = spark.read.parquet(lake.path("bronze", "hotels_bronze")).collect()
    assert stored(spark, lake)[0] == sorted((r.hotel_id, r.source_file) for r in full)


def test_only_changed_files_are_replaced(spark, loaded):
    landing, lake, checkpoints = loaded
    untouched = stored(spark, lake)[1]["hotels_2.csv"]
    report = corrections.reload_corrected_files(spark, landing, lake, "hotels")
    assert sorted(map(tuple, report.collect())) == WANTED
    check_reloaded(spark, landing, lake, checkpoints, untouched)


def test_a_run_stopped_while_replacing_is_finished_by_the_next(spark, loaded, monkeypatch):
    landing, lake, checkpoints = loaded
    untouched = stored(spark, lake)[1]["hotels_2.csv"]
    whole, calls = corrections.without_erased, []

    def stop_at_the_second_batch(rows, *args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return whole(rows, *args)

    monkeypatch.setattr(corrections, "without_erased", stop_at_the_second_batch)
    with pytest.raises(KeyboardInterrupt):
        corrections.reload_corrected_files(spark, landing, lake, "hotels")
    monkeypatch.setattr(corrections, "without_erased", whole)
    report = corrections.reload_corrected_files(spark, landing, lake, "hotels")
    assert sorted(map(tuple, report.collect())) == WANTED
    check_reloaded(spark, landing, lake, checkpoints, untouched)
