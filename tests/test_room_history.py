"""The versions of a few rooms, worked out by hand, and histories that grow file by file."""

import datetime as dt
import itertools

import pytest

from innsight.plans.room_history import room_history, update_room_history
from innsight.sources.sinks import Lake

DAY = [dt.datetime(2024, 1, d) for d in range(1, 8)]

ROWS = [
    ("R1", "H1", "STD", "Standard", "2", "f1", DAY[1]),
    ("R1", "H1", "STD", "Standard", "2 ", "f2", DAY[2]),  # The same once typed: no new version.
    ("R1", "H1", "DLX", None, "2", "f3", DAY[3]),
    ("R1", "H1", "DLX", None, "2", "f4", DAY[4]),
    ("R1", "H1", "STD", "Standard", "2", "f5", DAY[5]),  # Back to earlier values.
    ("R2", "H1", "SGL", "Single", "many", "f1", DAY[1]),
    ("R2", "H1", "SGL", "Single", "1", "f1", DAY[1]),  # Sorts before the row above.
    ("R2", "H1", "FAM", "Family", "5", "f2b", DAY[2]),  # Another file that landed at the same time comes first.
    ("R2", "H1", "SGL", "Single", "1", "f2", DAY[2]),
]
VERSIONS = {
    ("R1", "H1", "STD", "Standard", 2, DAY[1], DAY[3]),
    ("R1", "H1", "DLX", None, 2, DAY[3], DAY[5]),
    ("R1", "H1", "STD", "Standard", 2, DAY[5], None),
    ("R2", "H1", "SGL", "Single", 1, DAY[1], None),
}


def landed(spark, rows):
    schema = (
        "room_id string, hotel_id string, room_type_code string, room_type_desc string, max_occupancy string, "
        "source_file string, landed_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def versions(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_a_version_lasts_until_values_change(spark):
    assert versions(room_history(landed(spark, ROWS))) == VERSIONS
    assert versions(room_history(landed(spark, []))) == set()


@pytest.mark.parametrize("latest_first", [False, True])
def test_history_that_grows_file_by_file_equals_the_whole(spark, scratch, latest_first):
    lake = Lake(f"{scratch}/lake", prefix=f"rooms{int(latest_first)}_")
    files = [list(rows) for _, rows in itertools.groupby(sorted(ROWS, key=lambda r: r[5]), key=lambda r: r[5])]
    for rows in reversed(files) if latest_first else files:
        update_room_history(spark, lake, landed(spark, rows))
    assert versions(update_room_history(spark, lake, landed(spark, ROWS))) == VERSIONS
