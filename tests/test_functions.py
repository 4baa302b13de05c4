"""Parsers and numeric helpers on hand-picked text, including malformed values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.functions import (
    blank_to_null,
    hash_fraction_bucket,
    parse_amount,
    parse_timestamp,
    parse_whole_number,
    rounded_percent,
    safe_ratio,
    whole_days_between,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_timestamp(spark):
    values = [
        "2024-03-01", " 2024-03-01 ", "2024-03-01 10:11:12", "2024-03-01T10:11:12", "2024-02-30",
        "2024-02-29", "01/03/2024", "TBD", "", None, "2024-03-01 24:00:00", "2024-3-1", "2024-03-01 10:11",
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 10, 11, 12),
        dt.datetime(2024, 3, 1, 10, 11, 12), None, dt.datetime(2024, 2, 29), None, None, None, None, None, None, None,
    ]


def test_parse_amount(spark):
    values = ["412.50", "412", "412.50 ", " 412.505", "-0.50", "1,412.50", "", None, "1e5", "+7.1", ".5", "abc"]
    got = one_column(spark, values, parse_amount)
    assert got == [
        Decimal("412.50"), Decimal("412.00"), Decimal("412.50"), Decimal("412.51"), Decimal("-0.50"),
        None, None, None, None, Decimal("7.10"), Decimal("0.50"), None,
    ]


def test_parse_amount_rounds_half_away_from_zero(spark):
    assert one_column(spark, ["-0.005", "0.005", "2.675"], parse_amount) == [
        Decimal("-0.01"), Decimal("0.01"), Decimal("2.68")
    ]


def test_parse_whole_number(spark):
    values = ["4", " 4", "4 ", "4.0", "4.00", "4.5", "four", "", None, "99999999999"]
    assert one_column(spark, values, parse_whole_number) == [4, 4, 4, 4, 4, None, None, None, None, None]


def test_blank_to_null_handles_unicode_white_space(spark):
    values = ["", " ", "\t", "  　", "a@example.com", " a@example.com ", None]
    assert one_column(spark, values, blank_to_null) == [None, None, None, None, "a@example.com", " a@example.com ", None]


def test_ratios(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (1, 8000), (2, 3)], "n long, d long")
    rows = df.select(rounded_percent("n", "d").alias("p"), safe_ratio("n", "d").alias("r")).collect()
    assert [r.p for r in rows] == [33.33, 0.0, 0.01, 66.67]
    assert rows[1].r == 0.0 and rows[0].r == pytest.approx(1 / 3)


def test_whole_days_between_rounds_down(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 15), dt.datetime(2024, 3, 2, 10)), (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [0, 4]


def test_hash_bucket_matches_md5_rule(spark):
    import hashlib

    ids = ["B0000000001", "B0000000002", "b0000000001", "B0000000001 "]
    got = one_column(spark, ids, lambda c: hash_fraction_bucket(c, 42, 100))
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_cleaning_rules(spark):
    from innsight.functions import flag_orphan, flag_over_amount, negative_to_null, repair_interval

    rows = [(1, 3, -1.0, 5.0, 4.0), (5, 2, 0.0, None, 4.0), (None, 2, 2.5, 6.0, None), (4, None, None, 7.0, 7.0)]
    df = spark.createDataFrame(rows, "s int, e int, v double, amount double, total double")
    start, end = repair_interval("s", "e")
    out = df.select(
        start.alias("s"), end.alias("e"), negative_to_null("v").alias("v"),
        flag_orphan("total").alias("orphan"), flag_over_amount("amount", "total").alias("over"),
    ).collect()
    assert [(r.s, r.e) for r in out] == [(1, 3), (2, 5), (None, 2), (4, None)]
    assert [r.v for r in out] == [None, 0.0, 2.5, None]
    assert [r.orphan for r in out] == [False, False, True, False]
    assert [r.over for r in out] == [True, False, False, False]
