import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import secret_scan
from tests.llm.helpers import by_id, documents, with_clashing_columns

# All credentials in this file are random or made up for the tests.
RANDOM = random.Random(5)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
IDENTIFIERS = ["getCustomerAddressLine", "totalBookingAmount", "internationalisation", "room_availability_by_month"]


def key(n):
    return "".join(RANDOM.choice(ALPHABET) for _ in range(n))


@pytest.fixture(scope="module")
def ratios(spark):
    samples = [(key(40), True) for _ in range(300)] + [(" ".join(IDENTIFIERS), False)] * 30 + [(None, True), ("x", None)]
    return secret_scan.train_character_models(spark.createDataFrame(samples, "sample string, is_secret boolean"))


def spans(spark, texts, ratios):
    found = by_id(secret_scan.scan_secrets(with_clashing_columns(documents(spark, texts), "spans", "kind"), ratios))
    return [[(s.kind, s.start, s.end) for s in found[i].spans] for i in range(len(texts))]


def test_patterns(spark, ratios):
    texts = [
        'é Token : "abcDEF123456" x',
        "password=short token=ABCDEFGH.IJKL",
        "paſſword=abcdefghijklmnop",
        "AKIA" + "Z" * 13 + " AKIA" + "7" * 14,
        "deadbeefdeadbee 0123456789abcdef0",
        "secret=token=abcdefghijkl",
        None,
        "",
    ]
    found = [[s for s in row if s[0] != "random"] for row in spans(spark, texts, ratios)]
    assert found == [
        [("assign", 2, 23)],
        [("assign", 15, 34)],
        [],
        [("access", 18, 36)],
        [("hex", 16, 33)],
        [("assign", 0, 25)],
        [],
        [],
    ]


def test_random_strings_are_told_from_identifiers(spark, ratios):
    secrets = [key(32) for _ in range(100)]
    found = spans(spark, [f"use {s} here" for s in secrets], ratios)
    assert sum(row == [("random", 4, 36)] for row in found) >= 95
    assert not any(spans(spark, [f"call {name} now" for name in IDENTIFIERS] + ["pay 123456789012345"], ratios))


def test_models_train_on_what_the_patterns_find(spark):
    texts = [f"the ordinary booking total token={key(30)} of hotel rooms" for _ in range(200)]
    ratios = secret_scan.train_character_models(secret_scan.labelled_samples(documents(spark, texts)))
    assert ratios[ord("o"), ord("o")] < 0 < ratios[ord("A") : ord("Z") + 1, ord("0") : ord("9") + 1].mean()


def test_redaction_keeps_the_rest(spark, ratios):
    docs = documents(spark, ["a token=abcdefabcdefabcdef b", "nothing", None, ""])
    out = docs.select("doc_id", secret_scan.redacted(F.col("text"), ratios).alias("text"))
    assert [by_id(out)[i].text for i in range(4)] == ["a [SECRET] b", "nothing", None, ""]


def test_empty_tables(spark):
    nothing = documents(spark, []).limit(0)
    ratios = secret_scan.train_character_models(secret_scan.labelled_samples(nothing))
    assert np.all(ratios == 0) and secret_scan.scan_secrets(nothing, ratios).count() == 0
