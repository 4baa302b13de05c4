"""Price model steps on made-up feature rows whose price follows a known rule."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.plans import price_ranges, pricing

TYPES = {"Standard": 90.0, "Deluxe": 140.0, "Suite": 220.0}
COUNTRIES = ["IT", "FR", "ES"]


@pytest.fixture(scope="module")
def features(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        room = rng.choice(list(TYPES))
        stars = rng.randint(2, 5)
        nights = rng.randint(1, 14)
        ci = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(700))
        price = nights * TYPES[room] * (0.7 + 0.15 * stars) * rng.uniform(0.95, 1.05)
        rows.append((
            f"B{i:010d}", "C1", "H1", "R1", ci, ci + dt.timedelta(days=nights), Decimal(f"{price:.2f}"), "confirmed",
            room, 2, stars, rng.choice(COUNTRIES), nights, ci.month, ci.weekday(),
        ))
    schema = (
        "booking_id string, customer_id string, hotel_id string, room_id string, checkin_date timestamp_ntz, "
        "checkout_date timestamp_ntz, total_amount decimal(18,2), status string, room_type_desc string, "
        "max_occupancy int, stars int, country string, duration_of_stay int, booking_month int, "
        "day_of_week_checkin int"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def model(features):
    train = pricing.with_split(features).filter(~F.col("is_test")).drop("is_test")
    return pricing.train_price_model(train, depth=8, num_trees=30)


def test_split_is_partition_independent(features):
    a = {r.booking_id: r.is_test for r in pricing.train_test_split(features).collect()}
    b = {r.booking_id: r.is_test for r in pricing.train_test_split(features.repartition(5)).collect()}
    assert a == b
    assert 0.15 < sum(a.values()) / len(a) < 0.25


def test_encoder_slots_sorted_and_unseen_is_zero(spark, features):
    encoder = pricing.fit_encoder(features.filter(F.col("country") != "ES"))
    slots = [(r.column_name, r.value, r.slot) for r in pricing.encoder_slots(spark, encoder).collect()]
    assert [s for s in slots if s[0] == "country"] == [("country", "FR", 0), ("country", "IT", 1)]
    vec = pricing.assemble_features(encoder, features.filter(F.col("country") == "ES").limit(1)).first().features
    assert len(vec) == 4 + 3 + 2 + 7
    assert vec[4 + 3 : 4 + 3 + 2] == [0.0, 0.0]


def test_equal_rows_give_an_equal_model_however_they_arrive(features):
    few = features.limit(600)

    def predictions(partitions):
        rows = few.repartition(partitions)
        model = pricing.train_price_model(rows, depth=4, num_trees=5)
        return {r.booking_id: r.predicted_price for r in pricing.score_bookings(model, rows).collect()}

    assert predictions(4) == predictions(9)


def test_scoring_adds_no_shuffle_and_partitions_grow_with_the_rows(features, model):
    plan = pricing.score_bookings(model, features)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert [pricing.model_partitions(n) for n in (10, 32_000_000, 32_000_001, 10**10)] == [32, 32, 33, 10_000]


def test_price_gap_compares_totals_per_hotel(spark):
    rows = [("H1", Decimal("110.00"), 60.0), ("H1", Decimal("0.00"), 40.0), ("H2", Decimal("5.00"), 0.0), (None, Decimal("45.00"), 50.0)]
    predictions = spark.createDataFrame(rows, "hotel_id string, total_amount decimal(18,2), predicted_price double")
    found = {r.hotel_id: (r.bookings, r.actual_total, r.gap_pct) for r in pricing.price_gap_by_hotel(predictions).collect()}
    assert found == {"H1": (2, Decimal("110.00"), 10.0), "H2": (1, Decimal("5.00"), None), None: (1, Decimal("45.00"), -10.0)}


def test_ranges_hold_most_unseen_prices_and_follow_the_features(features, model):
    split = pricing.with_split(features)
    fitted = price_ranges.fit_price_ranges(split.filter(~F.col("is_test")).drop("is_test"), bands=5)
    found = price_ranges.price_ranges(model, fitted, features).persist()
    assert found.count() == features.count()
    assert found.filter("price_low < 0 or price_low > price_high").isEmpty()
    outside = "total_amount < cast(price_low as decimal(30,10)) or total_amount > cast(price_high as decimal(30,10))"
    assert found.filter(f"mispriced != ({outside})").isEmpty()
    assert found.groupBy("predicted_price").agg(F.countDistinct("price_low", "price_high").alias("n")).filter("n > 1").isEmpty()
    unseen = pricing.with_split(found).filter("is_test")
    assert 0.83 < unseen.filter("not mispriced").count() / unseen.count() < 0.97
    found.unpersist()


def test_feature_importance(spark, model):
    rows = pricing.feature_importance(spark, model, k=15).collect()
    assert rows[0].feature == "duration_of_stay" and rows[0].rank == 1
    assert all(r.importance >= 0 for r in rows) and sum(r.importance for r in rows) <= 1 + 1e-9
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    total = float(np.sum(model.forest.featureImportances.toArray()))
    assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_publish_predictions_replaces_table(spark, features, model, scratch):
    assert pricing.publish_predictions(model, features, scratch).count() == features.count()
    again = pricing.publish_predictions(model, features.limit(10), scratch)
    assert again.count() == 10
    assert again.columns == features.columns + ["predicted_price"]
    assert spark.read.table(f"gold.{pricing.PREDICTIONS_TABLE}").count() == 10


def test_tune_depth_marks_one_choice(spark, features):
    def fit(depth):
        train = pricing.with_split(features).filter(~F.col("is_test")).drop("is_test")
        return pricing.train_price_model(train, depth=depth, num_trees=10)

    rows = pricing.tune_depth(spark, fit, features, (2, 6)).collect()
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.r2, -r.depth))
    assert [r.depth for r in rows if r.chosen] == [best.depth]


def test_memory_settings_parse_like_spark():
    assert [pricing._size_mb(v) for v in ["1g", "512m", "2048", "4G", "1t", "1024k"]] == [
        1024, 512, 2048, 4096, 1048576, 1
    ]


def test_tree_memory_budget_is_bounded(spark):
    assert 16 <= pricing.tree_memory_mb(spark) <= 512


def test_rows_with_equal_features_are_put_together_for_large_forests(spark, features, monkeypatch):
    repeated = features.crossJoin(spark.range(20)).withColumn("booking_id", F.concat("booking_id", F.col("id").cast("string")))
    repeated = repeated.drop("id")
    found = pricing.portions(repeated).agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("rows"), F.sum(F.col("label") * F.col("weight")).alias("total")
    ).first()
    assert found["rows"] == 60_000 and found["n"] <= 3000 * pricing.PORTIONS
    assert math.isclose(found["total"], 20 * float(features.agg(F.sum("total_amount")).first()[0]), rel_tol=1e-9)

    monkeypatch.setattr(pricing, "SINGLE_ROWS", 1000)
    train = pricing.with_split(features).filter(~F.col("is_test")).drop("is_test")
    first, second = (pricing.train_price_model(rows, depth=8, num_trees=10) for rows in (train, train.repartition(7)))
    assert first.train_rows == train.count()
    assert pricing.holdout_metrics(first, features).first()["r2"] > 0.8
    trees = [m.forest.toDebugString.split("\n", 1)[1] for m in (first, second)]
    assert trees[0] == trees[1]


def test_parts_of_a_large_forest_act_as_one(features, monkeypatch):
    monkeypatch.setattr(pricing, "SINGLE_ROWS", 1000)
    train = pricing.with_split(features).filter(~F.col("is_test")).drop("is_test")
    model = pricing.train_price_model(train, depth=4, num_trees=10)
    assert [part.getNumTrees for part in model.forest.parts] == [3, 3, 2, 2]
    assert model.forest.getNumTrees == 10 and model.forest.numFeatures == 4 + 3 + 3 + 7
    assert math.isclose(float(np.sum(model.forest.featureImportances.toArray())), 1.0, rel_tol=1e-9)
    trees = model.forest.toDebugString.split("Tree ")[1:]
    assert len(trees) == 10 and len({tree.split("\n", 1)[1] for tree in trees}) == 10

    row = features.limit(1)
    vector = model.encoder.transform(pricing._model_input(row)).first()["features"]
    mean = sum(part.predict(vector) * part.getNumTrees for part in model.forest.parts) / 10
    assert math.isclose(pricing.scored(model, row).first()["prediction"], mean, rel_tol=1e-12)


def test_looked_up_prices_equal_those_of_every_single_row(features, model):
    repeated = features.union(features.limit(50))
    columns = ["booking_id", "label", "prediction"]
    found, expected = (sorted(f(model, repeated).select(*columns).collect()) for f in (pricing.looked_up, pricing.scored))
    assert len(found) == 3050 and found == expected
