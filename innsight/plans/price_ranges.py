"""The range of prices that is normal for a stay, to find mispriced bookings.

The price model gives one price per stay. How far real prices lie from it is
learnt from training rows that a trial model has not seen: within bands of
predicted prices, the ratios of real to predicted price that leave out equal
shares at both ends. Held-out test rows take no part.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.plans.pricing import DEFAULT_DEPTH, LABEL, PriceModel, looked_up, train_price_model, with_split

TRIAL_SEED = 43
TRIAL_TREES = 25
BANDS = 20
SHARE_INSIDE = 0.9
ACCURACY = 10_000


@dataclass(frozen=True)
class PriceRanges:
    """Per band of predicted prices, the lowest and highest normal ratio of real to predicted price.

    Band i holds predicted prices from `borders[i - 1]` up to `borders[i]`.
    """

    borders: list[float]
    lowest: list[float]
    highest: list[float]


def _band(price: str, borders: list[float]) -> F.Column:
    """How many of the borders `price` has reached."""
    return sum((F.when(F.col(price) >= b, 1).otherwise(0) for b in borders), F.lit(0))


def fit_price_ranges(
    train: DataFrame, depth: int = DEFAULT_DEPTH, share: float = SHARE_INSIDE, bands: int = BANDS, num_trees: int = TRIAL_TREES
) -> PriceRanges:
    """Learn ranges that hold `share` of the prices from the training rows of the price model.

    A fifth of them, by a hash of the booking id, judges a trial model trained
    on the others. Only borders and ratios per band reach the Spark driver.
    With no rows to judge by, every price is normal.
    """
    split = with_split(train, seed=TRIAL_SEED)
    trial = train_price_model(split.filter(~F.col("is_test")).drop("is_test"), depth=depth, num_trees=num_trees)
    judged = looked_up(trial, split.filter("is_test")).select("prediction", (F.col("label") / F.col("prediction")).alias("ratio"))
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = [i / bands for i in range(1, bands)]
        borders = sorted(set(judged.agg(F.percentile_approx("prediction", cuts, ACCURACY)).first()[0] or []))
        tails = F.percentile_approx("ratio", [(1 - share) / 2, (1 + share) / 2], ACCURACY)
        found = dict(judged.groupBy(_band("prediction", borders).alias("band")).agg(tails).collect())
    finally:
        judged.unpersist()
    ratios = [found.get(i, (0.0, math.inf)) for i in range(len(borders) + 1)]
    return PriceRanges(borders, [low for low, _ in ratios], [high for _, high in ratios])


def price_ranges(model: PriceModel, ranges: PriceRanges, features: DataFrame) -> DataFrame:
    """Every feature row's price beside the predicted one, its normal range, and whether it lies outside.

    The range depends on the predicted price only, so stays with equal features have equal ranges.
    """
    priced = looked_up(model, features).select("booking_id", "hotel_id", LABEL, F.col("prediction").alias("predicted_price"))
    banded = priced.withColumn("_band", _band("predicted_price", ranges.borders))

    def bound(ratios: list[float]) -> F.Column:
        return F.col("predicted_price") * F.get(F.array(*[F.lit(r) for r in ratios]), F.col("_band"))

    bounded = banded.withColumns({"price_low": bound(ranges.lowest), "price_high": bound(ranges.highest)}).drop("_band")
    price = F.col(LABEL).cast("double")
    return bounded.withColumn("mispriced", (price < F.col("price_low")) | (price > F.col("price_high")))
