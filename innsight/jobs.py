"""Runnable jobs over a folder of raw landing tables.

Each job takes a SparkSession and the folder holding the five raw tables as
`<name>.parquet`, and returns a DataFrame. The jobs are thin compositions of
the layer functions in `innsight.plans`; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import parse_amount
from innsight.plans import gold, layers, pricing, quality, reports, silver, timelines
from innsight.plans import price_ranges as ranges
from innsight.plans import room_history as rooms_over_time
from innsight.session import checkpoint_dir
from innsight.sources import sinks
from innsight.sources.sinks import Lake
from innsight.tables import TABLES, read_table


class Layers:
    """Lazily built silver tables of one raw-table folder, shared by the jobs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def hotels(self) -> DataFrame:
        return silver.clean_hotels(self.raw("hotels"))

    @property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.raw("customers"))

    @property
    def rooms(self) -> DataFrame:
        return silver.clean_rooms(self.raw("rooms"))

    @property
    def bookings(self) -> DataFrame:
        return silver.clean_bookings(self.raw("bookings"))

    @property
    def payments(self) -> DataFrame:
        return silver.clean_payments(self.raw("payments"), self.bookings)


# Silver


def clean_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels without withdrawn ones, stars typed."""
    return Layers(spark, tables_dir).hotels


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-landed row per customer, blank emails as NULL."""
    return Layers(spark, tables_dir).customers


def clean_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-landed row per room, occupancy typed."""
    return Layers(spark, tables_dir).rooms


def clean_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and repaired bookings, every row kept."""
    return Layers(spark, tables_dir).bookings


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments flagged against the cleaned bookings."""
    return Layers(spark, tables_dir).payments


# Gold


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue and bookings per check-in day."""
    return gold.daily_revenue(Layers(spark, tables_dir).bookings)


def cancellation_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and cancellation percent per sales channel."""
    return gold.cancellation_rate_by_source(Layers(spark, tables_dir).bookings)


def collection_rate_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked value, paid value and collected share per hotel."""
    layers = Layers(spark, tables_dir)
    return gold.collection_rate_by_hotel(layers.bookings, layers.payments)


def overbooking_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of overlapping stays in one room."""
    return gold.overbooking_alerts(Layers(spark, tables_dir).bookings)


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, revenue and average ticket per known customer."""
    layers = Layers(spark, tables_dir)
    return gold.customer_value(layers.bookings, layers.customers)


# Reports


def latest_booking_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-landed version of every booking."""
    return reports.latest_booking_snapshot(Layers(spark, tables_dir).bookings)


def duplicate_booking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking ids found in more than one row."""
    return quality.duplicate_booking_report(Layers(spark, tables_dir).raw("bookings"))


def cancellation_rate_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, cancellations and cancellation percent per hotel."""
    return reports.cancellation_rate_by_hotel(Layers(spark, tables_dir).bookings)


def daily_revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per check-in day and currency."""
    return reports.daily_revenue_by_currency(Layers(spark, tables_dir).bookings)


def monthly_revenue_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per hotel and check-in month."""
    return reports.monthly_revenue_by_hotel(Layers(spark, tables_dir).bookings)


def booking_payment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid total and open balance per current booking."""
    layers = Layers(spark, tables_dir)
    snapshot = reports.latest_booking_snapshot(layers.bookings, "booking_id", "status", "total_amount")
    return reports.booking_payment_balance(snapshot, layers.payments)


def overbooking_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert pairs, affected rooms and doubly booked days per hotel."""
    layers = Layers(spark, tables_dir)
    return reports.overbooking_by_hotel(gold.overbooking_alerts(layers.bookings), layers.rooms)


def room_inventory_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms and guest capacity per hotel and room type."""
    return reports.room_inventory_by_hotel(Layers(spark, tables_dir).rooms)


def _current_stays(layers: Layers) -> DataFrame:
    columns = ["hotel_id", "room_id", "checkin_date", "checkout_date", "total_amount", "status"]
    return reports.latest_booking_snapshot(layers.bookings, *columns)


def nightly_room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied rooms, stays and double-booked rooms per hotel and night."""
    return reports.nightly_room_occupancy(_current_stays(Layers(spark, tables_dir)))


def occupancy_rate_by_hotel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of room-nights sold per hotel and month."""
    layers = Layers(spark, tables_dir)
    nightly = reports.nightly_room_occupancy(_current_stays(layers))
    return reports.occupancy_rate_by_hotel_month(nightly, layers.rooms)


def revpar_by_hotel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily rate and revenue per available room per hotel and month."""
    layers = Layers(spark, tables_dir)
    return reports.revpar_by_hotel_month(_current_stays(layers), layers.rooms)


def hotel_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cancellation, collection and overbooking per kept hotel."""
    layers = Layers(spark, tables_dir)
    bookings, rooms = layers.bookings, layers.rooms
    return reports.hotel_scorecard(
        layers.hotels,
        gold.hotel_totals(bookings),
        gold.paid_by_hotel(bookings, layers.payments),
        reports.overbooking_by_hotel(gold.overbooking_alerts(bookings), rooms),
    )


def payment_currency_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments made in another currency than their booking."""
    layers = Layers(spark, tables_dir)
    snapshot = reports.latest_booking_snapshot(layers.bookings, "booking_id", "currency")
    return reports.payment_currency_mismatch(layers.payments, snapshot)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per bookings file that landed over a month after check-out."""
    return reports.late_arrival_report(Layers(spark, tables_dir).bookings)


def stay_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per whole-day stay length."""
    return reports.stay_length_distribution(Layers(spark, tables_dir).bookings)


def silver_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows touched per table and cleaning rule."""
    layers = Layers(spark, tables_dir)
    return quality.silver_quality_report(
        layers.raw("hotels"),
        layers.raw("customers"),
        layers.raw("rooms"),
        layers.raw("bookings"),
        layers.raw("payments"),
        layers.rooms,
        layers.payments,
    )


def orphan_references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose customer, room or hotel reference is missing or unknown."""
    layers = Layers(spark, tables_dir)
    return quality.orphan_references_report(layers.bookings, layers.customers, layers.rooms, layers.hotels)


def booking_room_hotel_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose hotel differs from their room's hotel."""
    layers = Layers(spark, tables_dir)
    return quality.booking_room_hotel_mismatch(layers.bookings, layers.rooms)


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total confirmed revenue, confirmed bookings and overall collection rate."""
    layers = Layers(spark, tables_dir)
    bookings = layers.bookings
    return reports.headline_kpis(gold.hotel_totals(bookings), gold.paid_by_hotel(bookings, layers.payments))


def kpi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered label/value series for the dashboard charts."""
    layers = Layers(spark, tables_dir)
    columns = ["booking_id", "hotel_id", "source", "status", "checkin_date", "total_amount"]
    payments = layers.raw("payments").withColumn("amount", parse_amount("amount"))
    # All series come from one scan of the bookings; they are numbered, and so computed, before this returns.
    with persisted(layers.bookings.select(*columns)) as bookings:
        return reports.kpi_series(
            gold.daily_revenue(bookings),
            gold.cancellation_rate_by_source(bookings),
            gold.collection_rate_by_hotel(bookings, payments),
        )


def customer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    layers = Layers(spark, tables_dir)
    return reports.customer_ranking(gold.customer_value(layers.bookings, layers.customers))


def overbooking_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overbooking alerts numbered in reading order."""
    return reports.overbooking_detail(gold.overbooking_alerts(Layers(spark, tables_dir).bookings))


def overbooking_conflict_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of overlapping stays per room."""
    return reports.overbooking_conflict_groups(Layers(spark, tables_dir).bookings)


def approx_distinct_customers_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking rows and estimated distinct customers per hotel."""
    return reports.approx_distinct_customers_by_hotel(Layers(spark, tables_dir).bookings)


def sampled_revenue_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly confirmed revenue estimated from a deterministic 10% sample."""
    return reports.sampled_revenue_estimate(Layers(spark, tables_dir).bookings)


# Developments over time


def booking_pace_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed bookings per hotel and stay month, as known each month before it began."""
    return timelines.booking_pace_by_hotel(Layers(spark, tables_dir).bookings)


def forecast_bookings_by_hotel(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Final confirmed bookings expected per hotel in the six stay months from `cutoff` on."""
    return timelines.forecast_bookings_by_hotel(Layers(spark, tables_dir).bookings, cutoff)


def payment_timeline_by_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid total and open balance of every booking after each payment landing file."""
    layers = Layers(spark, tables_dir)
    snapshot = reports.latest_booking_snapshot(layers.bookings, "booking_id", "total_amount")
    payments = layers.raw("payments").withColumn("amount", parse_amount("amount"))
    return timelines.payment_timeline_by_booking(snapshot, payments)


def cancellation_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before check-in bookings are cancelled, per sales channel."""
    layers = Layers(spark, tables_dir)
    columns = ["booking_id", "source", "status", "checkin_date", "total_amount"]
    snapshot = reports.latest_booking_snapshot(layers.bookings, *columns)
    return timelines.cancellation_lead_time(snapshot, layers.raw("statuses"))


def guest_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the guests who first stayed in a quarter that come back in each later one."""
    layers = Layers(spark, tables_dir)
    snapshot = reports.latest_booking_snapshot(layers.bookings, "booking_id", "customer_id", "status", "checkin_date")
    return timelines.guest_retention_by_cohort(snapshot, layers.customers)


def customer_email_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose e-mail address changed between landing files."""
    return timelines.customer_email_changes(Layers(spark, tables_dir).raw("customers"))


def overbooking_rebooking_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free rooms of the same type for every guest displaced by a double booking."""
    layers = Layers(spark, tables_dir)
    columns = ["booking_id", "room_id", "status", "checkin_date", "checkout_date"]
    return timelines.overbooking_rebooking_options(reports.latest_booking_snapshot(layers.bookings, *columns), layers.rooms)


# Price model

_PRICE_MODELS: dict[tuple, pricing.PriceModel] = {}
TUNING_DEPTHS = (5, 10, 15)


def _features(layers: Layers) -> DataFrame:
    return pricing.booking_features(silver.clean_bookings(_on_all_cores(layers.raw("bookings"))), layers.rooms, layers.hotels)


def _on_all_cores(stored: DataFrame) -> DataFrame:
    """A stored table as it is read, or dealt out anew if it is so small that some cores would get none of it."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored if stored.rdd.getNumPartitions() >= cores else stored.repartition(cores)


def _training_rows(layers: Layers, features: DataFrame | None = None) -> DataFrame:
    features = _features(layers) if features is None else features
    return pricing.with_split(features).filter(~F.col("is_test")).drop("is_test")


def _files_digest(table: DataFrame) -> int | None:
    """A number that changes when a file of the table is added, removed or replaced."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


def _price_model(
    layers: Layers, depth: int = pricing.DEFAULT_DEPTH, features: DataFrame | None = None
) -> pricing.PriceModel:
    """The forest for one table folder and depth, fitted once per Spark application and state of the tables."""
    state = tuple(_files_digest(layers.raw(name)) for name in ("bookings", "rooms", "hotels"))
    key = (layers.spark.sparkContext.applicationId, layers.tables_dir, state, depth)
    if key not in _PRICE_MODELS:
        _PRICE_MODELS[key] = pricing.train_price_model(_training_rows(layers, features), depth=depth)
    return _PRICE_MODELS[key]


@contextmanager
def persisted(df: DataFrame):
    """Keep `df` cached while a job makes several passes over it."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def booking_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings with room, hotel and date features, complete rows only."""
    return _features(Layers(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side flag of every feature row, by a hash of the booking id."""
    return pricing.train_test_split(_features(Layers(spark, tables_dir)))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot slots fitted on the training rows."""
    encoder = pricing.fit_encoder(_training_rows(Layers(spark, tables_dir)))
    return pricing.encoder_slots(spark, encoder)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric feature vector of every feature row."""
    layers = Layers(spark, tables_dir)
    encoder = pricing.fit_encoder(_training_rows(layers))
    return pricing.assemble_features(encoder, _features(layers))


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the price forest; report its size and training fit."""
    layers = Layers(spark, tables_dir)
    with persisted(_features(layers).select("booking_id", pricing.LABEL, *pricing.MODEL_INPUTS)) as features:
        model = _price_model(layers, features=features)
        return pricing.training_fit(model, _training_rows(layers, features)).checkpoint()


def predict_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model prices of the held-out rows."""
    layers = Layers(spark, tables_dir)
    with persisted(_features(layers).select("booking_id", pricing.LABEL, *pricing.MODEL_INPUTS)) as features:
        return pricing.predict_holdout(_price_model(layers, features=features), features)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most important encoded features of the price forest."""
    return pricing.feature_importance(spark, _price_model(Layers(spark, tables_dir)))


def score_bookings(spark: SparkSession, tables_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Price every feature row and replace the gold predictions table of `lake` (by default a fresh one)."""
    layers = Layers(spark, tables_dir)
    lake = lake or _fresh_lake(spark)
    with persisted(_features(layers)) as features:
        return pricing.publish_predictions(_price_model(layers, features=features), features, lake)


def tune_price_model_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout R² and RMSE of the forest at several depths; the best is chosen."""
    layers = Layers(spark, tables_dir)
    with persisted(_features(layers)) as features:

        def fit(depth: int) -> pricing.PriceModel:
            if depth == pricing.DEFAULT_DEPTH:
                return _price_model(layers, depth, features)
            # Other depths are only scored here, so they are not kept.
            return pricing.train_price_model(_training_rows(layers, features), depth=depth)

        return pricing.tune_depth(spark, fit, features, TUNING_DEPTHS)


def train_and_score_prices(spark: SparkSession, tables_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Features, split, fit, holdout metrics and predictions published to `lake` (by default a fresh one) in one run."""
    layers = Layers(spark, tables_dir)
    lake = lake or _fresh_lake(spark)
    with persisted(_features(layers)) as features:
        return pricing.train_and_score(features, lake, model=_price_model(layers, features=features))


def predicted_price_gap_by_hotel(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish price predictions to `lake` (by default a fresh one), and compare them with booked prices per hotel."""
    lake = lake or _fresh_lake(spark)
    score_bookings(spark, tables_dir, lake)
    return pricing.price_gap_by_hotel(spark.read.table(lake.table("gold", pricing.PREDICTIONS_TABLE)))


def price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with the range of prices that is normal for such a stay."""
    layers = Layers(spark, tables_dir)
    with persisted(_features(layers)) as features:
        model = _price_model(layers, features=features)
        return ranges.price_ranges(model, ranges.fit_price_ranges(_training_rows(layers, features)), features)


def nightly_rate_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest price per night by room type and stars."""
    return pricing.nightly_rate_by_room_type(_features(Layers(spark, tables_dir)))


def amount_quantiles_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quantiles per room type."""
    return pricing.amount_quantiles_by_room_type(_features(Layers(spark, tables_dir)))


# Layers and sinks


def _fresh_lake(spark: SparkSession) -> Lake:
    root = _fresh_folder(spark, "lake")
    return Lake(root, prefix=f"l{uuid.uuid4().hex[:10]}_")


def room_history(spark: SparkSession, tables_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Bring the room history of `lake` (by default a fresh one) up to date with the landed rooms."""
    return rooms_over_time.update_room_history(spark, lake or _fresh_lake(spark), read_table(spark, tables_dir, "rooms"))


def build_silver(spark: SparkSession, tables_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Clean the raw tables (as bronze) and store the five silver tables in `lake` (by default a fresh one)."""
    bronze = {t: read_table(spark, tables_dir, t) for t in TABLES}
    return layers.build_silver_from(spark, bronze, lake or _fresh_lake(spark))


def build_gold(spark: SparkSession, tables_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Build silver, then compute and store the five gold KPI tables in `lake` (by default a fresh one)."""
    lake = lake or _fresh_lake(spark)
    layers.build_silver_from(spark, {t: read_table(spark, tables_dir, t) for t in TABLES}, lake)
    return layers.build_gold(spark, lake)


def export_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily revenue as a CSV folder (twice, replacing) and read it back as text."""
    path = f"{_fresh_folder(spark, 'export')}/daily_revenue"
    daily = gold.daily_revenue(Layers(spark, tables_dir).bookings)
    sinks.write_csv(daily, path)
    sinks.write_csv(daily, path)
    return sinks.read_csv_text(spark, path)
