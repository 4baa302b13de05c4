"""Booking price model: features, split, encoding, random forest and scoring.

The model predicts a booking's total price from its stay length, room and
hotel. Everything runs as distributed Spark jobs: features are a join of
cleaned tables, the train/test split is a hash of the booking id, and the
encoder and forest are MLlib estimators fitted on the training rows only.
Only model parameters and metrics ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import and_

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.functions import hash_fraction_bucket, whole_days_between
from innsight.session import checkpoint_dir
from innsight.plans.diagnostics import regression_metrics
from innsight.sources.sinks import Lake, as_lake, create_layer_schemas, materialize_table

NUMERIC_FEATURES = ["duration_of_stay", "max_occupancy", "booking_month", "stars"]
CATEGORICAL_FEATURES = ["room_type_desc", "country", "day_of_week_checkin"]
MODEL_INPUTS = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
LABEL = "total_amount"

FEATURE_COLUMNS = [
    "booking_id",
    "customer_id",
    "hotel_id",
    "room_id",
    "checkin_date",
    "checkout_date",
    "total_amount",
    "status",
    "room_type_desc",
    "max_occupancy",
    "stars",
    "country",
    "duration_of_stay",
    "booking_month",
    "day_of_week_checkin",
]

SPLIT_SEED = 42
TEST_PERCENT = 20
NUM_TREES = 100
FOREST_SEED = 42
MODEL_PARTITIONS = 32
MODEL_PARTITION_ROWS = 1_000_000
SINGLE_ROWS = 200_000
PORTIONS = 1
PORTION_PARTITIONS = 4
PORTION_PARTITION_ROWS = 100_000
FOREST_PARTS = 4
DEFAULT_DEPTH = 10


def booking_features(clean_bookings: DataFrame, clean_rooms: DataFrame, clean_hotels: DataFrame) -> DataFrame:
    """Bookings joined to their room and hotel, with stay length, month and weekday.

    The room's own hotel_id is ignored; the hotel comes from the booking, and
    a hotel listed twice repeats the booking. Every status is kept. Rows
    missing any model input are dropped, then rows without a positive stay
    length and price.
    """
    rooms = clean_rooms.select("room_id", "room_type_desc", "max_occupancy")
    hotels = clean_hotels.select("hotel_id", "stars", "country")
    joined = clean_bookings.join(rooms, "room_id").join(hotels, "hotel_id")
    derived = joined.withColumns(
        {
            "duration_of_stay": whole_days_between("checkin_date", "checkout_date"),
            "booking_month": F.month("checkin_date"),
            "day_of_week_checkin": F.weekday("checkin_date"),
        }
    )
    required = ["duration_of_stay", "max_occupancy", "booking_month", "stars", LABEL, "room_type_desc", "country"]
    complete = derived.na.drop(subset=required)
    return complete.filter((F.col("duration_of_stay") > 0) & (F.col(LABEL) > 0)).select(*FEATURE_COLUMNS)


def with_split(features: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """`features` plus `is_test`: a hash of the booking id below `test_percent` of 100.

    The side depends only on the booking id, so rows with the same id stay
    together and the split is identical for any partitioning.
    """
    return features.withColumn("is_test", hash_fraction_bucket("booking_id", seed, 100) < test_percent)


def train_test_split(features: DataFrame) -> DataFrame:
    """(booking_id, is_test) for every feature row."""
    return with_split(features).select("booking_id", "is_test")


def _model_input(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "day_of_week_checkin_text": F.col("day_of_week_checkin").cast("string"),
            "label": F.col(LABEL).cast("double"),
        }
    )


def _encoded_names() -> tuple[list[str], list[str]]:
    text_cols = [c if c != "day_of_week_checkin" else "day_of_week_checkin_text" for c in CATEGORICAL_FEATURES]
    return text_cols, [f"{c}_onehot" for c in CATEGORICAL_FEATURES]


def encoder_stages() -> list:
    """Indexer (values sorted ascending, unseen kept apart) and one-hot encoder.

    The indexer gives values never seen in training the index after the last
    training value, and its column metadata counts that index as a category.
    The encoder drops the last category, which is exactly that one, so an
    unseen value encodes as all zeros and every block has one slot per
    training value.
    """
    text_cols, onehot_cols = _encoded_names()
    index_cols = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    indexer = StringIndexer(
        inputCols=text_cols, outputCols=index_cols, stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True)
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + onehot_cols, outputCol="features")
    return [indexer, encoder, assembler]


def fit_encoder(train: DataFrame) -> PipelineModel:
    """Fit indexer, one-hot encoder and assembler on training rows."""
    return Pipeline(stages=encoder_stages()).fit(_model_input(train))


def encoder_slots(spark: SparkSession, encoder: PipelineModel) -> DataFrame:
    """(column_name, value, slot) for every one-hot position of a fitted encoder."""
    labels = encoder.stages[0].labelsArray
    rows = [(col, value, slot) for col, values in zip(CATEGORICAL_FEATURES, labels) for slot, value in enumerate(values)]
    schema = "column_name string, value string, slot int"
    return spark.createDataFrame(rows, schema)


def feature_names(encoder: PipelineModel) -> list[str]:
    """Names of the vector positions: numeric features, then `<column>_<value>`."""
    labels = encoder.stages[0].labelsArray
    return NUMERIC_FEATURES + [f"{col}_{value}" for col, values in zip(CATEGORICAL_FEATURES, labels) for value in values]


def assemble_features(encoder: PipelineModel, features: DataFrame) -> DataFrame:
    """(booking_id, is_test, features as array<double>) for every feature row."""
    split = features if "is_test" in features.columns else with_split(features)
    assembled = encoder.transform(_model_input(split))
    return assembled.select("booking_id", "is_test", vector_to_array("features").alias("features"))


@dataclass
class JoinedForest:
    """Forests fitted side by side that act as one: its prediction is the mean over all their trees."""

    parts: list[RandomForestRegressionModel]

    @property
    def getNumTrees(self) -> int:
        return sum(part.getNumTrees for part in self.parts)

    @property
    def numFeatures(self) -> int:
        return self.parts[0].numFeatures

    @property
    def featureImportances(self) -> DenseVector:
        """Every tree counts alike, as within one forest."""
        total = sum(part.getNumTrees * part.featureImportances.toArray() for part in self.parts)
        return DenseVector(total / max(np.sum(total), np.finfo(float).tiny))

    @property
    def totalNumNodes(self) -> int:
        return sum(part.totalNumNodes for part in self.parts)

    @property
    def toDebugString(self) -> str:
        trees = [part.toDebugString.split("\n", 1)[1] for part in self.parts]
        return "\n".join([f"JoinedForest with {self.getNumTrees} trees", *trees])

    def transform(self, df: DataFrame) -> DataFrame:
        columns = [f"_prediction_{i}" for i in range(len(self.parts))]
        for part, column in zip(self.parts, columns):
            df = part.copy().setPredictionCol(column).transform(df)
        total = sum(F.col(column) * part.getNumTrees for part, column in zip(self.parts, columns))
        return df.withColumn("prediction", total / self.getNumTrees).drop(*columns)


@dataclass
class PriceModel:
    """A fitted encoder and forest, with what it was trained on."""

    encoder: PipelineModel
    forest: RandomForestRegressionModel | JoinedForest
    depth: int
    train_rows: int

    def transform(self, df: DataFrame) -> DataFrame:
        return self.forest.transform(self.encoder.transform(_model_input(df)))


def model_partitions(rows: int) -> int:
    """Partitions for `rows` training rows: MODEL_PARTITIONS, and more once these would exceed MODEL_PARTITION_ROWS rows each."""
    return max(MODEL_PARTITIONS, -(-rows // MODEL_PARTITION_ROWS))


def portions(train: DataFrame) -> DataFrame:
    """Training rows with equal features, put together in up to PORTIONS portions by a hash of booking_id.

    Each portion has its mean price as `label` and its number of rows as
    `weight`. A split never parts equal features, and how prices spread among
    them lowers every split's gain alike, so trees find the same splits in
    weighted means as in single rows. Their number follows from how many
    different features there are, not from the number of bookings.
    """
    portion = F.pmod(F.xxhash64("booking_id"), F.lit(PORTIONS)).alias("portion")
    # Decimal sums are exact, so the means do not depend on the order of the rows.
    summed = train.groupBy(*MODEL_INPUTS, portion).agg(F.sum(LABEL).alias(LABEL), F.count(F.lit(1)).alias("weight"))
    weight = F.col("weight").cast("double")
    return _model_input(summed).withColumns({"label": F.col("label") / weight, "weight": weight})


def spread_evenly(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """`df` dealt to `partitions` partitions by a hash of `keys`, in the order of its values.

    The forest draws its bootstrap samples per partition, so the same rows
    must always be dealt alike to give the same model.
    """
    return df.repartition(partitions, *keys).sortWithinPartitions(*df.columns)


def _size_mb(text: str) -> int:
    """MiB in a Spark memory setting such as 512m or 4g; a bare number is MiB."""
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(float(text))


def tree_memory_mb(spark: SparkSession, cap: int = 512, floor: int = 16) -> int:
    """Per-task memory for the forest's split statistics, from the session's executor memory.

    Each running task holds statistics for one group of tree nodes; a quarter
    of an executor's heap is shared by its concurrently running tasks, so
    tasks never hold more than the heap can give (in local mode the executors
    are threads of the driver, so the driver's memory counts).
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    local = sc.master.startswith("local")
    memory = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    cores = sc.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    return max(floor, min(cap, _size_mb(memory) // (4 * max(cores, 1))))


def _fit_forest(encoded: DataFrame, depth: int, num_trees: int, parts: int) -> RandomForestRegressionModel | JoinedForest:
    """A forest of `num_trees` trees, fitted as `parts` forests side by side, each with its own seed derived from FOREST_SEED."""
    sizes = [n for n in (num_trees // parts + (i < num_trees % parts) for i in range(parts)) if n]

    def fit(i: int) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            predictionCol="prediction",
            numTrees=sizes[i],
            maxDepth=depth,
            seed=FOREST_SEED + 1_000_003 * i,
            featureSubsetStrategy="all",
            impurity="variance",
            maxMemoryInMB=tree_memory_mb(encoded.sparkSession),
            cacheNodeIds=True,
            checkpointInterval=10,
        ).fit(encoded)

    if len(sizes) == 1:
        return fit(0)
    with ThreadPool(len(sizes)) as pool:
        return JoinedForest(pool.map(inheritable_thread_target(encoded.sparkSession)(fit), range(len(sizes))))


def train_price_model(train: DataFrame, depth: int = DEFAULT_DEPTH, num_trees: int = NUM_TREES) -> PriceModel:
    """Fit encoder and a `num_trees`-tree random forest on the training rows.

    Squared-error splits, every feature a candidate at each split, bootstrap
    samples seeded with 42. Beyond SINGLE_ROWS rows the samples are drawn from
    portions of rows with equal features (see `portions`), which hold every
    row. The forest makes one pass over its input per group of tree nodes, so
    that is persisted, spread over partitions whose number follows from the
    rows alone (so equal rows give an equal model, however they arrive), and
    each row's node ids are cached between passes instead of re-walking the
    trees.

    Every partition keeps and sends statistics of all nodes of a group, which
    is most of the work for deep trees. So portions lie in few partitions, and
    all cores are used by fitting FOREST_PARTS parts of the forest at once.
    """
    checkpoint_dir(train.sparkSession)
    combined = portions(train).persist(StorageLevel.MEMORY_AND_DISK)
    data = combined
    try:
        size = combined.agg(F.count(F.lit(1)).alias("portions"), F.sum("weight").alias("rows")).first()
        train_rows = int(size["rows"] or 0)
        if train_rows > SINGLE_ROWS:
            parts, partitions = FOREST_PARTS, max(PORTION_PARTITIONS, -(-size["portions"] // PORTION_PARTITION_ROWS))
            data = spread_evenly(combined, partitions, *MODEL_INPUTS, "portion")
        else:
            single = _model_input(train).withColumn("weight", F.lit(1.0))
            parts, data = 1, spread_evenly(single, model_partitions(train_rows), "booking_id")
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        encoder = Pipeline(stages=encoder_stages()).fit(data)
        forest = _fit_forest(encoder.transform(data), depth, num_trees, parts)
    finally:
        data.unpersist()
        combined.unpersist()
    return PriceModel(encoder=encoder, forest=forest, depth=depth, train_rows=train_rows)


def scored(model: PriceModel, rows: DataFrame) -> DataFrame:
    """`rows` plus `label` and `prediction` (doubles) from the model. Rows are scored where they lie, without a shuffle."""
    return model.transform(rows).drop(
        "day_of_week_checkin_text", "room_type_desc_index", "country_index", "day_of_week_checkin_index"
    )


def looked_up(model: PriceModel, rows: DataFrame) -> DataFrame:
    """`rows` plus `label` and `prediction` as in `scored`, with each combination of features scored only once.

    Many bookings share few combinations, and walking all trees costs far more
    than a join. The combinations are scored and stored at once.
    """
    checkpoint_dir(rows.sparkSession)
    # They are small but costly to score, so they are dealt to all cores.
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    combinations = rows.select(*MODEL_INPUTS).distinct().repartition(tasks, *MODEL_INPUTS)
    combinations = combinations.withColumn(LABEL, F.lit(None).cast("double"))
    keys = [F.col(c).alias(f"_{c}") for c in MODEL_INPUTS]
    prices = scored(model, combinations).select(*keys, "prediction").checkpoint()
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MODEL_INPUTS))
    joined = rows.join(prices, same, "left")
    return joined.select(*rows.columns, F.col(LABEL).cast("double").alias("label"), "prediction")


def predict_holdout(model: PriceModel, features: DataFrame) -> DataFrame:
    """(booking_id, label, prediction) for the held-out rows."""
    test = with_split(features).filter(F.col("is_test"))
    return looked_up(model, test).select("booking_id", "label", "prediction")


def score_bookings(model: PriceModel, features: DataFrame) -> DataFrame:
    """Every feature row with its columns unchanged plus `predicted_price`."""
    out = scored(model, features)
    return out.select(*features.columns, F.col("prediction").alias("predicted_price"))


def training_fit(model: PriceModel, train: DataFrame) -> DataFrame:
    """One row: trees, vector length, training rows and R² on the training rows."""
    metrics = regression_metrics(looked_up(model, train))
    return metrics.select(
        F.lit(model.forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(model.forest.numFeatures).cast("int").alias("num_features"),
        F.lit(model.train_rows).cast("bigint").alias("train_rows"),
        F.col("r2").alias("train_r2"),
    )


def feature_importance(spark: SparkSession, model: PriceModel, k: int = 15) -> DataFrame:
    """The k vector positions of highest impurity-decrease importance, ties by name.

    Importances come normalised to sum to 1 over all positions. The table
    has one row per vector position, so it is as small as the model.
    """
    names = feature_names(model.encoder)
    values = model.forest.featureImportances.toArray().tolist()
    schema = T.StructType(
        [T.StructField("feature", T.StringType(), False), T.StructField("importance", T.DoubleType(), False)]
    )
    table = spark.createDataFrame(list(zip(names, [float(v) for v in values])), schema)
    top = table.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return top.select(rank.cast("int").alias("rank"), "feature", "importance")


def nightly_rate_by_room_type(features: DataFrame) -> DataFrame:
    """Per room type and hotel stars: bookings, mean and largest price per night."""
    rate = F.col(LABEL).cast("double") / F.col("duration_of_stay").cast("double")
    return features.groupBy("room_type_desc", "stars").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(rate).alias("avg_nightly_rate"),
        F.max(rate).alias("max_nightly_rate"),
    )


def amount_quantiles_by_room_type(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per room type: rows and approximate price quartiles and 90th percentile.

    `percentile_approx` merges fixed-size summaries per partition, so a room
    type holding most rows costs no more memory than a rare one; with
    `accuracy` 10000 the returned ranks are within 0.01% of n of exact.
    """
    qs = F.percentile_approx(F.col(LABEL).cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = features.groupBy("room_type_desc").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(
        "room_type_desc",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


PREDICTIONS_TABLE = "bookings_predictions_final"


def publish_predictions(model: PriceModel, features: DataFrame, lake: Lake | str) -> DataFrame:
    """Score every feature row and replace the lake's gold predictions table, schema included.

    Returns the stored table.
    """
    lake = as_lake(lake)
    create_layer_schemas(features.sparkSession, lake, ["gold"])
    priced = looked_up(model, features).select(*features.columns, F.col("prediction").alias("predicted_price"))
    return materialize_table(priced, lake, "gold", PREDICTIONS_TABLE, "Bookings with the price the model expects")


def price_gap_by_hotel(predictions: DataFrame) -> DataFrame:
    """Per hotel of a predictions table: bookings, actual and predicted totals, and by how many percent guests pay more than predicted."""
    summed = predictions.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(LABEL).cast("decimal(28,2)").alias("actual_total"),
        F.sum("predicted_price").alias("predicted_total"),
    )
    predicted = F.col("predicted_total")
    gap = F.when(predicted != 0, 100 * (F.col("actual_total").cast("double") - predicted) / predicted)
    return summed.withColumn("gap_pct", gap)


def holdout_metrics(model: PriceModel, features: DataFrame) -> DataFrame:
    """(n, r2, rmse) of the model on the held-out rows."""
    return regression_metrics(predict_holdout(model, features))


def tune_depth(spark: SparkSession, fit, features: DataFrame, depths) -> DataFrame:
    """Holdout R² and RMSE per forest depth; `chosen` marks the best R², ties to the smaller depth.

    `fit(depth)` returns a model trained on the training rows at that depth.
    """
    results = []
    for depth in depths:
        row = holdout_metrics(fit(depth), features).first()
        results.append((int(depth), row["r2"], row["rmse"]))
    best = min(results, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))[0]
    rows = [(d, r2, rmse, d == best) for d, r2, rmse in results]
    return spark.createDataFrame(rows, "depth int, r2 double, rmse double, chosen boolean")


def train_and_score(features: DataFrame, lake: Lake | str, model: PriceModel | None = None, depth: int = DEFAULT_DEPTH):
    """Split, fit (unless `model` is given), evaluate on held-out rows and publish predictions.

    Returns one row: train_rows, test_rows, r2, rmse and scored_rows (the
    rows written to the gold predictions table).
    """
    spark = features.sparkSession
    split = with_split(features)
    if model is None:
        model = train_price_model(split.filter(~F.col("is_test")).drop("is_test"), depth=depth)
    metrics = holdout_metrics(model, features).first()
    published = publish_predictions(model, features, lake)
    scored_rows = published.count()
    row = (model.train_rows, metrics["n"], metrics["r2"], metrics["rmse"], scored_rows)
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, r2 double, rmse double, scored_rows bigint")
