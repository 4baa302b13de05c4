"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, but never more than
`max_repeat` times the words it has; what it cannot take goes to the other
sources by weight (the water-filling rule). A source's documents then each
expect `target / source size` copies. Laid end to end, these expectations
form a line; with one random offset per source, a document is emitted once
for every whole number its stretch of the line crosses. Documents lie on the
line in order of size, so the words taken differ from the target by about
the size of one long document at most.

Positions come from a range-partitioned sort of (source, size, hash, id), so
a source that holds most of the rows is spread over many tasks. Only DataFrame
functions are used, and only ids and sizes are moved, never texts.

Defined results for odd rows: a null or blank text has size 0 and takes 0
words; null sources form one source of their own, last in order; repeated
rows count one by one; an empty table gives an empty plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.ranking import number_rows

WORD = r"[^\x20\x09-\x0D]+"
OFFSET_STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """Per source: its size, the words it should contribute, and its documents' first position.

    `sizes` has source, size and position. Sources are weighted in code-point
    order, null last, by `weights` over and over. A source with little to give
    for its weight fills up first, so the full ones are a prefix in the order
    of room per weight; the rest share what remains by weight.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first_position")
    )
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    room = per_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ).withColumn("room", (F.col("source_size") * max_repeat).cast("double"))
    upto = Window.orderBy(F.col("room") / F.col("weight"))
    everything = Window.partitionBy()
    filled = (
        room.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("room_upto", F.sum("room").over(upto))
        .withColumn("weight_upto", F.sum("weight").over(upto))
        .withColumn(
            "full",
            F.col("room_upto") + F.col("room") / F.col("weight") * (F.col("all_weight") - F.col("weight_upto"))
            <= F.col("total"),
        )
    )
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything), F.lit(0.0))
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.withColumn("left", left).withColumn("sharing", sharing).select(
        "source",
        "source_size",
        "first_position",
        F.when(F.col("full"), F.col("room")).otherwise(F.col("left") * F.col("weight") / F.col("sharing")).alias("target"),
    )


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3, seed: int = 42
) -> DataFrame:
    """How often each document enters the mix.

    `docs` has doc_id, source and text. Returns doc_id, source, size (words),
    source_size, target (words wanted from its source), copies and taken
    (copies times size), one row per input row. The same input and seed give
    the same plan.
    """
    return _planned(docs, [], weights, max_repeat, seed)


def _planned(docs: DataFrame, keys: Sequence[str], weights: Sequence[float], max_repeat: int, seed: int) -> DataFrame:
    """The plan of `mix_plan`, with the columns `keys` of `docs` too, which also settle the order of rows without a doc_id."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = docs.select("doc_id", "source", size.alias("size"), *keys)
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("doc_id")]
    placed = number_rows(sizes, [*order, *keys])
    sources = source_targets(placed, weights, max_repeat).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The offset is a multiple of 2^-16, so adding it to whole numbers is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    place = F.col("position") - F.col("first_position")
    crossed = F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)
    return (
        placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", crossed.cast("bigint"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keys
        )
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3, seed: int = 42) -> DataFrame:
    """The mixed documents themselves: the rows of `docs`, each as often as `mix_plan` says.

    Rows are told apart by a 128-bit hash of all their columns, so doc_id may
    be null or repeated. Equal rows are moved once, with the sum of their copies.
    """
    # A null leaves a hash as it is, so which columns are null is hashed as well.
    values = [*[docs[c] for c in docs.columns], *[docs[c].isNull() for c in docs.columns]]
    keyed = docs.withColumns({"_key": F.xxhash64(*values), "_key2": F.xxhash64(F.lit(1), *values)})
    keys = ["_key", "_key2"]
    plan = _planned(keyed, keys, weights, max_repeat, seed).groupBy(*keys).agg(F.sum("copies").alias("_copies"))
    return (
        keyed.dropDuplicates(keys)
        .join(plan.filter("_copies > 0"), keys)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
