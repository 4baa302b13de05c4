"""Near-duplicate vectors: links between all vectors whose cosine reaches a threshold, and the classes they form.

Vectors are scaled to length one, so a cosine is a Euclidean distance. p-stable
hashing projects them on normally distributed directions and quantises the
projections; vectors that agree on `projections` of them share a bucket of a
table. One table finds a pair at the threshold with some known chance, and
there are as many tables as the wanted recall takes (`tables_for`).

1. Equal vectors are one from the start, and count as often as they occur.
2. Each bucket first compares sketches of 128 signs. Only vectors that may have
   a partner in a bucket travel on, so hardly any vector is shuffled at all.
3. In the buckets that are left, exact cosines come from matrix products, in
   double precision. A pair that shares several buckets counts in the first.

A bucket of any size is cut into blocks of about `block_rows` rows, and each
two blocks meet in a group of their own. Pairs are counted there, never
written out: a group returns one row per vector, with its number of links and
the smallest vector of its own class in the group. Work still grows with the
square of the number of different vectors in a family of near duplicates, as
each of their links has to be counted.

Defined results for odd rows: vectors that are null, empty, all zero, or hold
null or non-finite components link with nothing and are classes of their own,
as are rows without a vec_id; vectors of different lengths are not compared;
repeated rows link with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.copies import look_up_copies
from innsight.llm.vector_search import usable
from innsight.operators.components import connected_components
from innsight.session import checkpoint_dir, ship_by_value

ship_by_value(__name__)

WIDTH = 2.5
SKETCH_BITS = 128
STRANGERS = 100
GROUP_ROWS = 50_000


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """How likely two points this far apart fall in the same cell of one quantised projection."""
    c = width / distance
    tail = math.erfc(c / math.sqrt(2)) / 2
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def tables_for(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """(projections in a table, tables).

    Right-angled vectors, such as unrelated ones, meet about STRANGERS others
    by chance in a table; pairs at the threshold meet in one of the tables
    with probability `recall`, nearer ones more surely.
    """
    unrelated, near = meeting_chance(math.sqrt(2)), meeting_chance(math.sqrt(2 - 2 * min_cosine))
    projections = max(1, math.ceil(math.log(max(rows / STRANGERS, 1)) / -math.log(unrelated)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


def most_differing_signs(min_cosine: float) -> int:
    """Sketches of vectors at the threshold differ in more signs than this about once in three million times."""
    share = math.acos(min_cosine) / math.pi
    return math.ceil(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def _hashed(vectors: DataFrame, projections: int, tables: int, seed: int = 5) -> DataFrame:
    """`vectors` plus `buckets`, one per table, and `sketch`."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights: dict[int, tuple] = {}
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                if length not in weights:
                    rng = np.random.default_rng([seed, length])
                    weights[length] = (
                        rng.standard_normal((length, tables * projections)),
                        rng.uniform(0, WIDTH, tables * projections),
                        rng.integers(1, 1 << 63, (tables, projections), dtype=np.uint64) | np.uint64(1),
                        rng.standard_normal((length, SKETCH_BITS)),
                    )
                directions, shifts, mixing, signs = weights[length]
                part = batch.filter(pa.array(lengths == length))
                unit = part["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, length)
                unit /= np.sqrt((unit * unit).sum(axis=1))[:, None]
                cells = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).astype(np.uint64)
                buckets = (cells.reshape(-1, tables, projections) * mixing).sum(axis=2)
                buckets = (buckets ^ (buckets >> np.uint64(32))) * mixing[:, 0]
                offsets = pa.array(np.arange(0, buckets.size + 1, tables, dtype=np.int32))
                sketches = np.packbits(unit @ signs > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel().view(np.int64))),
                        pa.array([row.tobytes() for row in sketches], pa.binary()),
                    ],
                    names=[*part.schema.names, "buckets", "sketch"],
                )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(project, f"{kept}, buckets array<long>, sketch binary")


def _meetings(rows: DataFrame, block_rows: int) -> DataFrame:
    """`rows` (table, bucket, vec_id, ...) dealt so that any two of a bucket meet: in group, at the same (bucket, low, high)."""
    large = rows.groupBy("table", "bucket").agg(F.count("vec_id").alias("n")).filter(F.col("n") > block_rows)
    cut = rows.join(large, ["table", "bucket"], "left").withColumn("blocks", F.coalesce(F.ceil(F.col("n") / block_rows), F.lit(1)))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    met = cut.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    groups = rows.count() // GROUP_ROWS + 1
    return met.withColumn("group", F.pmod(F.xxhash64("table", "bucket", "low", "high"), F.lit(groups))).drop("n", "blocks", "other")


def _runs(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each set of rows that meet, if there are several, and which of them are to be paired."""
    rows = rows.sort_by([("table", "ascending"), ("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
    keys = np.stack([rows[c].to_numpy() for c in ("table", "bucket", "low", "high")])
    cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start > 1:
            block = rows["block"].slice(start, end - start).to_numpy()
            crossing = keys[2, start] != keys[3, start]
            paired = block[:, None] != block if crossing else ~np.eye(end - start, dtype=bool)
            yield rows.slice(start, end - start), paired


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it is connected with."""
    first = np.arange(len(links))
    while True:
        reached = np.minimum(first, np.where(links, first, len(links)).min(axis=1))
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached


def _links(distinct: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """(vec_id, links, other): links counted per group, with a vector of the same class; rows without links are left out.

    `distinct` has vec_id, copies, embedding, buckets and sketch, and should be stored.
    """
    most = most_differing_signs(min_cosine)

    def promising(rows: pa.Table) -> pa.Table:
        found = [rows.slice(0, 0).select(["table", "bucket", "vec_id"])]
        for run, paired in _runs(rows):
            bits = np.frombuffer(b"".join(run["sketch"].to_pylist()), dtype=np.uint64).reshape(run.num_rows, -1)
            differing = sum(np.bitwise_count(part[:, None] ^ part).astype(np.int16) for part in bits.T)
            near = (paired & (differing <= most)).any(axis=1)
            found.append(run.select(["table", "bucket", "vec_id"]).filter(pa.array(near)))
        return pa.concat_tables(found)

    def compare(rows: pa.Table) -> pa.Table:
        out = []
        for run, paired in _runs(rows):
            vectors = run["embedding"].combine_chunks()
            if len(np.unique(vectors.value_lengths())) > 1:
                raise ValueError("vectors of different lengths share a bucket")
            matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(run.num_rows, -1)
            norms = np.sqrt((matrix * matrix).sum(axis=1))
            links = paired & (matrix @ matrix.T / (norms[:, None] * norms) >= min_cosine)
            buckets = run["buckets"].combine_chunks().flatten().to_numpy().reshape(run.num_rows, -1)
            for earlier in buckets[:, : run["table"][0].as_py()].T:
                links &= earlier[:, None] != earlier
            if links.any():
                ids, first = run["vec_id"].to_numpy(), _smallest_linked(links)
                out.append(np.stack([ids, links @ run["copies"].to_numpy(), ids[first]])[:, links.any(axis=1)])
        columns = np.concatenate([np.empty((3, 0), np.int64), *out], axis=1)
        return pa.table([pa.array(c) for c in columns], names=["vec_id", "links", "other"])

    placed = distinct.select("vec_id", "sketch", F.posexplode("buckets").alias("table", "bucket"))
    table = "table int, bucket long, vec_id long"
    kept = _meetings(placed, block_rows).groupBy("group").applyInArrow(promising, table).distinct().checkpoint()
    rows = kept.join(distinct.drop("sketch"), "vec_id")
    return _meetings(rows, block_rows).groupBy("group").applyInArrow(compare, "vec_id long, links long, other long")


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.99, block_rows: int = 1000) -> DataFrame:
    """vec_id, n_links (other vectors at `min_cosine` or more), component_id (smallest vec_id reachable over links) and kept.

    `vectors` has vec_id and embedding; `kept` marks the one vector of each class that has the smallest id.
    """
    checkpoint_dir(vectors.sparkSession)
    able = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    digest = F.when(able, F.sha2(F.to_json(F.struct("embedding")).cast("binary"), 256))
    rows = vectors.select("vec_id", "embedding", digest.alias("digest"))
    same = rows.filter("digest is not null").groupBy("digest")
    distinct = same.agg(F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = _hashed(distinct, *tables_for(vectors.count(), min_cosine, recall)).checkpoint()
    links = _links(distinct.drop("digest"), min_cosine, block_rows).checkpoint()
    classes = connected_components(links.filter("vec_id != other"), "vec_id", "other")
    totals = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (
        distinct.select("digest", "vec_id", "copies")
        .join(totals, "vec_id", "left")
        .join(classes, F.col("vec_id") == F.col("node"), "left")
        .select(
            "digest",
            "copies",
            F.col("vec_id").alias("first_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "vec_id").alias("component_id"),
        )
    )
    members = look_up_copies(rows.select("vec_id", "digest"), found, "digest", "vec_id", "copies", "first_id")
    component = F.coalesce("component_id", "vec_id")
    return members.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
