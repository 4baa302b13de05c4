"""Nearest vectors by cosine, with random projections, a kd-tree and a statistical stopping rule.

Vectors are scaled to length one and projected to a few dimensions with
normally distributed weights. The squared projected distance of two vectors
is then their true squared distance times a chi-square variable. A kd-tree
over the projections cuts the rows into cells, which a query takes from near
to far; their true cosines are computed, and the search ends when the next
cell's distance is so large that a vector nearer than the k-th found one
would, with probability `confidence`, have been met before.

Queries go through a tree together, in waves: each takes its nearest cell
first, then a few more cells, then more again. All queries that want the same
cell in a wave are compared with its rows at once.

All rows are indexed, in blocks of bounded size with a tree each. Every
query visits every block, and its results are merged. Of exactly equal
vectors only the k + 1 smallest ids can be in a result, so only these are
indexed; this keeps a vector that very many rows share from filling blocks.

Defined results for odd rows: vectors that are null, empty, all zero, or hold
null or non-finite components take no part, neither as query nor as
candidate; vectors of different lengths are not compared. Equal scores are
ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)

PROJECTED = 8
LEAF = 256
WIDER = 4
TOGETHER = 1000


def stopping_ratio(confidence: float, dimensions: int = PROJECTED) -> float:
    """The value a chi-square variable stays below with probability `confidence` (even dimensions)."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        tail = sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2)) * math.exp(-x / 2)
        low, high = (x, high) if 1 - tail < confidence else (low, x)
    return high


class ProjectedTree:
    """kd-tree over random projections of vectors; its leaves are cells of up to LEAF rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.weights = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], PROJECTED))
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / self.norms[:, None]
        points = self.units @ self.weights
        self.cells = [*self._cells(np.arange(len(ids)), points)]
        self.low = np.array([points[rows].min(axis=0) for rows in self.cells])
        self.high = np.array([points[rows].max(axis=0) for rows in self.cells])

    def _cells(self, rows: np.ndarray, points: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= LEAF:
            yield rows
            return
        own = points[rows]
        widest = np.argmax(own.max(axis=0) - own.min(axis=0))
        order = rows[np.argpartition(own[:, widest], len(rows) // 2)]
        yield from self._cells(order[: len(rows) // 2], points)
        yield from self._cells(order[len(rows) // 2 :], points)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and ids of about the k nearest rows of each query, best first, as one row per query.

        Rows with the query's own id are left out. Places that stay empty have the cosine -inf.
        """
        norms = np.sqrt((queries * queries).sum(axis=1))
        units = queries / norms[:, None]
        points = (units @ self.weights)[:, None]
        distances = (np.maximum(np.maximum(self.low - points, points - self.high), 0) ** 2).sum(axis=2)
        order = np.argsort(distances, axis=1, kind="stable")
        best, best_ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), dtype=np.int64)
        begin, width = 0, 1
        while begin < len(self.cells):
            wave = order[:, begin : begin + width]
            # Squared distance of unit vectors: 2 - 2 * cosine.
            reach = ratio * np.maximum(2 - 2 * best[:, -1], 1e-12)
            asking, place = np.nonzero(np.take_along_axis(distances, wave, axis=1) <= reach[:, None])
            if not len(asking):
                break
            wanted = wave[asking, place]
            by_cell = np.argsort(wanted, kind="stable")
            asking, wanted = asking[by_cell], wanted[by_cell]
            found = [(np.repeat(np.arange(len(queries)), k), best.ravel(), best_ids.ravel())]
            for own in np.split(np.arange(len(wanted)), np.flatnonzero(np.diff(wanted)) + 1):
                rows, at = self.cells[wanted[own[0]]], asking[own]
                # The product only picks candidates: its last digits depend on where a row lies.
                near = units[at] @ self.units[rows].T >= best[at, -1:] - 1e-9
                i, j = np.nonzero(near & (self.ids[rows] != query_ids[at][:, None]))
                i, j = at[i], rows[j]
                cosines = (self.vectors[j] * queries[i]).sum(axis=1) / (self.norms[j] * norms[i])
                better = cosines >= best[i, -1]
                found.append((i[better], cosines[better], self.ids[j[better]]))
            who, cosines, ids = map(np.concatenate, zip(*found))
            ranked = np.lexsort((ids, -cosines, who))
            starts = np.searchsorted(who[ranked], np.arange(len(queries)))
            top = ranked[starts[:, None] + np.arange(k)]
            best, best_ids = cosines[top], ids[top]
            begin, width = begin + width, width * WIDER
        return best, best_ids


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, and every component a finite number."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.98,
    block_rows: int = 20_000,
    query_rows: int = 20_000,
) -> DataFrame:
    """The k nearest rows of `vectors` for each row of `queries`: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id and embedding; a row is never its own neighbour.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = (
        vectors.select("vec_id", "embedding")
        .filter(usable(F.col("embedding")))
        .withColumn("_copy", F.row_number().over(same))
        .filter(F.col("_copy") <= k + 1)
        .drop("_copy")
    )
    asked = queries.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    blocks = vectors.count() // block_rows + 1
    groups = queries.count() // query_rows + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))).alias(other),
            F.size("embedding").alias("length"),
            "vec_id",
            F.col("embedding").cast("array<double>").alias("embedding"),
        )

    ratio = stopping_ratio(confidence)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def matrix(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(index: pa.Table, asking: pa.Table) -> pa.Table:
        out = [schema.empty_table()]
        if index.num_rows and asking.num_rows:
            tree = ProjectedTree(index["vec_id"].to_numpy(), matrix(index))
            ids, queries = asking["vec_id"].to_numpy(), matrix(asking)
            for i in range(0, len(ids), TOGETHER):
                cosines, near = tree.nearest(ids[i : i + TOGETHER], queries[i : i + TOGETHER], k, ratio)
                at, place = np.nonzero(cosines > -np.inf)
                out.append(pa.table([ids[i + at], near[at, place], cosines[at, place]], schema=schema))
        return pa.concat_tables(out)

    keys = ["block", "group", "length"]
    index = dealt(rows, "block", blocks, "group", groups).groupBy(keys)
    asking = dealt(asked, "group", groups, "block", blocks).select(*keys, "vec_id", "embedding").groupBy(keys)
    found = index.cogroup(asking).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
