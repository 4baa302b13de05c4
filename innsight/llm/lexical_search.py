"""Ranked lexical search: the best documents for every item of a query set, by exact integer scores.

A term counts for more the fewer documents hold it, and for less the more
often a document repeats it and the longer the document is. Only the terms of
the items matter, so documents become rows of a dense matrix over that compact
vocabulary: a tile of document impacts times a tile of item weights is one
matrix product. Impacts and weights are whole numbers. The vocabulary is cut
into tiles whose sums stay below 2^53, so products in double precision are
exact in any order, and tiles are added as 64-bit integers.

Every task keeps the k best documents of each item, ties at the last place
included until all its tiles are seen; one small ranking merges the tasks.
Items are taken in blocks of bounded size, and every block passes over the
documents twice, once for the statistics and once for the scores. No text is
shuffled.

Defined results for odd rows: a null text has no terms; documents without a
doc_id count in the statistics but are not returned; repeated documents are
ranked one by one. Items without an item_id are left out, repeated ones count
once, and of several texts under one item_id the smallest is taken. Items
without a known term have no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)

TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
MOST_CELLS = 2_000_000
TILE_CELLS = 2_000_000
# An impact is below this number, and sums of products must stay below 2^53.
IMPACT_BOUND = 1_000_000
WEIGHT_BOUND = (1 << 52) // IMPACT_BOUND
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text with A-Z in lower case: runs of digits, letters and characters outside ASCII."""
    return TERM.findall((text or "").encode().lower())


def item_blocks(items: DataFrame, most_cells: int = MOST_CELLS) -> Iterator[dict[int, Counter]]:
    """Terms of the items by item_id, in blocks whose items times distinct terms stay near `most_cells`."""
    block: dict[int, Counter] = {}
    known: set[bytes] = set()
    named = items.filter("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    for item_id, text in named.toLocalIterator():
        block[item_id] = Counter(terms_of(text))
        known.update(block[item_id])
        if len(block) * len(known) >= most_cells:
            yield block
            block, known = {}, set()
    if block:
        yield block


def corpus_statistics(docs: DataFrame, places: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and how many documents hold each term in `places`."""
    size = len(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                held = places.keys() & set(terms)
                totals[[places[t] for t in held]] += 1
                totals[size:] += (len(terms) > 0, len(terms))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], names=["place", "n"])

    totals = np.zeros(size + 2, dtype=np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def exact_tiles(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(columns, their weights as doubles) in tiles that keep every item's sum of weights times impacts below 2^53.

    Tiles add up to `weights` (items by terms). A weight too large for a tile of its own is spread over several.
    """
    tiles = []
    while weights.any():
        part = np.minimum(weights, WEIGHT_BOUND)
        number = np.cumsum(part.max(axis=0)) // WEIGHT_BOUND
        for i in np.unique(number):
            columns = np.flatnonzero((number == i) & part.any(axis=0))
            tiles.append((columns, part[:, columns].astype(np.float64)))
        weights = weights - part
    return tiles


class BestRows:
    """The k best (score, doc_id) of every item so far: highest score first, then the smallest doc_id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.item, self.score, self.doc = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(items, dtype=np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of scores, items by documents. Scores equal to an item's last place still compete."""
        item, column = np.nonzero(scores >= self.least[:, None])
        item = np.concatenate([self.item, item])
        score = np.concatenate([self.score, scores[item[len(self.item) :], column]])
        doc = np.concatenate([self.doc, doc_ids[column]])
        order = np.lexsort([doc, -score, item])
        item, score, doc = item[order], score[order], doc[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.k
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]
        last = rank[kept] == self.k - 1
        self.least[self.item[last]] = self.score[last]


def _best_of_block(docs: DataFrame, block: dict[int, Counter], k: int) -> DataFrame:
    places = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
    holders, length, held = corpus_statistics(docs, places)
    weights = np.zeros((len(block), len(places)), dtype=np.int64)
    for row, terms in enumerate(block.values()):
        for term, repeats in terms.items():
            n = int(held[places[term]])
            if n:
                weights[row, places[term]] = repeats * math.floor(1000 * math.log((2 * holders + 2) / (2 * n + 1)))
    tiles, item_ids = exact_tiles(weights), np.array(list(block), dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows_at_once = BestRows(len(item_ids), k), TILE_CELLS // (len(places) + 1) + 1
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                tile = batch.slice(start, rows_at_once)
                impacts = np.zeros((tile.num_rows, len(places)))
                for row, text in enumerate(tile["text"]):
                    terms = terms_of(text.as_py())
                    own = [p for p in map(places.get, terms) if p is not None]
                    if own:
                        at, times = np.unique(own, return_counts=True)
                        slack = 75 + 25 * len(terms) * holders // length
                        impacts[row, at] = 1_000_000_000 * times // (1000 * times + 12 * slack)
                scores = np.zeros((len(item_ids), tile.num_rows), dtype=np.int64)
                for columns, part in tiles:
                    scores += (part @ impacts[:, columns].T).astype(np.int64)
                best.add(tile["doc_id"].to_numpy(), scores)
        columns = [item_ids[best.item], best.doc, best.score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])

    return docs.filter("doc_id is not null").mapInArrow(search, FOUND)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring documents of every item: item_id, rank (from 1), doc_id, score.

    `docs` has doc_id and text, `items` item_id and text.
    """
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in item_blocks(items.select("item_id", "text")):
        found = found.unionAll(_best_of_block(docs, block, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
