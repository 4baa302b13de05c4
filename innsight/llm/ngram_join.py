"""Exact near-duplicate join: texts whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

All n-grams stand in one global order, rare ones first. Two similar sets must
share an n-gram among the first fifth of each (the prefix), so only texts
that share a prefix n-gram are compared, and wording that very many texts
share hardly ever counts as prefix. Comparing is partitioned vertically: the
global order is cut into fragments, every fragment counts a pair's overlap on
its own, and the counts are summed per pair.

The result is a class per text (connected by links), so pairs inside a class
need not all be compared:

1. Texts with equal sets are one from the start.
2. In every prefix n-gram's group, each text is compared with the group's
   smallest id. This joins a large family of near copies with one comparison
   per member.
3. Where a group still holds several classes, its members are compared with
   one of them drawn by hash, in DRAWS draws. Near copies too far from the
   family's smallest id mostly find a link to the family here.
4. Pairs that still lie in different classes and share a prefix n-gram are
   compared one by one, so no link between classes is missed.

How frequent an n-gram is comes from counts over all texts in 2^18 slots of
its hash. The counts only decide the order; any order gives the same result.
N-grams are compared by 64-bit hashes, sets by 128-bit hashes.

Defined results for odd rows: a null or blank text has no n-grams and is a
class of its own; a text with fewer than n words has one n-gram, all its
words; repeated rows come out repeated, with the same class; a row without a
doc_id links with nothing and has no class (null).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.copies import look_up_copies
from innsight.operators.components import connected_components
from innsight.session import arrow_batches, checkpoint_dir, ship_by_value

ship_by_value(__name__)

WORDS = 5
SLOT_BITS = 18
FRAGMENT_BITS = 3
HASHED_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 500
MARK_BITS = 23
PARITY_BITS = 1024
DRAWS = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * MIX[0]
    h = (h ^ (h >> np.uint64(27))) * MIX[1]
    return h ^ (h >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a byte string; words are parted by the ASCII white space characters.

    A word's hash is the difference of two prefix sums of bytes times powers
    of BASE, shifted back to power zero.
    """
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), UNBASE)]))
    return starts, _mixed((sums[ends] - sums[starts]) * back[starts])


def ngram_sets(texts: list[str | None], n: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the hashes of its distinct n-grams of words, A-Z in lower case, in order of hash."""
    run, size = [], 0
    for i, text in enumerate(texts, 1):
        run.append((text or "").encode().lower())
        size += len(run[-1])
        if size < HASHED_AT_ONCE and i < len(texts):
            continue
        offsets = np.cumsum([0, *(len(t) + 1 for t in run)])
        starts, words = _word_hashes(np.frombuffer(b" ".join(run), dtype=np.uint8))
        grams = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
        for k in range(n):
            grams = grams * BASE + words[k : k + len(grams)]
        grams = _mixed(grams)
        bounds = np.searchsorted(starts, offsets)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= n:
                yield np.unique(grams[low : high - n + 1])
            elif high > low:
                yield np.frombuffer(hashlib.blake2b(words[low:high].tobytes(), digest_size=8).digest(), dtype=np.uint64)
            else:
                yield np.empty(0, dtype=np.uint64)
        run, size = [], 0


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_AT_ONCE, to keep a task's working memory small."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _slot_counts(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each slot (the first SLOT_BITS bits of the hash)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in _small(batches):
            for grams in ngram_sets(batch["text"].to_pylist()):
                np.add.at(total, (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


class GramOrder:
    """The global order: n-grams of rarely used slots first. `place` turns hashes into sorted places in it."""

    def __init__(self, counts: np.ndarray):
        self.rank = np.empty(len(counts), dtype=np.uint64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)

    def place(self, grams: np.ndarray) -> np.ndarray:
        low = np.uint64(64 - SLOT_BITS)
        return np.sort((self.rank[grams >> low] << low) | (grams & np.uint64((1 << (64 - SLOT_BITS)) - 1)))


def prefix_size(n: int) -> int:
    """How many of a set's first n-grams must hold one that a similar set shares: n - ceil(0.8 n) + 1."""
    return n - (4 * n + 4) // 5 + 1


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, number of n-grams, a hash of the set (null if it is empty), and parity bits, also folded to PARITY_BITS.

    N-grams are dealt to the parity bits by hash; each bit tells whether an odd number came to it.
    There are PARITY_BITS of them, doubled until there are two for every n-gram.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sizes, digests, parities, briefs = [], [], [], []
            for grams in ngram_sets(batch["text"].to_pylist()):
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                bits = PARITY_BITS
                while bits < 2 * len(grams):
                    bits *= 2
                dealt = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits)
                parities.append(np.packbits((dealt & 1).astype(bool)).view(np.int64))
                folded = dealt.reshape(-1, PARITY_BITS).sum(axis=0)
                briefs.append(np.packbits((folded & 1).astype(bool)).view(np.int64))
            lists = [pa.array(bits, pa.list_(pa.int64())) for bits in (parities, briefs)]
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "digest", "parities", "brief"])

    schema = "doc_id long, n long, digest binary, parities array<long>, brief array<long>"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def _prefixes(docs: DataFrame, order: GramOrder) -> DataFrame:
    """(gram, text) for every n-gram in a text's prefix. Of equal sets, each task keeps the first.

    `text` is a struct of doc_id, n (size of its set) and at (the n-gram's place in it).
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in _small(batches):
            parts, ids, sizes, lengths = [], [], [], []
            for doc_id, grams in zip(batch["doc_id"].to_pylist(), ngram_sets(batch["text"].to_pylist())):
                key = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                if len(grams) and key not in met:
                    met.add(key)
                    parts.append(order.place(grams)[: prefix_size(len(grams))])
                    ids.append(doc_id)
                    sizes.append(len(grams))
                    lengths.append(len(parts[-1]))
            grams = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
            columns = [
                np.repeat(np.array(ids, dtype=np.int64), lengths),
                np.repeat(np.array(sizes, dtype=np.int32), lengths),
                np.concatenate([np.empty(0, np.int32), *(np.arange(k, dtype=np.int32) for k in lengths)]),
            ]
            texts = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["doc_id", "n", "at"])
            yield pa.RecordBatch.from_arrays([pa.array(grams), texts], names=["gram", "text"])

    return docs.select("doc_id", "text").mapInArrow(emit, "gram long, text struct<doc_id: long, n: int, at: int>")


def _fragments(docs: DataFrame, ids: DataFrame, order: GramOrder) -> DataFrame:
    """(doc_id, fragment, grams): n-grams of the texts in `ids`, and of a few others, cut where the global order is cut.

    Marks are looked up here and not in a filter before, which would start a second Python worker in every task.
    """
    marks = Marks(ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
        for batch in _small(batches):
            batch = batch.filter(marks.look_up(batch["slot"]))
            ids, numbers, parts = [], [], []
            for doc_id, grams in zip(batch["doc_id"].to_pylist(), ngram_sets(batch["text"].to_pylist())):
                places = order.place(grams)
                for number, part in enumerate(np.split(places, np.searchsorted(places, borders))):
                    if len(part):
                        ids.append(doc_id)
                        numbers.append(number)
                        parts.append(part.view(np.int64))
            offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            values = np.concatenate([np.empty(0, np.int64), *parts])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "fragment", "grams"])

    return docs.select("doc_id", "text", _mark_slot().alias("slot")).mapInArrow(cut, "doc_id long, fragment int, grams array<long>")


def _texts_in(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def _mark_slot() -> Column:
    """The place, from 1, of a row's doc_id among the 2^MARK_BITS marks."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS)) + 1


class Marks:
    """2^MARK_BITS bits (1 MB) in which the doc_ids of `ids` are marked by hash."""

    def __init__(self, ids: DataFrame):
        maps = (
            ids.select(_mark_slot().alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
            .collect()
        )
        marks = np.zeros(1 << MARK_BITS, dtype=bool).reshape(-1, 1 << 15)
        for bucket, bits in maps:
            marks[bucket - 1] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
        self.packed = np.packbits(marks.ravel())

    def look_up(self, slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False).astype(np.int64) - 1
        return pa.array((self.packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))


def _is_marked(ids: DataFrame) -> Column:
    """True for every row whose doc_id is in `ids`, and for a few others, without shuffling the rows.

    Rows marked by chance must be told apart by a join that follows.
    """
    marks = Marks(ids)

    def look_up(slots: pa.Array) -> pa.Array:
        return marks.look_up(slots)

    return F.arrow_udf(look_up, "boolean")(_mark_slot())


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is in `ids`, and a few others."""
    return docs.filter(_is_marked(ids))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of `docs` but for near duplicates of a document with a smaller doc_id, and repeats of a doc_id with its text.

    Rows without a doc_id stay, and so do different texts under one doc_id.
    Only rows that may have to go are shuffled, so most texts stay where they are.
    """
    classes = near_duplicate_classes(docs).filter("doc_id is not null")
    found = classes.groupBy("doc_id").agg(F.min("component_id").alias("first_id"), F.count("doc_id").alias("n"))
    touched = found.filter("doc_id != first_id or n > 1").select("doc_id", "first_id").checkpoint()
    marked = F.col("doc_id").isNotNull() & _is_marked(touched)
    surplus = touched.filter("doc_id != first_id").alias("surplus")
    same = F.col("docs.doc_id") == F.col("surplus.doc_id")
    kept = docs.filter(marked).alias("docs").join(surplus, same, "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.filter(~marked).unionAll(kept)


def _differing_bits(one: Column, two: Column) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that their parities do not rule out.

    Two sets differ in at least as many n-grams as parity bits, and similar
    ones differ in at most a ninth of their summed sizes. If one set has twice
    as many bits, its halves are folded into one.
    """
    parities = sets.select("doc_id", "parities").distinct()
    left = parities.select(F.col("doc_id").alias("a"), F.col("parities").alias("bits_a"))
    right = parities.select(F.col("doc_id").alias("b"), F.col("parities").alias("bits_b"))
    words = F.least(F.size("bits_a"), F.size("bits_b"))

    def folded(bits: str) -> Column:
        halves = F.zip_with(F.slice(bits, 1, words), F.slice(bits, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > words, halves).otherwise(F.col(bits))

    differing = _differing_bits(folded("bits_a"), folded("bits_b"))
    near = pairs.join(left, "a").join(right, "b").filter(differing * 9 <= F.col("n_a") + F.col("n_b"))
    return near.select("a", "b", "n_a", "n_b")


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, order: GramOrder) -> DataFrame:
    """The pairs (a, b, n_a, n_b) whose overlap, counted per fragment and summed, makes them similar.

    `pairs` is read more than once and should be stored. Parities and
    n-grams are moved only for texts that still stand in a pair.
    """
    pairs = _plausible(pairs, _marked(sets, _texts_in(pairs))).checkpoint()
    fragments = _fragments(docs, _texts_in(pairs), order)
    pairs = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))))
    left = fragments.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = (
        pairs.join(left, ["a", "fragment"])
        .join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
        .distinct()
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("shared").alias("shared"))
    )
    return overlap.filter(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * 80).select("a", "b")


def _may_be_similar(one: str, two: str) -> Column:
    """Whether texts that share the n-gram at these places (structs with n and at), and none before, can be similar."""
    most = F.least(F.col(f"{one}.n") - F.col(f"{one}.at"), F.col(f"{two}.n") - F.col(f"{two}.at"))
    return most * 100 >= (F.col(f"{one}.n") + F.col(f"{two}.n") - most) * 80


def _candidates(rows: DataFrame, one: str, two: str) -> DataFrame:
    """Pairs (a, b, n_a, n_b), a < b, from two struct columns (doc_id, n, at) of texts that share an n-gram.

    Leaves out pairs that cannot be similar if this is the first n-gram they
    share, by what is left of each set from there on; the first one they
    share is among the groups too.
    """
    in_order = F.col(f"{one}.doc_id") < F.col(f"{two}.doc_id")
    first, second = F.when(in_order, F.col(one)).otherwise(F.col(two)), F.when(in_order, F.col(two)).otherwise(F.col(one))
    return (
        rows.filter(_may_be_similar(one, two) & (F.col(f"{one}.doc_id") != F.col(f"{two}.doc_id")))
        .select(first.alias("first"), second.alias("second"))
        .select(
            F.col("first.doc_id").alias("a"),
            F.col("second.doc_id").alias("b"),
            F.col("first.n").alias("n_a"),
            F.col("second.n").alias("n_b"),
        )
        .distinct()
    )


def _unsettled(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """(gram, text, label) of the groups (gram, text) whose texts lie in more than one class."""
    labelled = groups.join(labels, F.col("text.doc_id") == F.col("node"), "left").select(
        "gram", "text", F.coalesce("label", "text.doc_id").alias("label")
    )
    bounds = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return labelled.join(bounds.filter("low < high").select("gram"), "gram", "left_semi")


def _to_meet(unsettled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts (gram, text, label, place) with another class to meet in their group, and where they can meet a larger one.

    The second table has a row (gram, place, other_place, other_high) for
    every two places whose texts can be similar. The smallest and largest
    class of each place tell who has another class to meet there, so members
    of one large family are not dealt to each other's places.
    """
    placed = unsettled.select("gram", "text", "label", F.struct("text.n", "text.at").alias("place"))
    places = placed.groupBy("gram", "place").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    other_places = places.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("place", "low", "high")])
    met = places.join(other_places, "gram").filter(_may_be_similar("place", "other_place"))
    bounds = met.groupBy("gram", "place").agg(F.min("other_low").alias("low"), F.max("other_high").alias("high"))
    live = placed.join(bounds, ["gram", "place"]).filter("low < label or label < high").drop("low", "high")
    return live, met.filter("low < other_high").select("gram", "place", "other_place", "other_high")


def _dealt(live: DataFrame, larger: DataFrame) -> DataFrame:
    """Every text once for each place where it meets a larger class, from what `_to_meet` returns."""
    return live.join(larger, ["gram", "place"]).filter("label < other_high").drop("place", "other_high")


def _between_classes(unsettled: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (text, other) of one n-gram's group whose classes differ and which neither places nor parities rule out.

    Places (number of n-grams, and which of them it is) are paired first, and
    their texts only for pairs of places that pass. So pages that share common
    wording, which comes late in every prefix, are never paired. Texts that
    share a passage and little else are told apart by their parities while
    they are joined, so they leave no rows either.
    """
    live, larger = _to_meet(unsettled)
    live = live.checkpoint()
    briefs = _marked(sets, live.select("text.doc_id")).select(F.col("doc_id").alias("_id"), "brief").dropDuplicates(["_id"])
    live = live.join(briefs, F.col("text.doc_id") == F.col("_id")).drop("_id")
    other = live.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("place", "label", "brief")], F.col("text").alias("other"))
    near = _differing_bits(F.col("brief"), F.col("other_brief")) * 9 <= F.col("text.n") + F.col("other.n")
    return _dealt(live, larger).join(other, ["gram", "other_place"]).filter((F.col("label") < F.col("other_label")) & near)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles (size of its set) and component_id (smallest doc_id reachable over links) of every document."""
    checkpoint_dir(docs.sparkSession)
    with arrow_batches(docs.sparkSession, ROWS_AT_ONCE):
        return _classes(docs.select("doc_id", "text"))


def _classes(docs: DataFrame) -> DataFrame:
    order = GramOrder(_slot_counts(docs))
    sets = _sets(docs).checkpoint()
    docs = docs.filter("doc_id is not null")
    firsts = sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("digest").alias("copies"))
    members = look_up_copies(sets.select("doc_id", "n", "digest"), firsts, "digest", "doc_id", "copies", "first_id").select(
        "doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("first_id")
    )
    copies = members.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).filter("a < b").distinct()

    # Both sides of this join read whole rows dealt by n-gram, so the prefixes are computed and shuffled once for both.
    prefixes = _prefixes(docs, order).repartition("gram")
    heads = prefixes.groupBy("gram").agg(F.min("text").alias("first"), F.count("text").alias("members"))
    shared = (
        prefixes.join(heads.filter("members > 1"), "gram")
        .select("gram", "members", F.col("first.doc_id").alias("head_id"), "text")
        .checkpoint()
    )
    firsts_in = shared.filter("text.doc_id = head_id").select("gram", F.col("text").alias("head"))
    to_head = _candidates(shared.join(firsts_in, "gram"), "head", "text").checkpoint()
    known = _links(to_head, docs, sets, order).union(copies).checkpoint()
    labels = connected_components(known, "a", "b")

    # A group of two is settled by that comparison. In larger ones, pairs may be left between classes.
    unsettled = _unsettled(shared.filter("members > 2").select("gram", "text"), labels).checkpoint()
    draw = F.xxhash64("text.doc_id", F.pmod("gram", F.lit(DRAWS)))
    drawn = unsettled.groupBy("gram").agg(F.min(F.struct(draw.alias("draw"), "text", "label")).alias("drawn"))
    met = unsettled.join(drawn, "gram").filter("label != drawn.label").withColumn("other", F.col("drawn.text"))
    to_drawn = _candidates(met, "text", "other").join(to_head.select("a", "b"), ["a", "b"], "left_anti").checkpoint()
    known = known.union(_links(to_drawn, docs, sets, order)).checkpoint()
    labels = connected_components(known, "a", "b")

    unsettled = _unsettled(unsettled.select("gram", "text"), labels)
    between = _candidates(_between_classes(unsettled, sets), "text", "other")
    tried = to_head.union(to_drawn).select("a", "b")
    found = _links(between.join(tried, ["a", "b"], "left_anti").checkpoint(), docs, sets, order)
    classes = connected_components(known.union(found), "a", "b")
    return members.join(classes, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "first_id").alias("component_id")
    )
