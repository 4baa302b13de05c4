"""Fingerprints that tell how far two texts are apart in edits.

A randomised embedding turns a text into a longer string: a shared random
walk repeats every character a random number of times, where the number
depends on the character and on how much has been written so far. Two texts
with few edits between them fall into step again soon after each edit, so
their embeddings differ in few places, and edit distance becomes Hamming
distance.

The fingerprint samples bits of the embedding at fixed random places. Places
lie in octaves (0 to 2, 2 to 4, 4 to 8, ...), BITS in each, and a text keeps
all octaves it reaches, so every part of it counts, its opening too. Twice the
length adds BITS bits.

Near copies are found by banding: texts that agree on all bits of some band
of an octave are compared with the smallest id that shares the band, and
linked when their likeness is high enough.

Defined results for odd rows: a null text is treated as an empty one, whose
fingerprint is `0`; it is like other empty texts (1) and unlike all others
(0). Equal texts have equal fingerprints; repeated rows count one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.operators.components import connected_components
from innsight.session import ship_by_value

ship_by_value(__name__)

BITS = 128
OCTAVES = 3
CLASSES = 64
PERIOD = 1024
EMPTY = "0"


def _walk_table(rng: np.random.Generator) -> list[list[int]]:
    """For each class of characters and each place (modulo PERIOD): how often the character is written there."""
    leaves = rng.random((CLASSES, PERIOD)) < 0.5
    table = []
    for row in leaves:
        stops = np.flatnonzero(np.concatenate([row, row]))
        places = np.arange(PERIOD)
        table.append((stops[np.searchsorted(stops, places)] - places + 1).tolist())
    return table


_RNG = np.random.default_rng(20)
REPEATS = _walk_table(_RNG)
# Sampled places of each octave, in order, then of all octaves in one row, and the bit that each class of characters gives at each of them.
PLACES = [np.sort(_RNG.integers(1 << o if o else 0, 2 << o, BITS)) for o in range(48)]
ALL_PLACES = np.concatenate(PLACES)
CLASS_BITS = _RNG.random((BITS, CLASSES)) < 0.5


def _classes(text: str) -> bytes:
    """Class of every character: a hash of its code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return ((points * np.uint32(2654435761)) >> np.uint32(26)).astype(np.uint8).tobytes()


def fingerprint(text: str | None) -> str:
    """`length:bits:bits:bits`: embedding length, and the sampled bits of its octaves, the last one first (hex)."""
    if not text:
        return EMPTY
    classes = _classes(text)
    at, starts = 0, []
    add, repeats, mask = starts.append, REPEATS, PERIOD - 1
    for c in classes:
        add(at)
        at += repeats[c][at & mask]
    begin, written = np.array(starts), np.frombuffer(classes, dtype=np.uint8)
    inside = int(np.searchsorted(ALL_PLACES, at))
    read = written[np.searchsorted(begin, ALL_PLACES[:inside], side="right") - 1]
    bits = np.zeros(at.bit_length() * BITS, dtype=bool)
    bits[:inside] = CLASS_BITS[np.arange(inside) % BITS, read]
    digits = np.packbits(bits).tobytes().hex()
    return ":".join([f"{at:x}", *(digits[i : i + BITS // 4] for i in range(len(digits) - BITS // 4, -1, -BITS // 4))])


def likeness(a: str, b: str) -> float:
    """Share (0 to 1) of the longer embedding on which two fingerprints agree, beyond what chance gives."""
    if a == b:
        return 1.0
    if EMPTY in (a, b):
        return 0.0
    (size_a, *bits_a), (size_b, *bits_b) = a.split(":"), b.split(":")
    short, long = sorted((int(size_a, 16), int(size_b, 16)))
    octaves_a = dict(zip(range(int(size_a, 16).bit_length() - 1, -1, -1), bits_a))
    octaves_b = dict(zip(range(int(size_b, 16).bit_length() - 1, -1, -1), bits_b))
    agreed, weighed = 0.0, 0
    for octave in octaves_a.keys() & octaves_b.keys():
        both = BITS if short >= 2 << octave else int(np.searchsorted(PLACES[octave], short))
        if both:
            differ = (int(octaves_a[octave], 16) ^ int(octaves_b[octave], 16)) >> (BITS - both)
            length = min(short, 2 << octave) - (1 << octave if octave else 0)
            agreed += length * max(0.0, 1 - 2 * differ.bit_count() / both)
            weighed += length
    return agreed / weighed * short / long if weighed else 0.0


def fingerprints(text: Column) -> Column:
    """Column of fingerprints of a text column."""

    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], type=pa.string())

    return F.arrow_udf(prints, "string")(text)


def likenesses(a: Column, b: Column) -> Column:
    """Column of likeness (0 to 1) of two columns of fingerprints."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([likeness(x or EMPTY, y or EMPTY) for x, y in pairs], type=pa.float64())

    return F.arrow_udf(compare, "double")(a, b)


def near_copies(docs: DataFrame, min_likeness: float = 0.8, band_bits: int = 16) -> DataFrame:
    """doc_id and class_id (smallest doc_id among its near copies) of every document.

    Documents with equal fingerprints are one class from the start. Bands are
    the runs of `band_bits` bits of the last OCTAVES octaves, which hold most
    of a text. Every document is only
    compared with the first one in each of its bands, so a band that very
    many documents share costs one comparison for each of them. doc_id must
    be unique.
    """
    marked = docs.select("doc_id", fingerprints(F.col("text")).alias("print")).checkpoint()
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    digits = band_bits // 4
    octave = F.length(F.conv(F.split("print", ":")[0], 16, 2))
    keys = F.flatten(
        F.transform(
            F.slice(F.split("print", ":"), 2, OCTAVES),
            lambda bits, i: F.transform(
                F.sequence(F.lit(0), F.lit(BITS // band_bits - 1)),
                lambda k: F.concat_ws(":", octave - i, k, F.substring(bits, k * digits + 1, F.lit(digits))),
            ),
        )
    )
    banded = classes.filter(F.col("print") != EMPTY).select("first_id", "print", F.explode(keys).alias("band"))
    heads = banded.groupBy("band").agg(F.min_by(F.struct("first_id", "print"), "first_id").alias("head"))
    pairs = (
        banded.join(heads, "band")
        .filter(F.col("head.first_id") < F.col("first_id"))
        .select("first_id", "print", F.col("head.first_id").alias("head_id"), F.col("head.print").alias("head_print"))
        .distinct()
    )
    links = pairs.filter(likenesses(F.col("print"), F.col("head_print")) >= min_likeness)
    groups = connected_components(links, "first_id", "head_id")
    members = marked.join(classes, "print").select("doc_id", "first_id")
    return members.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("label", "first_id").alias("class_id")
    )
