import random

import pytest
from pyspark.sql import functions as F

from innsight.llm.edit_fingerprint import EMPTY, fingerprint, fingerprints, likeness, near_copies
from innsight.llm.succession import in_id_order
from tests.llm.helpers import by_id, documents, with_clashing_columns

RANDOM = random.Random(6)


def words(n):
    return "".join(RANDOM.choice("abcdefghi  éß") for _ in range(n))


def edited(text, edits):
    chars = list(text)
    for _ in range(edits):
        i = RANDOM.randrange(len(chars))
        chars[i : i + RANDOM.randint(0, 1)] = [] if RANDOM.random() < 0.5 else [RANDOM.choice("xyz")]
    return "".join(chars)


def test_likeness_falls_with_the_number_of_edits():
    means = []
    for edits in (0, 5, 60, 800):
        texts = [words(3000) for _ in range(12)]
        means.append(sum(likeness(fingerprint(t), fingerprint(edited(t, edits))) for t in texts) / 12)
    assert means[0] == 1 and means[0] > means[1] > 0.75 and means[1] > means[2] > means[3]
    strangers = [likeness(fingerprint(words(2000)), fingerprint(words(2500))) for _ in range(20)]
    assert sum(strangers) / 20 < 0.15


def test_every_part_of_a_text_counts():
    for _ in range(20):
        text, other = words(3000), words(3000)
        for start in range(0, 3000, 300):
            changed = text[:start] + other[start : start + 300] + text[start + 300 :]
            assert likeness(fingerprint(text), fingerprint(changed)) < 0.99


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 50, 200_000])
def test_all_lengths(size):
    text = words(size)
    assert fingerprint(text) == fingerprint(text) != EMPTY
    for other in ("", "a", words(2 * size), text + "x"):
        value = likeness(fingerprint(text), fingerprint(other))
        assert 0 <= value <= 1 and value == likeness(fingerprint(other), fingerprint(text))


def test_near_copies(spark):
    originals = [words(1500) for _ in range(6)]
    texts = originals + [edited(originals[0], 3), originals[1], edited(originals[0], 4), "", None]
    docs = with_clashing_columns(documents(spark, texts), "print", "band", "label")
    found = by_id(near_copies(docs))
    assert [found[i].class_id for i in range(len(texts))] == [0, 1, 2, 3, 4, 5, 0, 1, 0, 9, 9]
    assert near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_successors(spark, buckets):
    ids = sorted(RANDOM.sample(range(-500, 5000), 60))
    rows = spark.createDataFrame([(i, str(i)) for i in RANDOM.sample(ids, 60)], "doc_id long, text string")
    ordered, window = in_id_order(rows.repartition(7), "doc_id", buckets)
    following = by_id(ordered.withColumn("next", F.lead("text").over(window)).filter("not _closing"))
    assert {i: following[i].next for i in ids} == {i: str(j) for i, j in zip(ids, ids[1:] + ids[:1])}
    nothing, _ = in_id_order(rows.limit(0), "doc_id", buckets)
    assert nothing.count() == 0


def test_null_text_is_an_empty_one(spark):
    rows = documents(spark, [None, ""]).select(fingerprints(F.col("text")).alias("f")).collect()
    assert [r.f for r in rows] == [EMPTY, EMPTY]
