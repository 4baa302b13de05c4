import random
import re

import numpy as np
import pytest

from innsight.llm import ngram_join
from tests.llm.helpers import by_id, documents, with_clashing_columns


def grams(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(texts):
    """Number of n-grams and smallest linked id of every text, by comparing all pairs."""
    sets = [grams(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def varied_texts(rng):
    """Families of copies with more and more changed words, texts around one shared passage, and odd ones."""
    vocabulary = ["w%d" % i for i in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [passage + " " + " ".join(rng.choice(vocabulary) for _ in range(k % 25)) for k in range(40)]
    texts += ["", None, "  \t", "one two", "One TWO", "one", "É b c d e f", "é b c d e f", "x " * 30_000, "x x x x x"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_against_all_pairs(spark, seed):
    texts = varied_texts(random.Random(seed))
    docs = with_clashing_columns(documents(spark, texts), "gram", "label", "node", "a", "n", "digest").repartition(5)
    found = by_id(ngram_join.near_duplicate_classes(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == expected(texts)


def test_long_texts_and_a_family_spread_around_its_first_text(spark):
    rng = random.Random(5)
    base = ["w%d" % rng.randrange(9999) for _ in range(6000)]
    texts = [" ".join(base[:n]) for n in (420, 500, 516, 517, 600, 640, 1020, 1035, 1290, 6000, 5000, 4790)]
    for changes in [*range(12), *[2] * 6, *[9] * 6, *[10] * 6]:
        words = base[2000:2400]
        for at in rng.sample(range(400), changes):
            words[at] = "new%d" % rng.randrange(9999)
        texts.append(" ".join(words))
    found = by_id(ngram_join.near_duplicate_classes(documents(spark, texts)))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == expected(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c d e f g", "a b c d e f g", "z"])
    rows = ngram_join.near_duplicate_classes(docs.unionByName(docs)).collect()
    assert sorted(map(tuple, rows)) == [(0, 3, 0)] * 2 + [(1, 3, 0)] * 2 + [(2, 1, 2)] * 2
    assert ngram_join.near_duplicate_classes(docs.limit(0)).count() == 0


def test_any_order_puts_a_shared_gram_into_both_prefixes():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 60)).astype(np.uint64))
        b = np.union1d(a[rng.random(len(a)) < 0.93], rng.integers(0, 1 << 63, 2).astype(np.uint64))
        order = ngram_join.GramOrder(rng.integers(0, 99, 1 << ngram_join.SLOT_BITS))
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            heads = [order.place(s)[: ngram_join.prefix_size(len(s))] for s in (a, b)]
            assert len(np.intersect1d(*heads))


def test_different_texts_under_one_id_stay(spark):
    docs = documents(spark, ["one two three four five six", "seven eight nine ten eleven"]).selectExpr("7L as doc_id", "text")
    kept = ngram_join.one_of_each_class(docs.unionAll(docs))
    assert sorted(r.text for r in kept.collect()) == ["one two three four five six", "seven eight nine ten eleven"]


def test_one_of_each_class_keeps_one_row_of_each(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = with_clashing_columns(documents(spark, [a, b, a.upper(), None, None, "", b]), "surplus", "label")
    docs = docs.unionAll(docs.filter("doc_id < 3")).unionAll(docs.filter("doc_id = 1").selectExpr("null", *docs.columns[1:]))
    kept = ngram_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None) == [0, 1, 3, 4, 5]
    assert kept.filter("doc_id is null").count() == 1
    assert ngram_join.one_of_each_class(docs.limit(0)).count() == 0


def test_members_of_one_class_are_not_dealt_to_each_other(spark):
    family = [(1, (i, 100 + i, 0), 1) for i in range(1, 21)]
    too_far = [(2, (i, 100 + i, 0), 1) for i in range(1, 21)]
    rows = [*family, (1, (50, 100, 0), 50), *too_far, (2, (60, 1000, 0), 60)]
    unsettled = spark.createDataFrame(rows, "gram long, text struct<doc_id: long, n: int, at: int>, label long")
    live, larger = ngram_join._to_meet(unsettled)
    assert sorted(r.text.doc_id for r in live.collect()) == [*range(1, 21), 50]
    dealt = sorted((r.gram, r.text.doc_id, r.other_place.n) for r in ngram_join._dealt(live, larger).collect())
    assert dealt == [(1, i, 100) for i in range(1, 21)]
