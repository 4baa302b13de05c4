import math
import random
import re

import numpy as np

from innsight.llm import lexical_search
from tests.llm.helpers import documents, with_clashing_columns

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
    return re.findall(TERM, lower)


def brute_force(texts, items, k):
    docs = [terms(t) for t in texts]
    holders, length = sum(map(bool, docs)), sum(map(len, docs))
    out = {}
    for item_id, text in items:
        scores = []
        for doc_id, own in enumerate(docs):
            score = 0
            for term in terms(text):
                if term in own:
                    n = sum(term in d for d in docs)
                    slack = 100 - 25 + (25 * len(own) * holders) // length
                    weight = math.floor(1000 * math.log((2 * holders + 2) / (2 * n + 1)))
                    score += weight * ((1000000000 * own.count(term)) // (1000 * own.count(term) + 12 * slack))
            if score > 0:
                scores.append((-score, doc_id))
        out[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return {i: found for i, found in out.items() if found}


def search(spark, texts, items, k=3):
    docs = with_clashing_columns(documents(spark, texts).repartition(3), "rank", "score", "item_id")
    found = {}
    for r in lexical_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k).collect():
        found.setdefault(r.item_id, {})[r["rank"]] = (r.doc_id, r.score)
    return {i: [ranks[n] for n in range(1, len(ranks) + 1)] for i, ranks in found.items()}


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)] + ["Ärger", "ärger", "X2", "x2"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)] + [None, "", "...", "w1-W1_w1"]
    texts += texts[:20]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)]
    monkeypatch.setattr(lexical_search, "MOST_CELLS", 60)
    assert search(spark, texts, items, k=7) == brute_force(texts, items, 7)


def test_ties_go_to_the_smallest_id(spark):
    found = search(spark, ["other words"] + ["same words here"] * 30, [(5, "same")])
    assert [doc_id for doc_id, _ in found[5]] == [1, 2, 3] and len({score for _, score in found[5]}) == 1


def test_odd_rows(spark):
    items = [(1, None), (2, ""), (3, "unknown"), (None, "word"), (4, "word"), (4, "word"), (5, "word Word")]
    found = search(spark, ["a word", None], items)
    assert set(found) == {4, 5} and found[5][0][1] == 2 * found[4][0][1]
    assert search(spark, [], [(1, "word")]) == {} and search(spark, ["a word"], []) == {}


def test_tiles_add_up_and_stay_exact():
    weights = np.array([[lexical_search.WEIGHT_BOUND * 3 + 7, 5, 0], [1, lexical_search.WEIGHT_BOUND, 2]])
    total = np.zeros_like(weights)
    for columns, part in lexical_search.exact_tiles(weights):
        assert (part.sum(axis=1) * lexical_search.IMPACT_BOUND < 2**53).all()
        total[:, columns] += part.astype(np.int64)
    assert (total == weights).all()
