import math
import time

import numpy as np
import pytest

from innsight.llm import vector_search
from tests.llm.helpers import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def search(spark, rows, every=1, **options):
    vectors = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "rank", "score", "block", "group")
    found = {}
    for r in vector_search.nearest_vectors(vectors, vectors.filter(f"vec_id % {every} = 0"), **options).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    return {q: [ranks[i] for i in range(1, len(ranks) + 1)] for q, ranks in found.items()}


def exact(rows, query, k):
    def cosine(a, b):
        return math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(math.fsum(x * x for x in a) * math.fsum(y * y for y in b))

    own = dict(rows)[query]
    return sorted(((i, cosine(own, v)) for i, v in rows if i != query), key=lambda x: (-round(x[1], 12), x[0]))[:k]


@pytest.mark.parametrize("spread", ["even", "clustered"])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((3000, 32))
    if spread == "clustered":
        data = data[:40].repeat(75, axis=0) + 0.3 * data
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data.astype(np.float32))]
    found = search(spark, rows, every=60, block_rows=900, query_rows=20)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in exact(rows, q, 5)}) for q in range(0, 3000, 60))
    assert len(found) == 50 and hits >= 0.9 * 250
    best, score = found[0][0]
    assert score == pytest.approx(dict(exact(rows, 0, 3000))[best], abs=1e-12)


def test_equal_vectors_are_ordered_by_id(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(50)] + [(50, [3.0, 2.0, 1.0])]
    found = search(spark, rows, every=10, block_rows=7)
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in found[30]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in found[50]] == [0, 1, 2, 3, 4]


def test_unusable_vectors_and_few_candidates(spark):
    bad = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    found = search(spark, [*enumerate(bad), (10, [1.0, 0.0]), (11, [1.0, 1.0]), (12, [1.0, 1.0, 1.0])])
    assert {q: [i for i, _ in near] for q, near in found.items()} == {10: [11], 11: [10]}
    assert search(spark, [(1, None)]) == {}


def test_stopping_ratio_is_the_chi_square_quantile():
    draws = (np.random.default_rng(1).standard_normal((200_000, vector_search.PROJECTED)) ** 2).sum(axis=1)
    assert np.mean(draws < vector_search.stopping_ratio(0.9)) == pytest.approx(0.9, abs=0.005)


def test_many_queries_share_the_work_of_a_tree():
    data = np.random.default_rng(5).standard_normal((20_000, 32))
    tree = vector_search.ProjectedTree(np.arange(20_000), data)
    start = time.process_time()
    cosines, ids = tree.nearest(np.arange(2000), data[:2000], 3, vector_search.stopping_ratio(0.98))
    # One by one, these queries take half a minute.
    assert time.process_time() - start < 12
    units = data / np.sqrt((data * data).sum(axis=1))[:, None]
    alike = units[:100] @ units.T
    alike[np.arange(100), np.arange(100)] = -1
    assert np.mean(np.argsort(-alike, axis=1)[:, :3] == ids[:100]) >= 0.9
    assert np.all(np.diff(cosines, axis=1) <= 0)
