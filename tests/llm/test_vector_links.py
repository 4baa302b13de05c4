import numpy as np
import pytest

from innsight.llm import vector_links
from tests.llm.helpers import by_id, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def linked(spark, rows, **options):
    vectors = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "table", "bucket", "copies", "links", "digest")
    return {i: (r.n_links, r.component_id, r.kept) for i, r in by_id(vector_links.linked_vectors(vectors, **options), "vec_id").items()}


def exact(rows, least=0.9):
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    norms = np.sqrt((data * data).sum(axis=1))
    links = (data @ data.T / np.outer(norms, norms) >= least) & ~np.eye(len(ids), dtype=bool)
    first = ids.copy()
    for _ in ids:
        first = np.minimum(first, np.where(links, first, ids.max()).min(axis=1))
    return {int(i): (int(n), int(f), bool(i == f)) for i, n, f in zip(ids, links.sum(axis=1), first)}


def family(rng, size, noise):
    """Vectors around one random centre, `noise` away from it."""
    centre = rng.standard_normal(32)
    return centre + noise * rng.standard_normal((size, 32))


def numbered(*parts):
    return [(i * 3, [float(x) for x in v]) for i, v in enumerate(np.concatenate(parts).astype(np.float32))]


@pytest.mark.parametrize("block_rows", [1000, 40])
def test_equals_brute_force_on_tight_families(spark, block_rows):
    rng = np.random.default_rng(3)
    rows = numbered(rng.standard_normal((500, 32)), *(family(rng, n, 0.1) for n in (2, 5, 30, 150)))
    assert linked(spark, rows, block_rows=block_rows) == exact(rows)


def test_recall_near_the_threshold(spark):
    rng = np.random.default_rng(8)
    rows = numbered(rng.standard_normal((1000, 32)), *(family(rng, 8, 0.32) for _ in range(60)))
    found, wanted = linked(spark, rows), exact(rows)
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    assert sum(n for n, _, _ in found.values()) >= 0.97 * sum(n for n, _, _ in wanted.values()) > 500


def test_copies_count_and_share_the_smallest_id(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(50, 0, -1)] + [(60, [2.0, 4.0, 6.1]), (61, [-1.0, 0.0, 0.0])]
    found = linked(spark, rows)
    assert found[1] == (50, 1, True) and found[60] == (50, 1, False) and found[61] == (0, 61, True)
    assert all(found[i] == (50, 1, False) for i in range(2, 51))


def test_a_cosine_of_exactly_the_threshold_links(spark):
    # The second vector has length 10, so their cosine is 9 / 10.
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0]), (3, [8.9, 3.0, 3.0, 1.0])]
    assert [n for n, _, _ in linked(spark, rows, recall=0.999999).values()] == [1, 2, 1]


def test_unusable_vectors_link_with_nothing(spark):
    bad = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    found = linked(spark, [*enumerate(bad), (10, [1.0, 0.0]), (11, [1.0, 0.0, 0.0])])
    assert found == {i: (0, i, True) for i in [*range(6), 10, 11]}
    assert linked(spark, []) == {}


def test_tables_keep_recall_at_every_size():
    for rows in (10, 10_000, 10**9):
        projections, tables = vector_links.tables_for(rows, 0.9, 0.99)
        near = vector_links.meeting_chance(0.2**0.5) ** projections
        assert 1 - (1 - near) ** tables >= 0.99
