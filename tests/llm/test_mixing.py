import re

import pytest
from pyspark.sql import functions as F

from innsight.llm import mixing
from tests.llm.helpers import by_id, documents, with_clashing_columns


def expected_targets(sizes, weights=(5, 2, 1), cap=3):
    """Share by weight, stop at the cap, share the excess again, until nothing is above."""
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] >= cap * sizes[s]]
        if not over:
            return full | share
        full |= {s: cap * sizes[s] for s in over}


@pytest.fixture(scope="module")
def mixed(spark):
    texts, sources = [], []
    for source, n, words in (("a", 30, 10), ("b", 400, 7), ("c", 90, 25), ("d", 3, 4), (None, 50, 3)):
        for i in range(n):
            texts.append(" ".join(["w"] * (1 + (i * 31) % (2 * words))))
            sources.append(source)
    texts += ["", None, " \t\n\x0b\x0c\r", "no break space"]
    sources += ["a", "e", "e", "b"]
    return documents(spark, texts, source=sources)


def test_targets_and_words_taken(mixed):
    plan = by_id(mixing.mix_plan(with_clashing_columns(mixed, "size", "position", "target", "copies")))
    sizes = {}
    for row in mixed.collect():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        assert plan[row.doc_id]["size"] == size
        sizes[row.source] = sizes.get(row.source, 0) + size
    for source, target in expected_targets(sizes).items():
        rows = [r for r in plan.values() if r.source == source]
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(target)
        longest = max(r["size"] for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= 2 * longest
        assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in rows)


def test_reruns_and_partitioning_do_not_matter(mixed):
    first = sorted((r.doc_id, r.copies) for r in mixing.mix_plan(mixed).collect())
    assert first == sorted((r.doc_id, r.copies) for r in mixing.mix_plan(mixed.repartition(7)).collect())


def test_documents_are_repeated_as_planned(mixed):
    plan = {r.doc_id: r.copies for r in mixing.mix_plan(mixed).collect()}
    out = mixing.mix_documents(mixed)
    assert out.columns == mixed.columns
    counts = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert counts == {k: n for k, n in plan.items() if n}


def test_rows_without_an_id_and_repeated_rows_are_mixed_as_planned(mixed):
    odd = mixed.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    odd = odd.unionAll(odd.filter("doc_id % 3 = 1")).unionAll(odd.filter("doc_id % 3 = 1"))
    plan = {(r.doc_id, r.source): r.n for r in mixing.mix_plan(odd).groupBy("doc_id", "source").agg(F.sum("copies").alias("n")).collect()}
    out = mixing.mix_documents(odd).groupBy("doc_id", "source").count().collect()
    assert {(r.doc_id, r.source): r["count"] for r in out} == {k: n for k, n in plan.items() if n}
    assert any(r.doc_id is None for r in out)


def test_empty_table_and_only_blank_texts(spark, mixed):
    assert mixing.mix_plan(mixed.limit(0)).count() == 0
    blank = mixing.mix_plan(documents(spark, ["", None], source=["a", None])).collect()
    assert [(r["size"], r.target, r.taken) for r in blank] == [(0, 0.0, 0)] * 2
