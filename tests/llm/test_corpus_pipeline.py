import random

import corpus_pipeline
from tests.llm.helpers import documents


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeinrstlo") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."


def test_decisions_of_all_stages_take_effect(spark, scratch):
    rng = random.Random(9)
    good = [sentence(rng, rng.randint(30, 90)) for _ in range(260)]
    junk = ["&&& ".join([sentence(rng, 1)] * 40) for _ in range(60)]
    # A made-up credential, and an exact and a near copy of the first text.
    good[5] += " token=0a1b2c3d4e5f60718293 "
    texts = good + junk + [good[0], good[0] + " more", None, ""]
    sources = [["a", "b", None][i % 3] for i in range(len(texts))]
    documents(spark, texts, source=sources).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 260)) for i in range(320) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        if name != "tokens":
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs.collect()
    kept = {r.doc_id for r in seen["quality"]}
    assert set(range(260)) <= kept and len(kept & set(range(260, 320))) <= 2
    assert {r.doc_id for r in seen["near_duplicates"]} == kept - {320, 321}
    masked = {r.doc_id: r for r in seen["secrets"]}
    assert "[SECRET]" in masked[5].text and masked[5].n_chars == len(masked[5].text) and masked[6].text == good[6]
    assert len(seen["mix"]) > 0 and len(seen["tokens"]) == len(seen["mix"])
    assert all(r.n_tokens == len(r.tokens) for r in seen["tokens"])
    assert corpus_pipeline.run(spark, scratch).count() == len(seen["tokens"])


def test_empty_tables(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
