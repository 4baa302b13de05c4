import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm import lm_score
from tests.llm.helpers import by_id, documents, with_clashing_columns

TEXTS = ["The cat sat on the mat", "the dog sat", None, "", "a cat\tand\na dog É", "unseen words here", "the the the " * 2000]


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["<end>"]


def byte_probability(counts, context, byte, excluded=frozenset()):
    """Partial matching as defined: escape to the shorter context, leaving out the bytes already seen."""
    if context is None:
        return 1 / (256 - len(excluded))
    seen = {b: n for b, n in counts[context].items() if b not in excluded}
    shorter = context[1:] if context else None
    if not seen:
        return byte_probability(counts, shorter, byte, excluded)
    total, kinds = sum(seen.values()), len(seen)
    if byte in seen:
        return seen[byte] / (total + kinds)
    return kinds / (total + kinds) * byte_probability(counts, shorter, byte, excluded | set(seen))


def framed(text):
    return b"\xff" * 5 + (text or "").encode() + b"\xff"


@pytest.fixture(scope="module")
def scored(spark):
    docs = with_clashing_columns(documents(spark, TEXTS), "block", "word", "n")
    return by_id(lm_score.score_documents(docs, F.col("doc_id") != 5))


def test_word_scores(scored):
    counts = Counter(t for i, text in enumerate(TEXTS) if i != 5 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    for i, text in enumerate(TEXTS):
        own = tokens(text)
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert scored[i].word_score == pytest.approx(score)
        assert scored[i].n_tokens == len(own) and scored[i].train_tokens == total
        assert scored[i].n_known == sum(t in counts for t in own)


def test_context_scores(scored):
    counts = defaultdict(Counter)
    for i, text in enumerate(TEXTS):
        data = framed(text)
        for at in range(5, len(data) if i != 5 else 0):
            for order in range(6):
                counts[data[at - order : at]][data[at]] += 1
    for i in (0, 1, 2, 3, 4, 5):
        data = framed(TEXTS[i])
        score = sum(math.log10(byte_probability(counts, data[at - 5 : at], data[at])) for at in range(5, len(data)))
        assert scored[i].context_score == pytest.approx(score, rel=1e-4)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    contexts = np.unique(rng.integers(0, 6, (300, 5)) @ (1 << 8 * np.arange(5)))
    grams = ((contexts[:, None] << 8) | np.arange(256)).ravel()
    counts = rng.integers(1, 50, len(grams)) * (rng.random(len(grams)) < 0.02)
    pairs = np.bincount(grams & 0xFFFF, counts, 1 << 16).astype(np.int64)
    assert np.allclose(lm_score.gram_probabilities(grams, counts, pairs).reshape(-1, 256).sum(axis=1), 1)


def test_texts_like_the_corpus_score_better(spark):
    rng = random.Random(1)
    words = "hotel room night guest booking price breakfast terrace".split()
    texts = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(80)]
    docs = documents(spark, [*texts, "guest room price night", "qzxv kjwq vvzx pqqg jjk"])
    scores = by_id(lm_score.score_documents(docs, F.col("doc_id") < 80))
    assert scores[80].context_score > scores[81].context_score + 15


def test_without_training_texts_and_empty_table(spark):
    docs = documents(spark, ["ab", None])
    rows = by_id(lm_score.score_documents(docs, F.lit(False)))
    assert rows[0].context_score == pytest.approx(3 * math.log10(1 / 256), rel=1e-5)
    assert rows[1].word_score == pytest.approx(0) and rows[0].train_tokens == 0
    assert lm_score.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_groups_and_blocks_do_not_change_scores(spark, scored, monkeypatch):
    monkeypatch.setattr(lm_score, "GROUP_GRAMS", 9)
    monkeypatch.setattr(lm_score, "ASKED_AT_ONCE", 300)
    monkeypatch.setattr(lm_score, "BLOCK_TOKENS", 1500)
    again = by_id(lm_score.score_documents(documents(spark, TEXTS), F.col("doc_id") != 5))
    assert {i: r.context_score for i, r in again.items()} == pytest.approx({i: r.context_score for i, r in scored.items()})
    assert {i: r.word_score for i, r in again.items()} == pytest.approx({i: r.word_score for i, r in scored.items()})


def test_every_gram_is_found_in_its_place():
    rng = np.random.default_rng(3)
    grams = np.unique(rng.integers(0, 1 << 48, 5000))
    wanted = rng.integers(0, len(grams), 20_000)
    assert (lm_score._places(grams, grams[wanted]) == wanted).all()
    assert len(lm_score._places(grams[:0], grams[:0])) == 0


def test_counts_do_not_depend_on_how_many_grams_a_task_holds(spark, monkeypatch):
    texts = documents(spark, TEXTS).withColumn("taught", F.col("doc_id") != 5)
    monkeypatch.setattr(lm_score, "SCORED_AT_ONCE", 10)
    expected = {r.gram: r.n for r in lm_score.gram_counts(texts).collect()}
    for most in (8, 40, 120):
        monkeypatch.setattr(lm_score, "MOST_GRAMS", most)
        assert {r.gram: r.n for r in lm_score.gram_counts(texts).collect()} == expected
