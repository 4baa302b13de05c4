"""Log probability of texts under two models learned from a corpus.

The context model predicts each byte from the ORDER bytes before it, by partial
matching: a context that has not seen the byte escapes to the next shorter
one, with the number of different bytes seen as the estimate for the escape,
and bytes the longer context has seen are excluded there. Texts start and end
with the byte 0xFF, which UTF-8 never uses.

The word model scores with word frequencies.

Both tables grow with the corpus, so they never meet a task whole: documents
are grouped in blocks, and each block fetches just its own words, and its own
bytes in context. The latter are many, so a block asks for them in sorted runs,
one for each group of contexts, and gets back nothing but the numbers, in the
same order.

Defined results for odd rows: a null text is an empty one, which has only the
end token; repeated rows count and are scored one by one; without training
texts every byte has probability 1/256 and every word the same probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_dir, ship_by_value

ship_by_value(__name__)

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
END = b"\xff"
BYTES = 256
ORDER = 5
MOST_GRAMS = 2_000_000
GROUP_GRAMS = 100_000
ASKED_AT_ONCE = 20_000_000
MOST_WORDS = 300_000
BLOCK_TOKENS = 2_000_000
SCORED_AT_ONCE = 1 << 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token."""
    return [*WORD.findall((text or "").encode().lower()), END]


# Bytes in context


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, each with the ORDER bytes before it as one number; and where each text starts."""
    parts = [END * ORDER + (t or "").encode() + END for t in texts]
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    grams = np.zeros(len(data) - ORDER, dtype=np.int64)
    for k in range(ORDER + 1):
        grams = (grams << 8) | data[k : len(grams) + k]
    # The start bytes of a text do not follow on the text before it.
    starts = np.cumsum(sizes) - sizes
    own = np.ones(len(grams), dtype=bool)
    own[(starts[1:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return grams[own], starts - ORDER * np.arange(len(starts))


def _slices(texts: list[str | None]) -> Iterator[list[int]]:
    """Indexes of texts in runs of about SCORED_AT_ONCE characters."""
    run, size = [], 0
    for i, text in enumerate(texts):
        run.append(i)
        size += len(text or "")
        if size >= SCORED_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams, in order, and their summed counts."""
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def gram_counts(texts: DataFrame) -> DataFrame:
    """(gram, n): how often each byte follows each ORDER bytes in the rows that are `taught`; 0 for what only others hold."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, counts, added = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            for taught, part in batch.groupby("taught"):
                values = part["text"].tolist()
                for run in _slices(values):
                    seen, n = np.unique(_grams([values[i] for i in run])[0], return_counts=True)
                    grams.append(seen)
                    counts.append(n * int(taught))
                    added += len(seen)
                    # Summing sorts all grams held, so it waits until enough have come.
                    if added >= MOST_GRAMS // 4:
                        held, n = _summed(grams, counts)
                        if len(held) >= MOST_GRAMS:
                            yield pd.DataFrame({"gram": held, "n": n})
                            held, n = held[:0], n[:0]
                        grams, counts, added = [held], [n], 0
        held, n = _summed(grams, counts)
        yield pd.DataFrame({"gram": held, "n": n})

    return texts.select("text", "taught").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _in_context(grams: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each gram the sum of `values` over all grams with the same context."""
    at = np.unique(grams >> 8, return_inverse=True)[1]
    return np.bincount(at, values)[at]


def _mass(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of a byte seen n times in a context, or else what the escape leaves of its probability in the shorter one."""
    return np.where(kinds > 0, np.where(n > 0, n, kinds * shorter) / np.maximum(total + kinds, 1), shorter)


def gram_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each gram after the others.

    `grams` are distinct, in order, and hold all that share their last two
    context bytes with one of them. `pairs` counts each byte after each single one.
    """
    levels = [(np.arange(BYTES), pairs.reshape(BYTES, BYTES).sum(axis=0)), (np.arange(BYTES**2), pairs)]
    for order in range(2, ORDER):
        levels.append(_summed([grams & ((1 << 8 * (order + 1)) - 1)], [counts]))
    levels.append((grams, counts))
    n = levels[0][1]
    shorter = np.full(BYTES, 1 / max(BYTES - np.count_nonzero(n), 1))
    total, kinds = _in_context(*levels[0]), _in_context(levels[0][0], n > 0)
    for order, (longer, longer_n) in enumerate(levels[1:], 1):
        below, n = levels[order - 1]
        at = np.searchsorted(below, longer & ((1 << 8 * order) - 1))
        seen = longer_n > 0
        left, left_kinds = total[at] - _in_context(longer, n[at] * seen), kinds[at] - _in_context(longer, seen)
        shorter = _mass(n[at], left, left_kinds, shorter[at])
        total, kinds = _in_context(longer, longer_n), _in_context(longer, seen)
    return _mass(counts, total, kinds, shorter)


def _ending_group(ending, groups: int):
    """Group of a gram by its last two context bytes, as a number or a column. Grams with the same ending share their shorter contexts."""
    return ending * 40503 % BYTES**2 % groups


def _own_grams(texts: list[str | None], groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the texts, sorted by group and then by number, and where each group begins."""
    # With counts, np.unique sorts, which is much faster here than the hash table it uses without.
    parts = [np.unique(_grams([texts[i] for i in run])[0], return_counts=True)[0] for run in _slices(texts)]
    own = np.unique(np.concatenate([np.empty(0, np.int64), *parts]), return_counts=True)[0]
    # There are at most 2^16 groups; short numbers are sorted faster.
    group = _ending_group((own >> 8) & (BYTES**2 - 1), groups).astype(np.uint16)
    order = np.argsort(group, kind="stable")
    return own[order], np.searchsorted(group[order], np.arange(groups + 1))


def gram_logs(counts: DataFrame, blocked: DataFrame) -> tuple[int, DataFrame]:
    """The number of groups, and (block, group, logs): log10 probabilities of a block's own grams of a group, packed as 4-byte floats.

    They are in the order of `_own_grams`. `counts` holds all grams of the
    texts in `blocked`; it is read more than once and should be stored.
    """
    pairs = np.zeros(BYTES**2, dtype=np.int64)
    for pair, n in counts.groupBy(F.col("gram").bitwiseAND(F.lit(BYTES**2 - 1)).alias("pair")).agg(F.sum("n")).collect():
        pairs[pair] = n
    groups = min(counts.count() // GROUP_GRAMS + 1, BYTES**2)
    # A corpus asks for its common grams again in every block, so a group is copied once it is asked for very often.
    shares = int(pairs.sum()) // (ASKED_AT_ONCE * groups) + 1

    def ask(texts: pa.Table) -> pa.Table:
        grams, begins = _own_grams(texts["text"].to_pylist(), groups)
        asked = np.flatnonzero(np.diff(begins))
        block = texts["block"][0].as_py()
        return pa.table(
            {
                "block": pa.array(np.full(len(asked), block, np.int64)),
                "group": pa.array(asked),
                "share": pa.array(np.full(len(asked), block % shares, np.int64)),
                "grams": pa.array([grams[begins[g] : begins[g + 1]].tobytes() for g in asked], pa.binary()),
            }
        )

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        grams, n = _summed([rows["gram"].to_numpy()], [rows["n"].to_numpy()])
        logs = np.log10(gram_probabilities(grams, n, pairs)).astype(np.float32)
        found = [logs[np.searchsorted(grams, np.frombuffer(a.as_buffer(), np.int64))].tobytes() for a in asked["grams"]]
        return asked.select(["block", "group"]).append_column("logs", pa.array(found, pa.binary()))

    ending = F.shiftright("gram", 8).bitwiseAND(F.lit(BYTES**2 - 1))
    held = counts.select("gram", "n", _ending_group(ending, groups).alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"))
    asked = blocked.groupBy("block").applyInArrow(ask, "block long, group long, share long, grams binary")
    keys = ["group", "share"]
    return groups, held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(answer, "block long, group long, logs binary")


def _places(grams: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index in `grams` (distinct, in order) of each of `wanted`, all of which are there.

    A table by hash answers for most; those whose slot another gram took are searched for.
    """
    bits = len(grams).bit_length() + 2

    def slot(values: np.ndarray) -> np.ndarray:
        return ((values.view(np.uint64) * SPREAD) >> np.uint64(64 - bits)).view(np.int64)

    table = np.zeros(1 << bits, dtype=np.int32)
    table[slot(grams)] = np.arange(len(grams), dtype=np.int32)
    at = table[slot(wanted)]
    missed = np.flatnonzero(grams[at] != wanted)
    at[missed] = np.searchsorted(grams, wanted[missed])
    return at


def _context_scores(texts: list[str | None], groups: int, answers: pa.Table) -> np.ndarray:
    """Log10 probability of each text, its end included, from the logs of all grams of the texts."""
    grams = _own_grams(texts, groups)[0]
    packed = answers.sort_by("group")["logs"].to_pylist()
    order = np.argsort(grams)
    grams, logs = grams[order], np.frombuffer(b"".join(packed), np.float32)[order].astype(np.float64)
    out = np.empty(len(texts))
    for run in _slices(texts):
        own, starts = _grams([texts[i] for i in run])
        out[run] = np.add.reduceat(logs[_places(grams, own)], starts)
    return out


# Word frequencies


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the column `text`, end tokens included. Tasks sum their own words first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                if len(counts) >= MOST_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document by both models, learned from the documents for which `training` holds.

    `docs` has doc_id and text. Returns doc_id, n_tokens (words and the end),
    n_known (tokens seen in training), train_tokens, word_score (log10
    probability by word frequencies, half a count added to each) and
    context_score (log10 probability by the context model).
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select("text", F.coalesce(training, F.lit(False)).alias("taught"))
    held = gram_counts(marked).checkpoint()
    counts = word_counts(docs.filter(training)).checkpoint()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    blocks = total // BLOCK_TOKENS + 1
    blocked = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")).repartition("block")

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[int, set] = {}
        held = 0
        for batch in batches:
            for block, text in zip(batch["block"], batch["text"]):
                own = words.setdefault(block, set())
                held -= len(own)
                own.update(words_of(text))
                held += len(own)
            if held >= MOST_WORDS:
                yield from (pd.DataFrame({"block": b, "word": list(w)}) for b, w in words.items())
                words, held = {}, 0
        yield from (pd.DataFrame({"block": b, "word": list(w)}) for b, w in words.items())

    wanted = blocked.mapInPandas(vocabulary, "block long, word binary")
    groups, logs = gram_logs(held, blocked)
    nothing = {"word": "binary", "n": "long", "group": "long", "logs": "binary"}

    def filled(rows: DataFrame) -> DataFrame:
        return rows.select("block", *[c if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in nothing.items()])

    known = filled(wanted.join(counts, "word")).unionAll(filled(logs))
    unseen, scale = np.log10(0.5), np.log10(total + 0.5 * (kinds + 1))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        words, answers = known.filter(known["word"].is_valid()), known.filter(known["logs"].is_valid())
        logs = dict(zip(words["word"].to_pylist(), np.log10(words["n"].to_numpy() + 0.5).tolist()))
        values = texts["text"].to_pylist()
        sizes, hits, sums = [], [], []
        for text in values:
            tokens = words_of(text)
            found = [log for log in map(logs.get, tokens) if log is not None]
            sizes.append(len(tokens))
            hits.append(len(found))
            sums.append(sum(found) + (len(tokens) - len(found)) * unseen - len(tokens) * scale)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(hits, pa.int64()),
                "train_tokens": pa.array([total] * len(values), pa.int64()),
                "word_score": pa.array(sums, pa.float64()),
                "context_score": pa.array(_context_scores(values, groups, answers), pa.float64()),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, word_score double, context_score double"
    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)
