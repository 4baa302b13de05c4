"""Finding secrets in texts: fixed patterns, and random-looking strings by character statistics.

Three patterns find assigned secrets, access keys and long hex strings. A
fourth kind, `random`, comes from two first-order Markov models of
characters: one trained on strings known to be random secrets, one on
ordinary words and identifiers. A long token outside the pattern matches is
reported when the log-likelihood ratio of the two models speaks clearly for
a random string.

Training counts character pairs in Spark tasks and sums them per pair, so
the driver only sees 2 x 128 x 128 counts, whatever the size of the samples.

Defined results for odd rows: a null text has no spans, like an empty one;
repeated rows are scanned one by one. Without samples of a label its model
is uniform.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
WORDS = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

SYMBOLS = 128
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match long enough to count, in order; kind indexes KINDS."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """(sample, is_secret) from texts: strings the patterns find, and each text's other words, one row per text."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                kept, end = [], 0
                for start, kind, stop in pattern_spans(text):
                    if kind == 0:
                        rows.append((ASSIGN.match(text, start)[1], True))
                    elif kind == 1 or start >= end:
                        rows.append((text[start:stop], True))
                    kept.append(text[end:start])
                    end = max(end, stop)
                kept.append(text[end:])
                rows.append((" ".join(WORDS.findall(" ".join(kept))), False))
            yield pd.DataFrame(rows, columns=["sample", "is_secret"])

    return docs.select("text").filter("text is not null").mapInPandas(extract, "sample string, is_secret boolean")


def train_character_models(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character pair, from labelled samples.

    `samples` has sample (text; words parted by spaces) and is_secret. Pairs
    with a space or a character outside ASCII do not count. Smoothing adds one
    to the count of every pair.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, SYMBOLS * SYMBOLS), dtype=np.int64)
        for batch in batches:
            for label in (0, 1):
                joined = " ".join(batch["sample"][batch["is_secret"] == bool(label)])
                codes = np.frombuffer(joined.encode("ascii", "replace"), dtype=np.uint8).astype(np.int32)
                totals[label] += np.bincount(codes[:-1] * SYMBOLS + codes[1:], minlength=SYMBOLS * SYMBOLS)
        for label in (0, 1):
            pairs = np.flatnonzero(totals[label])
            yield pd.DataFrame({"label": label, "pair": pairs, "n": totals[label][pairs]})

    clean = samples.select("sample", "is_secret").dropna()
    counted = clean.mapInPandas(count, "label int, pair int, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, SYMBOLS * SYMBOLS))
    for label, pair, n in counted.collect():
        counts[label, pair] = n
    counts = counts.reshape(2, SYMBOLS, SYMBOLS)
    counts[:, ord(" "), :] = 0
    counts[:, :, ord(" ")] = 0
    smooth = counts + 1
    logs = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return logs[1] - logs[0]


def _find_spans(text: str | None, ratios: list[list[float]], evidence: float) -> list[tuple[int, int, int]]:
    if not text:
        return []
    spans = pattern_spans(text)
    covered, extra = iter([*spans, (len(text), 0, len(text))]), []
    start, _, end = next(covered)
    for m in TOKEN.finditer(text):
        while end <= m.start() and start < len(text):
            start, _, end = next(covered)
        token = m[0]
        if start < m.end() or token.isdigit():
            continue
        codes = token.encode()
        if sum(ratios[a][b] for a, b in zip(codes, codes[1:])) >= evidence:
            extra.append((m.start(), 3, m.end()))
    return sorted(spans + extra) if extra else spans


def secret_spans(text: Column, ratios: np.ndarray, evidence: float = 10.0) -> Column:
    """Column of spans (kind, start, end in code points, end exclusive) of the secrets in a text column.

    `evidence` is the log-likelihood ratio from which a token is called random.
    Tokens that touch a pattern match or hold digits only are not judged.
    """
    table = ratios.tolist()

    def scan(texts: pa.Array) -> pa.Array:
        found = [
            [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in _find_spans(t.as_py(), table, evidence)] for t in texts
        ]
        return pa.array(found, type=SPAN_ARROW)

    return F.arrow_udf(scan, SPAN_TYPE)(text)


def redacted(text: Column, ratios: np.ndarray, evidence: float = 10.0, mask: str = "[SECRET]") -> Column:
    """The text column with every secret replaced by `mask`; overlapping secrets become one mask."""
    table = ratios.tolist()

    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            source = value.as_py()
            parts, end = [], 0
            for start, _, stop in _find_spans(source, table, evidence):
                if start >= end:
                    parts += [source[end:start], mask]
                end = max(end, stop)
            out.append("".join([*parts, source[end:]]) if parts else source)
        return pa.array(out, type=pa.string())

    return F.arrow_udf(redact, "string")(text)


def scan_secrets(docs: DataFrame, ratios: np.ndarray, evidence: float = 10.0) -> DataFrame:
    """doc_id and the spans of all secrets in its text, by start, then kind in the order of KINDS."""
    return docs.select("doc_id", secret_spans(F.col("text"), ratios, evidence).alias("spans"))
