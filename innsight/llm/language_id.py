"""Language of a text, by kernel ridge regression over the character n-grams it contains.

Two texts are alike by the share of n-grams of one, two and three characters
that both contain (a blended spectrum kernel on presence, normalised). The
kernel is approximated from landmarks: a few texts per language. A ridge
regression per language, one against the rest, is solved on the kernel
values between a bounded sample of texts and the landmarks. Scoring marks
which landmark n-grams each whole text contains and multiplies the marks of
a block of texts with the landmark matrix.

Characters fall into 64 classes: the letters a to z, 37 classes of other
letters by code point, and everything else as one gap.

Training looks at up to `per_language` texts for each language, chosen by a
hash of their id, `landmarks` of them as landmarks. The Spark driver gets the
landmarks' n-grams and one kernel row per training text.

Defined results for odd rows: a text that is null or has no letter is `und`
with score 0; without any training text, so is every text. Languages with
equal scores are decided for the first by name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import ship_by_value

ship_by_value(__name__)

CLASSES = 64
SIZES = CLASSES + CLASSES**2 + CLASSES**3
UNKNOWN = "und"
BLOCK = 128
CLASS_OF = np.array(
    [0 if not chr(c).isalpha() else (c - 96 if 97 <= c < 123 else 27 + c % 37) for c in range(1 << 16)], dtype=np.int32
)


def ngrams(text: str) -> np.ndarray:
    """Numbers of the n-grams of one to three character classes at every place of a text, with repeats."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    c = np.concatenate([[0], CLASS_OF[np.minimum(points, len(CLASS_OF) - 1)], [0]]).astype(np.int32)
    two = c[:-1] * CLASSES + c[1:]
    three = two[:-1] * CLASSES + c[2:]
    return np.concatenate([c, two + CLASSES, three + (CLASSES + CLASSES**2)])


def has_letter(text: str | None) -> bool:
    return bool(text) and (any(map(str.isalpha, text[:100])) or any(map(str.isalpha, text)))


@dataclass
class LanguageModel:
    """`column` maps an n-gram to its column (0: in no landmark); `landmarks` has a normalised column per landmark."""

    column: np.ndarray
    landmarks: np.ndarray
    languages: list[str]
    weights: np.ndarray

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Kernel values between texts and landmarks, one row per text."""
        marks = np.zeros((len(texts), len(self.landmarks)), dtype=np.float32)
        for row, text in zip(marks, texts):
            row[self.column[ngrams(text)]] = 1
        marks[:, 0] = 0
        norms = np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
        return (marks @ self.landmarks) / norms

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if self.languages and has_letter(text)]
        for start in range(0, len(known), BLOCK):
            rows = known[start : start + BLOCK]
            values = self.kernel([texts[i] for i in rows]) @ self.weights
            best = values.argmax(axis=1)
            scores[rows] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
            for i, b in zip(rows, best):
                names[i] = self.languages[b]
        return names, scores


def landmark_matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Column of every n-gram (0 for those in no landmark), and the normalised landmark matrix."""
    grams = np.unique(np.concatenate(sets)) if sets else np.empty(0, dtype=np.int64)
    column = np.zeros(SIZES, dtype=np.int32)
    column[grams] = np.arange(1, len(grams) + 1)
    matrix = np.zeros((len(grams) + 1, len(sets)), dtype=np.float32)
    for i, s in enumerate(sets):
        matrix[column[s], i] = 1 / np.sqrt(max(len(s), 1))
    return column, matrix


def train_language_model(docs: DataFrame, per_language: int = 500, landmarks: int = 24, ridge: float = 1e-2) -> LanguageModel:
    """Fit the model on documents with doc_id, text and lang; rows without a language or a letter teach nothing."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("_id"), "_id")
    keys = (
        docs.filter("lang is not null and text is not null")
        .select(F.col("doc_id").alias("_id"), "lang")
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= per_language)
        .withColumnRenamed("lang", "_lang")
    )
    chosen = docs.select("doc_id", "text").join(F.broadcast(keys), F.col("doc_id") == F.col("_id"))

    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(ngrams(t.as_py())) for t in texts], type=pa.list_(pa.int32()))

    marks = (
        chosen.filter(F.col("_rank") <= landmarks)
        .select("_lang", "_rank", F.arrow_udf(grams, "array<int>")("text").alias("grams"))
        .toPandas()
        .sort_values(["_lang", "_rank"])
    )
    column, matrix = landmark_matrix([np.asarray(g) for g in marks["grams"]])
    model = LanguageModel(column, matrix, [], np.empty((matrix.shape[1], 0)))

    def kernel_rows(texts: pa.Array) -> pa.Array:
        values = [t.as_py() for t in texts]
        rows = [model.kernel(values[i : i + BLOCK]) for i in range(0, len(values), BLOCK)]
        return pa.array([r for block in rows for r in block], type=pa.list_(pa.float32()))

    sample = chosen.select("_lang", "_rank", F.arrow_udf(kernel_rows, "array<float>")("text").alias("k")).toPandas()
    sample = sample.sort_values(["_lang", "_rank"])
    languages = sorted(sample["_lang"].unique())
    if languages:
        k = np.array(sample["k"].tolist(), dtype=float)
        targets = np.where(sample["_lang"].to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
        among = model.landmarks.T.astype(float) @ model.landmarks
        left = k.T @ k + ridge * len(k) * among + 1e-6 * np.eye(len(among))
        model.languages, model.weights = languages, np.linalg.solve(left, k.T @ targets)
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """Column of struct<lang, score> for a text column."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict([t.as_py() for t in texts])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    return F.arrow_udf(predict, "struct<lang:string,score:double>")(text)
