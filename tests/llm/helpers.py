"""Small inputs and checks shared by the tests of this folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, **columns) -> DataFrame:
    """Documents 0, 1, ... with these texts; other columns come as lists of the same length or stay null."""
    rows = [
        (i, t, *(columns[c][i] if c in columns else None for c in ("lang", "source")), len(t) if t is not None else None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """The same rows with extra columns whose names an operator might use for itself."""
    return df.withColumns({n: F.lit("extra") for n in names})


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out
