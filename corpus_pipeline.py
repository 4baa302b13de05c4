"""From raw documents to token numbers for training, in five stages.

1. quality: documents that the quality model rejects go.
2. near_duplicates: of each class of near-duplicate documents, the one with the smallest id stays.
3. secrets: secrets in the texts are masked.
4. mix: documents are repeated or left out so that sources have their target weights.
5. tokens: texts become token numbers.

Every stage takes (spark, docs, tables_dir), where `docs` has the columns of
the `documents` table and `tables_dir` holds the other tables as
`<name>.parquet`. All but the last return those columns again; the last
returns doc_id, source, n_tokens and tokens.

Defined results for odd rows: a null text counts as an empty one for its
quality score and as a class of its own among near-duplicates; it stays null
until the last stage, which gives it no tokens. An empty table stays empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import bpe, mixing, ngram_join, quality, secret_scan
from innsight.llm.jobs import QUALITY_THRESHOLD, TRAINING_DOCUMENTS
from innsight.llm.sampling import bounded_sample
from innsight.session import checkpoint_dir
from innsight.tables import read_table

TEXTS_AT_ONCE = 500


def _send_few_texts_at_once(spark: SparkSession) -> None:
    """Send at most TEXTS_AT_ONCE rows at once to Python functions, from now on in this session.

    A task holds each batch of whole texts on both sides, in memory beside
    Spark's own. A stage is computed when its result is written, after its
    function has returned, so the setting has to stay.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    spark.conf.set(name, str(min(now, TEXTS_AT_ONCE) if now > 0 else TEXTS_AT_ONCE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    _send_few_texts_at_once(spark)
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    return ngram_join.one_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths counted anew."""
    _send_few_texts_at_once(spark)
    samples = secret_scan.labelled_samples(bounded_sample(docs, "doc_id", TRAINING_DOCUMENTS))
    ratios = secret_scan.train_character_models(samples)
    masked = docs.withColumn("text", secret_scan.redacted(F.col("text"), ratios))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the mix of sources, each as often as the mix takes it."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token numbers of every document, by the tokenizer file in the folder that TOKENIZER_DIR names."""
    _send_few_texts_at_once(spark)
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = docs.select("doc_id", "source", bpe.encoded(F.col("text"), tokenizer).alias("tokens"))
    return tokens.select("doc_id", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage but the last is written as Parquet to a new folder beside the
    session's checkpoints and read again by the next one.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
