"""Each operator of this package run over a folder of tables.

Every job takes a SparkSession and the folder holding the tables as
`<name>.parquet`, and returns one row per document (or per query and
neighbour), with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (
    bpe,
    edit_fingerprint,
    language_id,
    lexical_search,
    license_scan,
    lm_score,
    mixing,
    ngram_join,
    quality,
    secret_scan,
    token_alignment,
    vector_links,
    vector_search,
)
from innsight.llm.sampling import bounded_sample, fold
from innsight.llm.succession import in_id_order
from innsight.tables import read_table

TRAINING_DOCUMENTS = 20_000
QUALITY_THRESHOLD = 0.3


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_plan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern matches, and all spans.

    The character models learn from at most TRAINING_DOCUMENTS documents.
    """
    docs = read_table(spark, tables_dir, "documents")
    samples = secret_scan.labelled_samples(bounded_sample(docs, "doc_id", TRAINING_DOCUMENTS))
    found = secret_scan.scan_secrets(docs, secret_scan.train_character_models(samples))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(_listed(patterns).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside fold 0 of doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(fold("doc_id") != 0)
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        (fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the tokens and of the decoded text.

    The tokenizer file is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    tokenizer = bpe.load_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents")
    done = docs.select("doc_id", bpe.round_trip(F.col("text"), tokenizer).alias("done"))
    return done.select(
        "doc_id",
        F.size("done.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("done.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("done.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and covered licence notices of every document."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    starts = F.col("phrases.start")
    named = F.col("phrases.label")
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("spans.label"))), ",").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside fold 0 of doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train_language_model(docs.filter(fold("doc_id") != 0))
    return docs.select("doc_id", language_id.language_of(F.col("text"), model).alias("found")).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike it is to that copy and to the next document.

    The edited copy ends in the first half of the next document (by doc_id) in place of its own second half.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, order = in_id_order(docs, "doc_id", ranges)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.lead("text").over(order), F.lit(1), half)
    )
    marked = rows.withColumn("edited", edited).select(
        "*",
        edit_fingerprint.fingerprints(F.col("text")).alias("fingerprint"),
        edit_fingerprint.fingerprints(F.col("edited")).alias("edited_fingerprint"),
    )
    slim = marked.select(
        "doc_id",
        "_range",
        "_closing",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
    )
    follows = slim.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).filter(~F.col("_closing"))
    return follows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        edit_fingerprint.likenesses(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        edit_fingerprint.likenesses(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by word frequencies and by byte contexts, learned outside fold 1 of doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lm_score.score_documents(docs, fold("doc_id") != 1).select(
        "doc_id",
        (fold("doc_id") == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_score").alias("base_score"),
        F.col("context_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents that every document belongs to."""
    return ngram_join.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector to others at a cosine of 0.9 or more, and the class that they form."""
    return vector_links.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document lie over each other, with links counted over all documents.

    The tokenizer files are in the folder that TOKENIZER_DIR names, unless another is given.
    """
    encoders = token_alignment.load_encoders(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return token_alignment.link_counts(read_table(spark, tables_dir, "documents"), *encoders)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return lexical_search.search_documents(docs, items, k=20)
