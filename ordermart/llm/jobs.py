"""The corpus jobs as functions of (spark, folder), where folder holds the input tables as <name>.parquet.

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    decontamination,
    importance_sampling,
    language_id,
    license_scan,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    source_divergence as divergence,
    tokens,
    toxicity,
    vector_search,
)
from ordermart.llm.tables import id_bucket


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the plain patterns, their digest, and all spans."""
    docs = _table(spark, folder, "documents")
    return secret_scan.summary(secret_scan.scan(spark, docs, secret_scan.fit_on(docs)))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1024 tokens."""
    return tokens.count_tokens(spark, _table(spark, folder, "documents"), tokenizer_file(), limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into as few sequences of 1024 tokens as possible."""
    return packing.packed_documents(spark, _table(spark, folder, "documents"), tokenizer_file(), 1024, end_id=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their score and place."""
    return decontamination.find_test_items(
        spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    return simhash.near_duplicates(spark, _table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(id_bucket("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit_on(docs, id_bucket("doc_id", 4) != 2)
    labelled = language_id.identify(spark, docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_names(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named by every document, with the places of the exact phrases."""
    return license_scan.license_labels(spark, _table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_on(docs, labels, id_bucket("doc_id", 5) != 0)
    held_out = F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False))
    return toxicity.score_texts(spark, docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by the inner product of their components in 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return vector_search.top_k(spark, vectors, F.col("vec_id") % 50 == 0, k=5)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble those of the benchmark: weights, scores and ranks."""
    weighed = importance_sampling.resample(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return weighed.select("doc_id", "n_features", "weight", "score", "rank")


def lines_held_once(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more documents share: lines before, lines dropped, digest."""
    kept = line_dedup.without_repeated_lines(spark, _table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each of them overuses."""
    return divergence.audit(spark, _table(spark, folder, "documents"))
