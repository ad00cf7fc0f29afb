"""The corpus pipeline: from collected documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on what the stage before it
kept; docs has the columns of the documents table, and so has the result of
every stage but the last.  folder holds the other input tables.  Between
stages the documents are written as Parquet to the session's shared folder
and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontamination, language_id, packing, secret_scan, simhash
from ordermart.llm.jobs import tokenizer_file
from ordermart.llm.tables import id_bucket, written


def _numbered(spark: SparkSession, docs: DataFrame, purpose: str) -> DataFrame:
    """A written copy of docs with _row, a number that no two rows share: doc_id may repeat or be null."""
    return written(spark, docs.withColumn("_row", F.monotonically_increasing_id()), purpose)


def _texts(numbered: DataFrame) -> DataFrame:
    """The texts under their row numbers, for operators that return what they find by doc_id."""
    return numbered.select(F.col("_row").alias("doc_id"), "text")


def _without(spark: SparkSession, numbered: DataFrame, found: DataFrame, purpose: str) -> DataFrame:
    """numbered less the rows found, whose numbers are written first so that Spark knows how many there are."""
    rows = written(spark, found.select(F.col("doc_id").alias("_row")).distinct(), purpose)
    return numbered.join(rows, "_row", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in which no language can be seen, and label those that came without a language.

    Where no labelled document can be learned from, every text with a letter
    stays, with the label that it came with.
    """
    model = language_id.fit_on(docs, id_bucket("doc_id", 4) != 2)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language_id.identify(spark, docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest id, or any if none has an id."""
    # Row numbers follow the ids, so the smallest number of a group is that of its smallest id.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    numbered = _numbered(spark, docs.repartitionByRange(*order).sortWithinPartitions(*order), "documents-by-id")
    groups = simhash.near_duplicates(spark, _texts(numbered), shingle_words=4, max_bits=4)
    return _without(spark, numbered, groups.where("doc_id <> component_id"), "near-duplicates").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    numbered = _numbered(spark, docs, "numbered-documents")
    leaks = decontamination.find_test_items(spark, _texts(numbered), benchmark)
    return _without(spark, numbered, leaks, "benchmark-leaks").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets of every text; no document is dropped."""
    return secret_scan.redacted(spark, docs, secret_scan.fit_on(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.packed_documents(spark, docs, tokenizer_file(), capacity=1024, end_id=2)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of folder and return the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
