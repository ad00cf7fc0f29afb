"""Check of published files against their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sinks.archive import file_digests
from ordermart.sinks.working import temporary_copies
from ordermart.specs import DATASETS


def compare_files(originals: DataFrame, published: DataFrame) -> DataFrame:
    """The state of every file of two file_digests() tables: intact, altered, missing or unexpected.

    Files are matched by key and compared by their bytes alone; times don't
    matter.  Columns: key, state, and the sizes bytes and published_bytes.
    """
    copies = published.select("key", F.col("bytes").alias("published_bytes"), F.col("sha256").alias("_published"))
    state = (
        F.when(F.col("_published").isNull(), "missing")
        .when(F.col("sha256").isNull(), "unexpected")
        .when(F.col("sha256") == F.col("_published"), "intact")
        .otherwise("altered")
    )
    return originals.join(copies, "key", "full").select("key", state.alias("state"), "bytes", "published_bytes")


def verify_publication(spark: SparkSession, originals: str, published: str, report: str) -> DataFrame:
    """Compare the files below published with those below originals; neither folder is changed.

    Every dataset has its own folder in both.  Writes the state of every file
    to the new folder report: intact ones under state=intact, and so on.
    Returns one row per dataset, also for those without files, and for any
    other folder found: dataset, files (originals), intact, altered, missing,
    unexpected.
    """
    with temporary_copies(spark):
        compared = compare_files(file_digests(spark, originals), file_digests(spark, published))
        compared.write.partitionBy("state").parquet(report)
    compared = spark.read.schema(compared.schema).parquet(report)

    def count(state: str) -> F.Column:
        return F.count_if(F.col("state") == state).alias(state)

    known = spark.createDataFrame([(name,) for name in DATASETS], "dataset string")
    found = compared.select(F.split_part("key", F.lit("/"), F.lit(1)).alias("dataset"), "state")
    return (
        known.join(found, "dataset", "full")
        .groupBy("dataset")
        .agg(
            F.count_if(F.col("state") != "unexpected").alias("files"),
            *map(count, ("intact", "altered", "missing", "unexpected")),
        )
    )
