"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.session import new_folder

#: Bytes of rows that a Python worker gets at once, about.
BATCH_BYTES = 4_000_000


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write df into a new folder of the shared checkpoint root and read it back.

    This cuts the lineage: what follows reads files that survive lost
    executors, instead of computing df again.
    """
    path = f"{new_folder(spark, purpose)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _frame(batch: pa.RecordBatch) -> pd.DataFrame:
    """batch as pandas columns; integers beside nulls stay integers, where pandas alone would round them as floats."""
    columns = {}
    for name, column in zip(batch.schema.names, batch.columns):
        whole = pa.types.is_integer(column.type) and column.null_count
        columns[name] = pd.array(column.to_pylist(), "Int64") if whole else column.to_pandas()
    return pd.DataFrame(columns)


def map_texts(df: DataFrame, function, schema) -> DataFrame:
    """df.mapInPandas() for rows with texts of any length and ids of any size.

    Spark hands rows to Python in batches of many thousands; with texts those
    can fill a worker's memory.  This lowers the session's limit of bytes per
    batch to BATCH_BYTES, if it is higher.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(conf.get(key).rstrip("b")) > BATCH_BYTES:
        conf.set(key, f"{BATCH_BYTES}b")
    returned = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(returned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(map(_frame, batches)):
            yield pa.RecordBatch.from_pandas(out, schema=arrow, preserve_index=False)

    return df.mapInArrow(run, returned)


def id_bucket(column: str, modulus: int):
    """crc32 of the id written as text, modulo modulus: a stable split into training and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(modulus)
