"""Working copies: tables that a job writes once and then reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import new_folder
from ordermart.sinks.fs import delete_folder

#: Codec of the tables written here and by the other writers; ids of random hex digits take half the room of snappy's.
COMPRESSION = "zstd"

#: The copies made within the temporary_copies() block that the current thread is in.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """df written into a new folder of the shared root and read back.

    Rows that were numbered or sampled keep what they were given, however
    often the copy is read and whichever executors are lost meanwhile.
    """
    path = new_folder(df.sparkSession, purpose)
    temporary = _temporary.get()
    if temporary is not None:
        temporary.append(path)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the working copies made within the block when it ends, also by an error.

    For jobs whose results are written elsewhere: a DataFrame that still reads
    such a copy cannot be used after the block.
    """
    paths: list[str] = []
    before = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in paths:
            delete_folder(spark, path)
