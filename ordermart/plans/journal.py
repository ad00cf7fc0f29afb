"""A journal of finished stages, so that a stopped run continues where it ended."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sinks.fs import exists, read_text, write_text

log = logging.getLogger(__name__)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when a file below paths is added, removed, resized or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = F.xxhash64("path", "length", "modificationTime")
    return "{}-{}".format(*files.agg(F.count(F.lit(1)), F.bit_xor(state)).first())


class StageJournal:
    """The finished stages of a run over certain inputs, kept in a small file.

    A stage that the journal names is not run again.  Stages recorded for
    other inputs don't count, and finish() clears the list: a run that starts
    after a whole one does everything again.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: str) -> None:
        self._spark, self._path, self._inputs = spark, path, inputs
        held = json.loads(read_text(spark, path)) if exists(spark, path) else {}
        self._done: list[str] = held["done"] if held.get("inputs") == inputs else []

    def _write(self) -> None:
        write_text(self._spark, self._path, json.dumps({"inputs": self._inputs, "done": self._done}))

    def run(self, stage: str, job: Callable[[], DataFrame | None]) -> None:
        """Run a stage that writes its result itself, unless it was finished before."""
        if stage in self._done:
            log.info("stage %s was finished before", stage)
            return
        job()
        self._done.append(stage)
        self._write()

    def finish(self) -> None:
        self._done = []
        self._write()
