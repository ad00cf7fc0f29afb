"""Versioned table sets: all-or-nothing publication of several Parquet tables.

A table set lives under one root.  Each publication writes what is new into a
new folder `v<n>/` and then a commit file `v<n>/_COMMITTED` that names, for
every table of the set, the folders holding its current rows.  Readers take
the newest committed version, so a publication that stops half-way, or one
refused by an audit, leaves the previous state readable.  Parquet cannot be
overwritten while it is read, which is why nothing is ever replaced in place.

Tables are of two kinds:

* plain tables name one folder, or several if they only grow;
* keyed tables take merges.  Their rows are dealt into buckets by a hash of
  the key.  A merge writes the rows that are new or differ into `added/`, and
  writes again only those buckets in which it replaces a row, without the
  replaced rows, into `kept/`.  All other buckets keep their files.

The rows under `added/` are also the list of changes between two versions.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.text import packed_id, unpacked_id
from ordermart.operators.joins import null_safe_condition, null_safe_join
from ordermart.sinks.fs import exists, list_names, read_text, write_text
from ordermart.sinks.working import COMPRESSION

COMMIT_FILE = "_COMMITTED"
BUCKET = "key_bucket"

#: A bucket is written again as a whole once its rows lie in more folders than this.
MOST_FOLDERS = 12


def _versions(spark: SparkSession, root: str) -> list[int]:
    numbers = []
    for name in list_names(spark, root):
        if name.startswith("v") and name[1:].isdigit():
            numbers.append(int(name[1:]))
    return sorted(numbers)


def committed_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version, or None when nothing was published yet."""
    for number in reversed(_versions(spark, root)):
        if exists(spark, f"{root}/v{number}/{COMMIT_FILE}"):
            return number
    return None


def commit_record(spark: SparkSession, root: str, version: int | None = None) -> dict:
    """What a version recorded, the newest committed one by default; empty when there is none."""
    number = committed_version(spark, root) if version is None else version
    path = f"{root}/v{number}/{COMMIT_FILE}"
    return json.loads(read_text(spark, path)) if number is not None and exists(spark, path) else {}


def committed_tables(spark: SparkSession, root: str) -> dict:
    """Table name to its entry in the newest committed version: a folder, several folders, or a keyed table's folders."""
    return commit_record(spark, root).get("tables", {})


def read_committed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_entry(spark, entry) for name, entry in committed_tables(spark, root).items()}


def key_bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.hash(*key), F.lit(buckets))


def read_entry(spark: SparkSession, entry, buckets: Iterable[int] | None = None) -> DataFrame:
    """The rows of a table, or only those in some buckets of a keyed table."""
    if not isinstance(entry, dict):
        return spark.read.format("parquet").load(entry)
    schema = StructType.fromJson(entry["schema"])
    wanted = None if buckets is None else set(buckets)
    paths = [
        f"{folder}/{BUCKET}={number}"
        for folder, numbers in entry["folders"].items()
        for number in numbers
        if wanted is None or number in wanted
    ]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def changed_since(spark: SparkSession, root: str, version: int | None, table: str) -> DataFrame | None:
    """The rows of a keyed table that merges after a version have added or replaced, as those merges left them.

    A row that changed several times occurs several times; its current state is
    in the table.  None if the versions in between are not all there, so that
    the caller must look at the whole table.
    """
    newest = committed_version(spark, root)
    if version is None or newest is None or version > newest or not commit_record(spark, root, version):
        return None
    entry = committed_tables(spark, root).get(table)
    if not isinstance(entry, dict):
        return None
    folders = {}
    number = newest
    while number != version:
        record = commit_record(spark, root, number)
        if not record or number < version:
            return None
        folders |= record["added"].get(table, {})
        number = record["follows"]
    return read_entry(spark, {**entry, "folders": folders})


class PendingVersion:
    """A version being written: tables go to its folder; nothing is visible until commit().

    buckets: into how many buckets the rows of new keyed tables are dealt, for
    good; as many as there are shuffle partitions by default.  A bucket should
    fit one task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number = (max(_versions(spark, self.root), default=0)) + 1
        self.folder = f"{self.root}/v{self.number}"
        self.follows = committed_version(spark, self.root)
        self.tables = dict(committed_tables(spark, self.root))
        self.added: dict[str, dict[str, list[int]]] = {}
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self, name: str) -> DataFrame:
        return read_entry(self.spark, self.tables[name])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        self.tables[name] = path
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add df to what the table holds, as one more folder; earlier folders are not written again."""
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        before = self.tables.get(name, [])
        self.tables[name] = [*([before] if isinstance(before, str) else before), path]

    def merge(self, name: str, batch: DataFrame, key: Sequence[str]) -> DataFrame:
        """Merge a batch into a keyed table, which is made if need be; the rows that are new or differ.

        New keys are inserted, a known key takes the batch's row, nulls
        included, and nothing is deleted.  Null equals null in keys.  The batch
        must hold each key at most once, and is read twice.  A batch without
        anything new leaves the table as it is.
        """
        key = list(key)
        entry = self.tables.get(name)
        if entry is None:
            entry = {"key": key, "buckets": self.buckets, "schema": json.loads(batch.schema.json()), "folders": {}}
        columns = [field["name"] for field in entry["schema"]["fields"]]
        batch = batch.select(*columns).withColumn(BUCKET, key_bucket(key, entry["buckets"]))
        replaced: set[int] = set()
        if entry["folders"]:
            touched = null_safe_join(read_entry(self.spark, entry, _numbers(batch)), batch, key, "left_semi")
            known = touched.select(*[F.col(c).alias(f"_known_{c}") for c in columns], F.lit(True).alias("_known"))
            batch = batch.join(known, null_safe_condition(batch, known, [(c, f"_known_{c}") for c in key]), "left")
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in columns])
            batch = batch.where(F.col("_known").isNull() | ~same)
            seen = Observation()
            batch = batch.observe(seen, F.collect_set(F.when(F.col("_known"), F.col(BUCKET))).alias("buckets"))
            added = self._write_buckets(f"{name}/added", batch.select(*columns, BUCKET))
            replaced = set(seen.get["buckets"]) if added else replaced
        else:
            added = self._write_buckets(f"{name}/added", batch)
        self.tables[name] = {**entry, "folders": self._replace(name, entry, added, replaced)}
        self.added[name] = added
        return read_entry(self.spark, {**entry, "folders": added})

    def _replace(self, name: str, entry: dict, added: dict[str, list[int]], replaced: set[int]) -> dict[str, list[int]]:
        """The folders of a keyed table with added put in, and its rows with the same keys left out of the buckets replaced."""
        held = Counter(number for numbers in entry["folders"].values() for number in numbers)
        again = replaced | {number for numbers in added.values() for number in numbers if held[number] >= MOST_FOLDERS}
        folders = {folder: [n for n in numbers if n not in again] for folder, numbers in entry["folders"].items()}
        if again:
            before = read_entry(self.spark, entry, again).withColumn(BUCKET, key_bucket(entry["key"], entry["buckets"]))
            new = read_entry(self.spark, {**entry, "folders": added})
            folders |= self._write_buckets(f"{name}/kept", null_safe_join(before, new, entry["key"], "left_anti"))
        return {folder: numbers for folder, numbers in (folders | added).items() if numbers}

    def _write_buckets(self, name: str, rows: DataFrame) -> dict[str, list[int]]:
        """Write rows, each bucket into a folder of its own by one task, and return the folder with its buckets."""
        path = f"{self.folder}/{name}"
        # Ids take half the room while they are shuffled.
        ids = [c for c, kind in rows.dtypes if kind == "string" and c.endswith("_id")]
        dealt = rows.withColumns({c: packed_id(c) for c in ids}).repartition(BUCKET).withColumns({c: unpacked_id(c) for c in ids})
        dealt.write.partitionBy(BUCKET).option("compression", COMPRESSION).parquet(path)
        prefix = f"{BUCKET}="
        numbers = [int(n[len(prefix) :]) for n in list_names(self.spark, path) if n.startswith(prefix)]
        return {path: sorted(numbers)} if numbers else {}

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows of the buckets of a keyed table that can hold the keys, whose columns are named like the table's."""
        entry = self.tables[name]
        return read_entry(self.spark, entry, _numbers(keys.select(key_bucket(entry["key"], entry["buckets"]).alias(BUCKET))))

    def commit(self, extra: dict | None = None) -> int:
        record = {"version": self.number, "follows": self.follows, "tables": self.tables, "added": self.added}
        write_text(self.spark, f"{self.folder}/{COMMIT_FILE}", json.dumps({**record, **(extra or {})}, sort_keys=True))
        return self.number


def _numbers(rows: DataFrame) -> list[int]:
    """The bucket numbers that occur, no more than the table has buckets."""
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]
