"""Distributed file archive: copy files byte for byte under a target prefix, with a manifest.

Tasks list the folders, level by level, and share out the files; each task
computes the SHA-256 of its files and streams them to the target with Arrow's
filesystem layer.  Neither file lists nor contents pass through the driver, and
files larger than a binary column can hold are copied as streams.  The target keeps each file's
path relative to the source folder.  A file that the target already holds with
the same bytes is not written again, so a repeated archive copies only what is
new, changed, damaged or left over from a stopped one.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import shared_root
from ordermart.sinks.working import temporary_copies, written

# Tasks run this module's copy function; ship it by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = "key string, is_file boolean"
DIGEST_SCHEMA = "key string, bytes long, sha256 string"
MANIFEST_SCHEMA = f"{DIGEST_SCHEMA}, copied boolean"
CHUNK = 8 * 1024 * 1024


def _uri(path: str) -> str:
    """A filesystem URI Arrow understands: local paths and file:/x become file:///x."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:") :]
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", path):
        return path
    return "file://" + path


def filesystem_of(folder: str):
    """Arrow's filesystem for a folder, and the folder's path there; names may hold spaces and percent signs."""
    from pyarrow import fs as pafs

    filesystem, root = pafs.FileSystem.from_uri(quote(_uri(folder), safe="/:@"))
    return filesystem, root.rstrip("/")


def _chunks(filesystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_stream(path) as reader:
        while chunk := reader.read(CHUNK):
            yield chunk


def _digest(filesystem, path: str) -> tuple[int, str]:
    """Size and SHA-256 of a file."""
    size, digest = 0, hashlib.sha256()
    for chunk in _chunks(filesystem, path):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _digest_partition(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    filesystem, root = filesystem_of(folder)
    for batch in batches:
        rows = [(key, *_digest(filesystem, f"{root}/{key}")) for key in batch["key"]]
        yield pd.DataFrame(rows, columns=["key", "bytes", "sha256"])


def _copy_partition(batches: Iterator[pd.DataFrame], source: str, target: str) -> Iterator[pd.DataFrame]:
    src_fs, src_root = filesystem_of(source)
    dst_fs, dst_root = filesystem_of(target)
    for digests in _digest_partition(batches, source):
        copied = []
        for key, size, sha256 in digests.itertuples(index=False):
            destination = f"{dst_root}/{key}"
            held = dst_fs.get_file_info(destination)
            same = held.is_file and held.size == size and _digest(dst_fs, destination)[1] == sha256
            if not same:
                dst_fs.create_dir(destination.rsplit("/", 1)[0], recursive=True)
                with dst_fs.open_output_stream(destination) as writer:
                    for chunk in _chunks(src_fs, f"{src_root}/{key}"):
                        writer.write(chunk)
            copied.append(not same)
        yield digests.assign(copied=copied)


def _hidden(name: str) -> bool:
    """True for the names that Spark's readers skip, such as markers, checksums and unfinished copies."""
    if name.startswith(("_metadata", "_common_metadata")):
        return False
    return name.startswith(".") or name.endswith("._COPYING_") or (name.startswith("_") and "=" not in name)


def _named_like(name: str, pattern: str) -> bool:
    """True when a file name matches a glob in any letter case; {a,b} stands for either."""
    if choice := re.search(r"\{([^{}]*)\}", pattern):
        before, after = pattern[: choice.start()], pattern[choice.end() :]
        return any(_named_like(name, before + part + after) for part in choice[1].split(","))
    return fnmatchcase(name.lower(), pattern.lower())


def _entries(batches: Iterator[pd.DataFrame], folder: str, pattern: str) -> Iterator[pd.DataFrame]:
    """The folders and matching files directly below every folder given by its path relative to `folder`."""
    from pyarrow import fs as pafs

    filesystem, root = filesystem_of(folder)
    for batch in batches:
        for key in batch["key"]:
            found = filesystem.get_file_info(pafs.FileSelector(f"{root}/{key}".rstrip("/")))
            seen = [e for e in found if not _hidden(e.base_name) and (not e.is_file or _named_like(e.base_name, pattern))]
            rows = [(f"{key}/{e.base_name}".lstrip("/"), e.is_file) for e in seen]
            yield pd.DataFrame(rows, columns=["key", "is_file"])


def _listed(spark: SparkSession, folder: str, pattern: str, tables: Sequence[str] | None = None) -> DataFrame:
    """The key of every file below folder that matches pattern, spread over tasks; with tables, only those below these entries of it.

    Each level of folders is listed by tasks, so that millions of files reach no single process.
    """
    filesystem, root = filesystem_of(folder)
    starts = [(name, filesystem.get_file_info(f"{root}/{name}".rstrip("/"))) for name in ([""] if tables is None else tables)]
    if missing := [info.path for _, info in starts if info.type.name == "NotFound"]:
        raise FileNotFoundError(f"nothing to archive or compare at {', '.join(missing)}")
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    levels = [spark.createDataFrame([(name, info.is_file) for name, info in starts], ENTRY_SCHEMA)]
    while not (folders := levels[-1].where("NOT is_file")).isEmpty():
        below = folders.repartition(parts, "key").mapInPandas(lambda it: _entries(it, folder, pattern), ENTRY_SCHEMA)
        levels.append(written(below, "file-list"))
    return reduce(DataFrame.unionByName, levels).where("is_file").select("key").repartition(parts, "key")


def file_digests(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """key (path relative to folder), bytes and sha256 of every file below folder that matches pattern."""
    root = _uri(folder)
    return _listed(spark, root, pattern).mapInPandas(lambda it: _digest_partition(it, root), DIGEST_SCHEMA)


def archive_files(
    spark: SparkSession,
    source: str,
    target: str,
    pattern: str = "*.csv",
    prefix: str = "",
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Copy every file under `source` matching `pattern` (case ignored) to `target`, recursively.

    With tables, all files of these files or folders of `source` are copied
    instead, whatever their names.

    Returns the manifest: key (prefix plus the path relative to source),
    bytes, sha256, and whether the file had to be copied, one row per file.
    A missing source folder is an error.
    """
    source_uri = _uri(source)
    target_uri = _uri(target)
    shared_root(spark)
    with temporary_copies(spark):
        listing = _listed(spark, source_uri, pattern if tables is None else "*", tables)
        manifest = listing.mapInPandas(lambda it: _copy_partition(it, source_uri, target_uri), MANIFEST_SCHEMA)
        if prefix:
            manifest = manifest.withColumn("key", F.concat(F.lit(prefix.rstrip("/") + "/"), "key"))
        # Copying is a side effect: run it exactly once, into a reliable checkpoint.
        return manifest.checkpoint(eager=True)
