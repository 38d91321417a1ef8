"""Report tables that are rebuilt or changed atomically.

A stored report lives in a folder of versions. A rebuild writes all rows to a new folder
``v<number>-<run id>``; a change writes only new rows, and new values of old ones, to
``c<number>-<run id>``. Spark's output committer writes the ``_SUCCESS`` marker only after
every task has committed, so a version becomes visible at that moment and not before. Readers
take the newest rebuild that carries the marker and the changes after it. A run that stops
midway leaves a folder without the marker, which readers ignore, so the table stays intact and
readable, and rerunning simply writes another version.

Numbers count up from the newest version that is there, so the order doesn't depend on any
machine's clock. Of two rebuilds that run at the same time, either may end up as the newest.

Old versions are kept; retention is left to the storage's lifecycle rules,
because this code never deletes anything it did not create in the same run.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_SUCCESS"
_VERSION = re.compile(r"([vc])(\d+)[-T]")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (rather than a folder)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _number(name: str) -> int:
    return int(_VERSION.match(name)[2])


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all rebuilds and changes under ``path``, complete or not, oldest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(filter(_VERSION.match, names), key=lambda name: (_number(name), name))


def _complete(spark: SparkSession, path: str, name: str) -> bool:
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{name}/{_MARKER}")
    return bool(fs.exists(marker))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete rebuilds under ``path``, oldest first."""
    return [name for name in _versions(spark, path) if name[0] == "v" and _complete(spark, path, name)]


def current_folders(spark: SparkSession, path: str) -> tuple[str | None, list[str]]:
    """The folders that hold the table now: the newest rebuild, and the changes after it."""
    changes = []
    for name in reversed(_versions(spark, path)):
        if _complete(spark, path, name):
            folder = f"{path.rstrip('/')}/{name}"
            if name[0] == "v":
                return folder, changes[::-1]
            changes.append(folder)
    return None, []


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report as it is after its newest complete version."""
    rebuilt, changes = current_folders(spark, path)
    if rebuilt is None:
        raise FileNotFoundError(f"no complete version of a table under {path}")
    if not changes:
        return spark.read.parquet(rebuilt)
    schema = spark.read.parquet(changes[-1]).schema
    key = [f.name for f in schema if f.metadata.get("key")]
    number = F.regexp_extract("_metadata.file_path", r"/[vc](\d+)[^/]*/[^/]*$", 1).cast("long")
    rows = spark.read.schema(schema).parquet(rebuilt, *changes)
    newest = F.max_by(F.struct(*schema.names), number).alias("newest")
    return rows.groupBy(*[F.col(k).alias(f"key {k}") for k in key]).agg(newest).select("newest.*")


def _write(df: DataFrame, path: str, kind: str, key: list[str] | None, sort: list[str] | None,
           partitions: int | None) -> str:
    out = df.select([F.col(f"`{c}`").alias(c, metadata={"key": True}) if c in (key or ()) else F.col(f"`{c}`")
                     for c in df.columns])
    if key:
        out = out.repartition(partitions, *key) if partitions else out.repartition(*key)
    if sort:
        out = out.sortWithinPartitions(*sort)
    number = max(map(_number, _versions(df.sparkSession, path)), default=0) + 1
    target = f"{path.rstrip('/')}/{kind}{number:012d}-{uuid.uuid4().hex[:12]}"
    out.write.mode("errorifexists").parquet(target)
    return target


def replace_table(df: DataFrame, path: str, key: list[str] | None = None,
                  sort: list[str] | None = None, partitions: int | None = None) -> str:
    """Write ``df`` as the new version of the report stored at ``path``.

    ``key`` hash-distributes the rows so that each file holds whole keys, and
    ``sort`` orders rows within each file, which keeps min/max statistics tight
    for readers filtering on the key. Returns the folder of the new version.
    """
    return _write(df, path, "v", key, sort, partitions)


def change_table(df: DataFrame, path: str, key: list[str]) -> str:
    """Add the rows of ``df`` to the report stored at ``path``, in place of those with the same key.

    ``df`` has one row per key and the table's columns. Only these rows are written. Once the
    changes have as many rows as the last rebuild, the table is rebuilt from both, so that
    readers never merge more than twice the table, and each row is rewritten rarely.
    """
    spark = df.sparkSession
    if current_folders(spark, path)[0] is None:
        return replace_table(df, path, key, key)
    target = _write(df, path, "c", key, key, None)
    rebuilt, changes = current_folders(spark, path)
    if spark.read.parquet(*changes).count() >= spark.read.parquet(rebuilt).count():
        return replace_table(read_current(spark, path), path, key, key)
    return target
