"""Reading the operational tables with their declared schemas."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelens.sources.schemas import ALL_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it in another type."""


# Stored type -> declared type pairs that widen without loss.
_WIDENING = {
    (T.IntegerType, T.LongType), (T.ShortType, T.IntegerType), (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    return (type(stored), type(declared)) in _WIDENING


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return it with exactly those columns.

    Raises :class:`SchemaMismatch` for a missing column or a type that cannot be
    read as the declared one without loss. Extra stored columns are dropped.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in stored]
    if missing:
        raise SchemaMismatch(f"table {table}: missing column(s) {', '.join(missing)}")
    wrong = [
        f"{f.name} stored as {stored[f.name.lower()].dataType.simpleString()}, "
        f"declared {f.dataType.simpleString()}"
        for f in schema.fields
        if not _readable_as(stored[f.name.lower()].dataType, f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"table {table}: " + "; ".join(wrong))
    return df.select([df[stored[f.name.lower()].name].cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_files(spark: SparkSession, folder: str, files: list[str], table: str) -> None:
    """Raise :class:`SchemaMismatch` if a part file of ``table`` lacks a declared column.

    Spark takes a table's schema from one of its files and reads a column that another file
    lacks as NULL. This reads the footers of all files, and no rows.
    """
    declared = {f.name.lower() for f in ALL_SCHEMAS[table].fields}

    def missing(path: str) -> set[str]:
        part = spark.read.option("basePath", folder).parquet(unquote(path))
        return declared.difference(c.lower() for c in part.columns)

    with ThreadPoolExecutor(16) as pool:
        for path, names in zip(files, pool.map(missing, files)):
            if names:
                raise SchemaMismatch(f"table {table}: {path} misses column(s) {', '.join(sorted(names))}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and conform it to the declared schema."""
    path = table_path(root, name)
    df = spark.read.parquet(path)
    rows = conform(df, ALL_SCHEMAS[name], name)
    files = df.inputFiles()
    if len(files) > 1:
        check_files(spark, path, files, name)
    return rows


#: Tables that stay small however much the marketplace grows: one row per currency and month, or per
#: industry, job category and postal code.
SMALL_TABLES = ("conversion_rate", "classification")


class Tables:
    """Lazily read operational tables under one root folder.

    Each table is read once per instance; the DataFrames are plans, not data,
    so sharing them only shares the scan definition and lets Spark reuse
    exchanges when a report reads a table twice.

    With ``shuffled``, joins shuffle every table but the small ones. Spark
    judges a table by its compressed files, so a million rows may pass for
    small enough to broadcast. A report that joins most of the tables would
    have the driver hold many such broadcasts at once.
    """

    def __init__(self, spark: SparkSession, root: str, shuffled: bool = False):
        self.spark = spark
        self.root = root
        self.shuffled = shuffled
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            rows = read_table(self.spark, self.root, name)
            self._frames[name] = rows.hint("merge") if self.shuffled and name not in SMALL_TABLES else rows
        return self._frames[name]
