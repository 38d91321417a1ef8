"""Validation of the raw operational tables before the reports run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.catalog import read_table
from hirelens.sources.schemas import SCHEMAS


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row for a table: rows read, distinct rows, rows with a NULL first
    column and first-column values carried by two or more distinct rows.

    Three aggregations in a chain, each combining map-side: by the whole row
    (distinct rows with their multiplicity), by the first column (versions
    per key) and a final global one.
    """
    first = df.columns[0]
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counted.groupBy(first).agg(F.count(F.lit(1)).alias("_versions"),
                                         F.sum("_n").alias("_rows"))
    key_null = F.col(first).isNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(key_null, F.col("_rows"))), F.lit(0)).cast("long")
        .alias("null_first_column"),
        F.count_if(~key_null & (F.col("_versions") > 1)).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "distinct_rows",
             "null_first_column", "conflicting_keys")


def raw_intake_validation(spark: SparkSession, root: str, tables=None) -> DataFrame:
    """Read every raw table with its declared schema and profile it.

    Reading fails at once when a table lacks a declared column or stores one
    in a type that cannot be read as declared.
    """
    names = list(tables or SCHEMAS)
    profiles = [table_profile(read_table(spark, root, n), n) for n in names]
    return reduce(DataFrame.unionByName, profiles)
