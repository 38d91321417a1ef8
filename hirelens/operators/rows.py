"""Removing exact repeated rows, and keeping what has been computed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelens.session import checkpoint_root

#: Rows that one task takes where several joins and aggregations follow each other in it.
ROWS_PER_TASK = 250_000


def partitions_for(*tables: DataFrame) -> int:
    """How many partitions give a task about ``ROWS_PER_TASK`` rows of the longest of ``tables``, and
    every core a task. Counting the rows of a stored table reads no more than its files' footers."""
    rows = max(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def drop_copies(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``df`` without exact repeated rows, hash-partitioned by ``key``.

    Meant for tables whose repeated rows are copies sharing ``key``: grouping
    on the projected row itself is a hash aggregation with no buffers, and
    the partitioning by ``key`` is reused by the joins and aggregations on
    ``key`` that follow, so the whole step costs one shuffle. Without a number of
    ``partitions`` (see :func:`partitions_for`) Spark merges them by their compressed size,
    whatever memory the steps that follow need.
    """
    return (df.repartition(partitions, key) if partitions else df.repartition(key)).distinct()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that the next round of an
    iteration starts from files and a lost executor doesn't repeat the rounds before."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
