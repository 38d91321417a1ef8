"""Helpers that several operators use: table reading, checkpoints and
connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.graph import connected_components
from hirelens.session import checkpoint_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor never repeats the work, and
    Spark removes them when the result is no longer referenced (with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def attach(facts: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``facts`` joined to a ``table`` with one row per ``key``, however often a key occurs in them.

    Keys that hold over a thousandth of the facts, at most a thousand of them, have their row
    sent to every task, so their facts stay where they are. The others are joined as usual.
    ``facts`` is read several times and should be stored.
    """
    sizes = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows"))
    total = facts.count()
    frequent = F.broadcast(sizes.where(F.col("rows") > max(total // 1000, 100)).select(key))
    rows = F.broadcast(table.join(frequent, key))
    return (facts.join(rows, key).unionByName(
        facts.join(F.broadcast(rows.select(key)), key, "left_anti").join(table, key, how)))


def running(rows: DataFrame, key: str, part: str, order: str, sums: list[str],
            xors: list[str]) -> DataFrame:
    """``rows`` with running totals in place of the columns ``sums`` and ``xors``.

    They run over all rows of a ``key`` in ascending ``order``. ``part`` cuts a key's rows into
    consecutive parts: each is summed up by itself and then gets what the parts before it came
    to, so no task has to hold more than one part.
    """
    functions = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(xors, F.bit_xor)}
    so_far = Window.partitionBy(key, part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(key, part).agg(*[f(c).alias(c) for c, f in functions.items()])
              .select(key, part, *[f(c).over(earlier).alias(f"before_{c}") for c, f in functions.items()])
              .where(F.col(f"before_{next(iter(functions))}").isNotNull()))
    carried = {c: F.coalesce(f"before_{c}", F.lit(0)) for c in functions}
    return (rows.withColumns({c: f(c).over(so_far) for c, f in functions.items()})
            .join(before, [key, part], "left")
            .withColumns({**{c: F.col(c) + carried[c] for c in sums},
                          **{c: F.col(c).bitwiseXOR(carried[c]) for c in xors}})
            .drop(*[f"before_{c}" for c in functions]))
