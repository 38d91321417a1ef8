"""Groups of ids that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.rows import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    loops don't matter. Returns ``id, component`` for each id that is not itself
    the smallest of its component.

    Every round points each id's larger neighbours to its smallest neighbour,
    then its smaller neighbours likewise, until only stars are left; that takes
    a few rounds even for long chains. Only a row count and a checksum of the
    links reach the driver.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a < b").distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        before = now
        smallest = (links.select(F.col("a").alias("id"), F.col("a").alias("low"))
                    .union(links.select("b", "a")).groupBy("id")
                    .agg(F.least("id", F.min("low")).alias("low")))
        large = (links.join(smallest, links.a == smallest.id)
                 .select(F.col("low").alias("a"), "b").distinct())
        smallest = large.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("low"))
        small = large.join(smallest, large.b == smallest.id)
        links = saved(small.select(F.col("low").alias("a"), "b")
                       .union(small.select("low", "a")).where("a < b").distinct())
