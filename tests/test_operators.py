"""Operators against plain forms: the salted lookup equals a plain left join,
also when one key holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.operators.joins import latest_per_group, salted_lookup


def test_salted_lookup_equals_plain_join(spark):
    facts = spark.range(3000).select(
        F.col("id").alias("txn"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("company"),
        (F.col("id") % 7).alias("amount"))
    lookup = spark.range(1, 90).select(F.col("id").alias("company"),
                                       F.when(F.col("id") % 2 == 0, "E").otherwise("R").alias("kind"))
    salted = salted_lookup(facts, lookup, "company", "txn", buckets=8)
    plain = facts.join(lookup, "company", "left")
    cols = ["txn", "company", "amount", "kind"]
    assert sorted(salted.select(cols).collect()) == sorted(plain.select(cols).collect())
    assert salted.count() == facts.count()


def test_salted_lookup_is_never_broadcast(spark, tmp_path):
    # Many alike rows make a small file, which Spark takes for a small lookup.
    spark.range(1000).select(F.col("id").alias("company"), F.lit("E").alias("kind")).write.parquet(str(tmp_path / "lookup"))
    facts = spark.range(50).select(F.col("id").alias("txn"), (F.col("id") % 5).alias("company"))
    salted = salted_lookup(facts, spark.read.parquet(str(tmp_path / "lookup")), "company", "txn")
    assert salted.where("kind = 'E'").count() == 50
    assert "Broadcast" not in salted._jdf.queryExecution().executedPlan().toString()


def test_latest_per_group_takes_highest_order(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 12, "b"), (1, 12, "b"), (2, 5, None)],
                               "g long, t long, v string")
    got = sorted(tuple(r) for r in latest_per_group(df, ["g"], "t", ["v"]).collect())
    assert got == [(1, 12, "b"), (2, 5, None)]
