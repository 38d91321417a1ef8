"""Join operators Spark has no single call for, written as plain DataFrame plans.

None of them uses a cross join, an ``OR`` join condition or a range-only join,
so Spark always plans an equi-join (hash or sort-merge) with the range test as
a residual filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.scalars import col
from hirelens.operators.rows import drop_copies


def effective_intervals(series: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """Turn an effective-dated series into validity intervals ``[valid_from, valid_to)``.

    Rows sharing a key and time collapse to one, keeping the largest of each
    value. The window runs per key over the series itself (exchange rates:
    one row per currency and month), never over the probe side.
    """
    points = series.groupBy(key, time).agg(*[F.max(v).alias(v) for v in values])
    w = Window.partitionBy(key).orderBy(time)
    return points.select(
        F.col(key), F.col(time).alias("valid_from"),
        F.lead(time).over(w).alias("valid_to"), *[F.col(v) for v in values])


def asof_join(left: DataFrame, key: Column | str, at: Column | str, intervals: DataFrame,
              interval_key: str, take: dict[str, str]) -> DataFrame:
    """For each left row, the interval of the same key in force at time ``at``.

    Adds the columns of ``take`` (interval column -> output name); they are
    NULL when no interval holds (a NULL key or time, or a time before the
    first point). The left row count never changes, because intervals of a
    key do not overlap.

    The interval side is small by nature (one row per key and effective
    date), so Spark broadcasts it whenever its estimated or measured size is
    under the broadcast threshold; above that it falls back to a sort-merge
    join on the key, with adaptive skew splitting for hot keys.
    """
    probe_key, probe_at = "_asof_key", "_asof_at"
    lhs = left.withColumns({probe_key: col(key), probe_at: col(at)})
    rhs = intervals.select(
        F.col(interval_key).alias("_iv_key"), F.col("valid_from").alias("_iv_from"),
        F.col("valid_to").alias("_iv_to"),
        *[F.col(src).alias("_iv_" + dst) for src, dst in take.items()])
    cond = ((lhs[probe_key] == rhs["_iv_key"]) & (lhs[probe_at] >= rhs["_iv_from"])
            & (rhs["_iv_to"].isNull() | (lhs[probe_at] < rhs["_iv_to"])))
    joined = lhs.join(rhs, cond, "left")
    return joined.select(
        *[lhs[c] for c in left.columns],
        *[F.col("_iv_" + dst).alias(dst) for dst in take.values()])


def party_interval_matches(rows: DataFrame, row_id: str, at: str,
                           sides_a: Sequence[str], sides_b: Sequence[str],
                           contracts: DataFrame, symmetric: bool,
                           keep: Sequence[str] = ("contract_id",)) -> DataFrame:
    """Contracts in force at ``at`` between one of a row's A parties and one of its B parties.

    A contract links ``source_party_id`` to ``target_party_id`` for the
    closed period ``[start_date, end_date]``; a NULL bound or time never
    matches. With ``symmetric`` the contract may run either way (A to B or B
    to A); otherwise only from an A party to a B party.

    Each row's party pairs are exploded (at most ``len(A) * len(B)``), joined
    to the contracts on the pair as an equi-key, and a contract reached
    through several pairs counts once. Returns ``row_id``, ``contract_id`` and
    ``keep`` (contract columns, or ``at``) for every match; rows without a match are absent
    (callers left-join).
    """
    pairs = [F.struct(F.col(a).alias("p1"), F.col(b).alias("p2")) for a in sides_a for b in sides_b]
    probes = (rows.select(row_id, at, F.explode(F.array_distinct(F.array(*pairs))).alias("pair"))
              .select(row_id, at, "pair.p1", "pair.p2")
              .where(F.col("p1").isNotNull() & F.col("p2").isNotNull() & F.col(at).isNotNull()))
    extra = [c for c in keep if c in contracts.columns
             and c not in ("contract_id", "start_date", "end_date")]
    base = contracts.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    forward = base.select("contract_id", F.col("source_party_id").alias("p1"),
                          F.col("target_party_id").alias("p2"), "start_date", "end_date", *extra)
    oriented = forward
    if symmetric:
        backward = base.select("contract_id", F.col("target_party_id").alias("p1"),
                               F.col("source_party_id").alias("p2"), "start_date", "end_date", *extra)
        oriented = forward.unionByName(backward)
    matched = (probes.join(oriented, ["p1", "p2"])
               .where((F.col("start_date") <= F.col(at)) & (F.col(at) <= F.col("end_date"))))
    cols = ["contract_id", *[c for c in keep if c != "contract_id"]]
    # Partitioned by the row id, so the caller's join back on it needs no new shuffle.
    return drop_copies(matched.select(row_id, *cols), row_id)


def latest_per_group(df: DataFrame, group: Sequence[str], order: str,
                     carry: Sequence[str]) -> DataFrame:
    """Per group, the ``carry`` columns of the row with the highest ``order``.

    A single aggregation of ``max(struct(order, carry...))``: partial results
    combine map-side, so a hot group costs no more than its share of tasks.
    """
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("_best")
    return df.groupBy(*group).agg(best).select(
        *group, F.col("_best." + order).alias(order), *[F.col("_best." + c).alias(c) for c in carry])


def with_parts(rows: DataFrame, key: str, *parts: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` joined on ``key`` to each of ``parts``, tables that grow with them.

    The parts are always shuffled. Spark judges a computed part by its compressed
    shuffle files, so one with hundreds of thousands of rows may pass for small
    enough to broadcast, and a wide report would have the driver hold several at once.
    """
    for part in parts:
        rows = rows.join(part.hint("merge"), key, how)
    return rows


def salted_lookup(facts: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                  buckets: int = 16, how: str = "left") -> DataFrame:
    """Join ``facts`` to a ``lookup`` table on ``key`` when one key may hold a
    large share of the facts.

    Each fact row gets a salt from a hash of ``spread_by`` (a column that
    varies within a key), and each lookup row is repeated once per salt; the
    join on ``(key, salt)`` then spreads a hot key over ``buckets`` tasks.
    The lookup grows ``buckets`` times, so this is meant for dimensions much
    smaller than the facts. It is always shuffled: Spark's size estimate
    leaves out the repeats, and would have the driver collect and broadcast a
    lookup many times over the broadcast threshold.
    """
    salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).cast("int")
    salted_facts = facts.withColumn("_salt", salt)
    salted_lookup_rows = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).hint("merge")
    return salted_facts.join(salted_lookup_rows, [key, "_salt"], how).drop("_salt")
