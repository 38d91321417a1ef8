"""Near-duplicate vectors found with a pruned proximity graph.

The vectors are dealt into shards around cluster centres, each into the few nearest, so that
shards overlap. In every shard each vector gets edges to near vectors that are not already
well served by a nearer one. A vector's edges from all its shards are put together, and a search
walks them: from the shard's medoids greedily towards the query, then on through everything in
range. Each vector is searched for in every shard whose border it is near to, however many they
are. Each link is verified in double precision, and a comparison of sampled vectors with all
others tells how many links the search has found.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.shared import connected_components, stored

#: Rows that a shard should have, and shards at most: their centres go to every worker.
SHARD_ROWS, MAX_SHARDS = 1000, 4096
#: Vectors that the centres are fitted on, and those whose links are audited.
CENTRE_SAMPLE, AUDIT_SAMPLE = 20_000, 500
#: Edges per vector, and the near and random candidates that they are chosen from.
EDGES, NEAR, RANDOM = 24, 64, 16
#: A candidate goes if a chosen neighbour is nearer to it by this factor than the vector is.
SLACK = 1.2
#: Vectors that a search keeps in view and goes on from at a time, and queries that walk together.
BEAM, STRIDE, AT_ONCE = 32, 4, 256
#: Recall below which the search is repeated more widely, and below which there is no result.
LEAST_RECALL, RECALL_FLOOR = 0.98, 0.9


def unit_rows(column: pa.ListArray) -> np.ndarray:
    """The vectors of a column as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)  # squares of very large values overflow
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, many: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``many`` clusters by cosine."""
    random = np.random.default_rng(5)
    centres = rows[random.choice(len(rows), many, replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def pruned_graph(rows: np.ndarray) -> list[np.ndarray]:
    """For each row, up to ``EDGES`` neighbours in diverse directions, near ones first."""
    many, random = len(rows), np.random.default_rng(7)
    edges = []
    for start in range(0, many, AT_ONCE):
        near = rows[start:start + AT_ONCE] @ rows.T
        nearest = np.argpartition(-near, min(NEAR, many - 1), axis=1)[:, :NEAR + 1]
        for i, candidates in enumerate(nearest):
            at = start + i
            candidates = np.union1d(candidates, random.integers(0, many, RANDOM))
            candidates = candidates[candidates != at]
            candidates = candidates[np.argsort(-near[i, candidates], kind="stable")]
            away = np.sqrt(np.maximum(0, 2 - 2 * near[i, candidates]))
            between = np.sqrt(np.maximum(0, 2 - 2 * rows[candidates] @ rows[candidates].T))
            left, chosen = np.ones(len(candidates), bool), []
            while left.any() and len(chosen) < EDGES:
                best = int(left.argmax())
                chosen.append(candidates[best])
                left &= SLACK * between[best] > away
                left[best] = False
            edges.append(np.array(chosen, np.int64))
    return edges


def range_search(rows: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                 least: float, beam: int = BEAM) -> np.ndarray:
    """Which rows each query has met on its walk with a cosine of ``least`` or more.

    ``edges`` has a row of neighbours for each row, filled up with the row's own number. A query
    keeps its ``beam`` most similar rows in view and goes on from the best of them, a few at a
    time, until it has been at all. Then its range expands over every neighbour of a row that is
    itself in range. Once these neighbours are more than there are rows, all rows are compared.
    """
    many, width = len(queries), edges.shape[1]
    quick, asked = rows.astype(np.float32), queries.astype(np.float32)
    near_least = np.float32(least - 1e-5)  # what passes is compared again in double precision
    met, found = np.zeros((many, len(rows)), bool), np.zeros((many, len(rows)), bool)

    def compare(query: np.ndarray, row: np.ndarray) -> np.ndarray:
        cosines = np.einsum("nd,nd->n", quick[row], asked[query])
        met[query, row] = True
        found[query, row] = cosines >= near_least
        return cosines

    at = np.arange(many)
    view = np.tile(starts, (many, 1))
    similar = compare(np.repeat(at, len(starts)), view.ravel()).reshape(view.shape)
    been = np.zeros(view.shape, bool)
    while len(at):
        waiting = np.where(been, -2, similar)
        best = np.argpartition(-waiting, min(STRIDE, waiting.shape[1] - 1), axis=1)[:, :STRIDE]
        go = np.take_along_axis(waiting, best, 1) > -2
        np.put_along_axis(been, best, True, 1)
        near = np.where(go[:, :, None], edges[np.take_along_axis(view, best, 1)], starts[0]).reshape(len(at), -1)
        near.sort(axis=1)
        fresh = ~met[at[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        cosines = np.full(near.shape, -2, np.float32)
        cosines[fresh] = compare(np.repeat(at, fresh.sum(1)), near[fresh])
        view, similar = np.hstack([view, near]), np.hstack([similar, cosines])
        been = np.hstack([been, ~fresh])
        if view.shape[1] > beam:
            top = np.argpartition(-similar, beam - 1, axis=1)[:, :beam]
            view, similar, been = (np.take_along_axis(x, top, 1) for x in (view, similar, been))
        left = ~been.all(1)
        at, view, similar, been = at[left], view[left], similar[left], been[left]
    query, row = np.nonzero(found)
    crowded = np.zeros(many, bool)
    while len(query):
        crowded |= found.sum(1) * width > len(rows)
        row, query = row[~crowded[query]], query[~crowded[query]]
        pairs = np.unique(np.repeat(query, width) * len(rows) + edges[row].ravel())
        query, row = np.divmod(pairs, len(rows))
        fresh = ~met[query, row]
        query, row = query[fresh], row[fresh]
        further = compare(query, row) >= near_least
        query, row = query[further], row[further]
    found[crowded] = queries[crowded] @ rows.T >= least
    query, row = np.nonzero(found & ~crowded[:, None])
    found[query, row] = np.einsum("nd,nd->n", rows[row], queries[query]) >= least
    return found


def joining_links(groups: np.ndarray, asked: np.ndarray, indexed: np.ndarray,
                  found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those links that join two groups, after which both have the same number in ``groups``."""
    for one, near in zip(asked.tolist(), found):
        others = indexed[near]
        numbers, first = np.unique(groups[others], return_index=True)
        apart = numbers != groups[one]
        if apart.any():
            yield from ((one, other) for other in others[first[apart]].tolist())
            groups[np.isin(groups, numbers)] = groups[one]


def build_edges(shard: pa.Table) -> pa.Table:
    """Edges between the vectors that the shard's index holds."""
    shard = shard.filter(shard["indexed"])
    ids = shard["id"].to_numpy()
    edges = pruned_graph(unit_rows(shard["vector"].combine_chunks())) if len(ids) > 1 else [[]] * len(ids)
    return pa.table({"id": ids, "edges": pa.array([ids[e].tolist() if len(e) else [] for e in edges],
                                                  pa.list_(pa.int64()))})


def search_shard(shard: pa.Table, least: float, beam: int) -> pa.Table:
    """``id``, ``links`` to vectors at home here, and ``other`` ends of links that join components."""
    ids, copies = shard["id"].to_numpy(), shard["copies"].to_numpy()
    vectors = unit_rows(shard["vector"].combine_chunks())
    flags = lambda name: shard[name].to_numpy(zero_copy_only=False)
    indexed, asking = np.flatnonzero(flags("indexed")), np.flatnonzero(flags("asks"))
    counted = np.where(flags("home"), copies, 0)[indexed]  # so that each link counts in one shard
    rows = vectors[indexed]
    links, groups, pairs = np.zeros(len(ids), np.int64), np.arange(len(ids)), [(i, None) for i in asking.tolist()]
    if len(indexed) and len(asking):
        place = {x: i for i, x in enumerate(ids[indexed].tolist())}
        lists = shard["edges"].to_pylist()
        near = [[place[x] for x in lists[i] or () if x in place] for i in indexed]
        width = max(1, *map(len, near))
        edges = np.array([x + [i] * (width - len(x)) for i, x in enumerate(near)])
        spread = np.random.default_rng(3).choice(len(rows), min(4, len(rows)), replace=False)
        medoids = np.union1d((rows @ rows.mean(0)).argmax(), (rows @ rows[spread].T).argmax(0))
        for start in range(0, len(asking), AT_ONCE):
            part = asking[start:start + AT_ONCE]
            found = range_search(rows, edges, medoids, vectors[part], least, beam)
            found &= part[:, None] != indexed
            links[part] = found @ counted
            pairs += joining_links(groups, part, indexed, found)
    first = np.array([a for a, _ in pairs], np.int64)
    return pa.table({
        "id": ids[first], "links": pa.array([int(links[a]) if b is None else 0 for a, b in pairs], pa.int64()),
        "other": pa.array([None if b is None else int(ids[b]) for _, b in pairs], pa.int64())})


def borders_in_reach(rows: np.ndarray, centres: np.ndarray, apart: np.ndarray, reach: float) -> np.ndarray:
    """Which shards' borders are within ``reach`` of each row, the centres being ``apart`` so far.

    Halfway between two centres lies the border of their shards. What a shard is home to
    lies beyond it, so a row's neighbours within ``reach`` are all in the shards found.
    """
    near = rows @ centres.T
    home = near.argmax(1)
    return near.max(1, keepdims=True) - near <= reach * apart[home] + 1e-6


def find_links(nodes: DataFrame, centres: np.ndarray, overlap: int, least: float, reach: float,
               beam: int = BEAM) -> DataFrame:
    """Search results (see :func:`search_shard`) for all ``nodes``, of ``id, copies, vector``."""
    spark = nodes.sparkSession

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)).astype(np.float32)
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, len(b), AT_ONCE)):
            vectors = unit_rows(batch.column(2))
            order = np.argsort(-vectors @ centres.T, axis=1, kind="stable")[:, :overlap]
            held = np.zeros((len(batch), len(centres)), bool)
            np.put_along_axis(held, order, True, axis=1)
            asks = borders_in_reach(vectors, centres, apart, reach)
            rows, shards = np.nonzero(held | asks)
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(rows)) for c in batch.columns], pa.array(shards, pa.int32()),
                 pa.array(order[rows, 0] == shards), pa.array(held[rows, shards]), pa.array(asks[rows, shards])],
                ["id", "copies", "vector", "shard", "home", "held", "asks"])

    kind = nodes.schema["vector"].dataType.simpleString()
    dealt = stored(nodes.select("id", "copies", "vector").mapInArrow(
        deal, f"id long, copies long, vector {kind}, shard int, home boolean, held boolean, asks boolean"))
    # A crowded shard is indexed in parts and asked in turns: every turn meets every part.
    many = lambda flag: F.greatest(F.lit(1), F.ceil(F.count_if(flag) / (4 * SHARD_ROWS))).cast("int")
    sizes = dealt.groupBy("shard").agg(many(F.col("held")).alias("parts"), many(F.col("asks")).alias("turns"))
    own_part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    own_turn = F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int")
    place = lambda part, turn: F.struct(part.alias("part"), turn.alias("turn"))
    numbers = lambda name: F.sequence(F.lit(0), F.col(name) - 1)
    nowhere = F.array().cast("array<struct<part:int,turn:int>>")
    placed = (dealt.join(F.broadcast(sizes), "shard")  # at most MAX_SHARDS rows
              .withColumns({"own_part": own_part, "own_turn": own_turn})
              .withColumn("place", F.explode(F.array_union(
                  F.when(F.col("held"), F.transform(numbers("turns"), lambda t: place(F.col("own_part"), t)))
                  .otherwise(nowhere),
                  F.when(F.col("asks"), F.transform(numbers("parts"), lambda p: place(p, F.col("own_turn"))))
                  .otherwise(nowhere))))
              .select("id", "copies", "vector", "shard", "home", "place.part", "place.turn",
                      (F.col("held") & (F.col("place.part") == F.col("own_part"))).alias("indexed"),
                      (F.col("asks") & (F.col("place.turn") == F.col("own_turn"))).alias("asks"),
                      (F.col("place.turn") == F.col("own_turn")).alias("first")))
    edges = (placed.where("indexed AND first").groupBy("shard", "part")
             .applyInArrow(build_edges, "id long, edges array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    return stored(placed.drop("first").join(edges, "id")
                  .withColumn("edges", F.when(F.col("indexed"), F.col("edges")))
                  .groupBy("shard", "part", "turn").applyInArrow(
                      lambda shard: search_shard(shard, least, beam), "id long, links long, other long"))


def recall(nodes: DataFrame, found: DataFrame, least: float) -> float:
    """The share of links found, by comparing sampled vectors with all others."""
    sample = nodes.orderBy(F.xxhash64("id")).limit(AUDIT_SAMPLE).toArrow()
    ids, asked = sample["id"].to_numpy(), unit_rows(sample["vector"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            near = asked @ unit_rows(batch.column(2)).T >= least
            near &= ids[:, None] != batch.column(0).to_numpy()
            total += near @ batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["id", "true_links"])

    true = (nodes.select("id", "copies", "vector").mapInArrow(compare, "id long, true_links long")
            .groupBy("id").agg(F.sum("true_links").alias("true_links")))
    got = found.groupBy("id").agg(F.sum("links").alias("links"))
    row = true.join(got, "id", "left").agg(
        F.sum(F.least("links", "true_links")), F.sum("true_links")).first()
    return (row[0] or 0) / row[1] if row[1] else 1.0


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    least: float = 0.95, overlap: int = 3) -> DataFrame:
    """The links and the component of every vector.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of ``least`` or more),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``,
    true for the smallest of each component.

    Equal vectors are one node of the graph with a count, however many they are. Vectors that
    are NULL, zero, or have NULL or non-finite components link with nothing, nor do rows without
    an id. Only vectors of one length can link; each length is searched by itself, so there should
    be few. An empty table stays empty. Links
    are never wrong, but some may be missed; the search is repeated more widely if an audit
    finds under 98 % of them. If that doesn't help, a warning is logged, and under 90 % a
    RuntimeError is raised.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    fine = (F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(F.coalesce(fine, F.lit(False)), F.col("vector")))
    result = rows.where("vector IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    lengths = rows.where("vector IS NOT NULL").select(F.size("vector").alias("n")).distinct().orderBy("n")
    for length, in lengths.toLocalIterator():
        result = result.unionByName(link_vectors(rows.where(F.size("vector") == length), least, overlap))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_vectors(rows: DataFrame, least: float, overlap: int) -> DataFrame:
    """``vec_id, n_links, component_id`` of vectors that can all be compared with each other."""
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    many = nodes.count()
    sample = nodes.select("vector").sample(min(1.0, CENTRE_SAMPLE / many), 11).limit(2 * CENTRE_SAMPLE).toArrow()
    if not len(sample):
        sample = nodes.select("vector").limit(1).toArrow()
    points = unit_rows(sample["vector"].combine_chunks())
    centres = fit_centres(points, min(len(points), MAX_SHARDS, -(-many // SHARD_ROWS)))
    # No link is longer than this. Far fewer shards than it reaches hold nearly all links.
    longest = max(0.0, 2 - 2 * least) ** 0.5
    reach, beam = longest / 5, BEAM
    while True:
        found = find_links(nodes, centres, overlap, least, reach, beam)
        share = recall(nodes, found, least)
        if share >= LEAST_RECALL or reach >= longest:
            break
        reach, beam = min(2 * reach, longest), 4 * beam
    if share < RECALL_FLOOR:
        raise RuntimeError(f"only {100 * share:.1f} % of links found")
    if share < LEAST_RECALL:
        logging.getLogger(__name__).warning("only %.1f %% of links found", 100 * share)
    components = connected_components(
        found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    result = (nodes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return rows.join(result, "vector").select("vec_id", "n_links", "component_id")
