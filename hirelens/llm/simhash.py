"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in few bits. The 64 bits are cut into a
ring of segments, as many as one more than the allowed differences. If two
fingerprints link, then from some segment on, every chain of consecutive segments
stays within its share of the differences: none in the first segment, one at most in
the first two, two at most in the first three, and so on around the ring. So linked
fingerprints share the first segment whole and, of the four halves of the next two
segments, at least one of five pairs of halves. Those five pairs from each segment
are the join keys; the chain budgets prune what meets on a key, and the full
difference of those left decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.shared import connected_components, stored

#: Shingles whose bits are counted at a time, so that a very long text stays small in memory.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of one key that are compared in one go; larger keys are split into blocks.
BLOCK = 4096
#: Pairs of segment halves of which linked fingerprints share one; see the module's text.
SHARED_HALVES = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words stand between ASCII white space, with A-Z in lower case. A bit is set if
    it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in
                           zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``bits`` of each whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary"))
            .mapInArrow(compute, "doc_id long, bits long"))


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring; the widths differ by one at most."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chain_keys(bits: Column, distance: int) -> Column:
    """The join keys of a fingerprint: from every segment on, that segment and two halves
    of the next two. The key's number is in its lowest byte."""
    part = lambda first, width: F.shiftrightunsigned(bits, first).bitwiseAND((1 << width) - 1)
    ring, keys = segments(distance), []
    for i, (first, width) in enumerate(ring):
        halves = []
        for at, size in (ring[(i + 1) % len(ring)], ring[(i + 2) % len(ring)]):
            halves += [(at, size // 2), (at + size // 2, size - size // 2)]
        for n, (x, y) in enumerate(SHARED_HALVES):
            key = part(first, width)
            for half in (halves[x], halves[y]):
                key = F.shiftleft(key, half[1]).bitwiseOR(part(*half))
            keys.append(F.shiftleft(key, 8).bitwiseOR(F.lit(i * len(SHARED_HALVES) + n)))
    return F.array(*keys)


def chain_masks(start: int, distance: int) -> list[int]:
    """Masks of the chains of 2, 3, ... segments from ``start`` on; the last has all bits."""
    ring, mask, masks = segments(distance), 0, []
    for k in range(len(ring)):
        first, width = ring[(start + k) % len(ring)]
        mask |= ((1 << width) - 1) << first
        masks.append(mask)
    return masks[1:]


def spanning_links(bits: np.ndarray, masks: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of linked fingerprints: enough pairs to hold each cluster together,
    one fewer than it has members."""
    left = np.arange(len(bits))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            apart, near = bits[left] ^ bits[at], np.arange(len(left))
            for allowed, mask in enumerate(masks, 1):
                near = near[np.bitwise_count(apart[near] & np.uint64(mask)) <= allowed]
            for other in left[near].tolist():
                yield int(at), other
                reached.append(other)
            left = np.delete(left, near)


def shared_key_groups(keyed: DataFrame, block: int) -> DataFrame:
    """Bounded groups of fingerprints to compare: one row per key that several share.

    A key with over ``block`` fingerprints is dealt into blocks, and each pair of blocks
    is a group of its own, so that many tasks share the key's comparisons.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    return (keyed.join(sizes, "key")
            .withColumn("own", F.pmod(F.xxhash64("bits"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .groupBy("key", F.least("own", "other"), F.greatest("own", "other"))
            .agg(F.collect_list(F.struct("bits", "id")).alias("rows")).select("key", "rows"))


def links(groups: DataFrame, distance: int) -> DataFrame:
    """Pairs of ids, ``a`` and ``b``, that hold the clusters of every group together."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [chain_masks(i, distance) for i in range(distance + 1)]
        for batch in batches:
            starts = (batch.column(0).to_numpy() & 255) // len(SHARED_HALVES)
            edges, rows = batch.column(1).offsets.to_numpy(), batch.column(1).values
            bits, ids = (rows.field(i).to_numpy() for i in (0, 1))
            pairs = [(first + x, first + y) for start, first, end in zip(starts, edges, edges[1:])
                     for x, y in spanning_links(bits[first:end].view(np.uint64), masks[start])]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, distance: int = 4, block: int = 1024) -> DataFrame:
    """The near-duplicate component of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the
    smallest id reachable over links of at most ``distance`` differing bits, the document's
    own included. ``distance`` is from 2 to 7.

    Texts with equal fingerprints are one node of the search, however many they are. NULL
    and wordless texts have fingerprint 0 and link like all others. Repeated rows are
    returned as often as they come; a row without an id takes the component of its
    fingerprint, which is NULL if no row with an id has it. An empty table stays empty.
    """
    if not 2 <= distance <= 7:
        raise ValueError("distance has to be from 2 to 7")
    prints = stored(fingerprints(docs, doc_id, text, shingle))
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    keyed = nodes.where("id IS NOT NULL").select(
        "bits", "id", F.explode(chain_keys(F.col("bits"), distance)).alias("key"))
    components = connected_components(links(shared_key_groups(keyed, block), distance))
    nodes = nodes.join(components, "id", "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(nodes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
