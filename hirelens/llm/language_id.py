"""Language identification with one byte context tree per language.

A tree holds how often each byte followed each context of up to ``ORDER`` bytes. A text's code
length in a language is what prediction by partial matching would spend on it: each byte is
coded in the longest context that the tree knows; if it never followed that context, an escape
is paid and the next shorter context is tried. The counts don't change while a text is read, so
all costs are worked out beforehand, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of context at most.
ORDER = 4
#: Bytes of text that each language is learned from (whole texts, so a little more or less).
LEARN_BYTES = 2_000_000
#: Nodes of all trees together. The model takes about 8 bytes for each node and language.
NODES = 1 << 18
#: Never part of UTF-8, so no context reaches across it.
BREAK = b"\xff"
#: Bytes that are scored at a time.
WINDOW = 1 << 20

UNKNOWN = "und"


class Trees(NamedTuple):
    """The context trees of all languages, laid over each other.

    ``grams`` are the nodes in ascending order: byte strings as numbers, with their length above
    the highest byte. The rows of ``bits`` and ``open`` belong to them, the columns to languages.
    """

    languages: list[str]
    grams: np.ndarray
    bits: np.ndarray
    open: np.ndarray


def last_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """For each place the ``length`` bytes that end there, as a node number."""
    key = np.full(len(data), length << 8 * (ORDER + 1), np.int64)
    for back in range(length):
        key[back:] |= data[:len(data) - back].astype(np.int64) << 8 * back
    return key


def count_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All byte strings of up to ``ORDER + 1`` bytes in the texts, and how often each occurs."""
    data = np.frombuffer(BREAK * (ORDER + 1) + BREAK.join(texts), np.uint8)
    since = np.arange(len(data)) - np.maximum.accumulate(np.where(data == 255, np.arange(len(data)), 0))
    found = [np.unique(last_bytes(data, n)[since >= n], return_counts=True) for n in range(1, ORDER + 2)]
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


def build_trees(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> Trees:
    """Work out what each byte costs after each context, for every language.

    With a byte string's count, those of its beginning and of its end have to be given too.
    """
    top = 8 * (ORDER + 1)
    grams = np.unique(np.append(gram, 0))  # 0 is the empty context
    length, value = grams >> top, grams & ((1 << top) - 1)
    shorter = np.maximum(length - 1, 0)
    context = np.searchsorted(grams, shorter << top | value >> 8)
    suffix = np.searchsorted(grams, shorter << top | value & ((1 << 8 * shorter) - 1))
    counts = np.zeros((len(grams), len(languages)))
    counts[np.searchsorted(grams, gram), language] = count
    total, kinds = np.zeros_like(counts), np.zeros_like(counts)
    np.add.at(total, context[1:], counts[1:])
    np.add.at(kinds, context[1:], counts[1:] > 0)
    escape = np.where(kinds > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
    open_ = escape.copy()  # escapes from a context down through all shorter ones
    cost = escape + 8  # a byte that the language has never seen
    for n in range(1, ORDER + 2):
        at = np.flatnonzero(length == n)
        open_[at] += open_[suffix[at]]
        seen = np.log2(np.maximum((total + kinds)[context[at]], 1) / np.maximum(counts[at], 1))
        below = cost[suffix[at]] if n > 1 else np.full_like(seen, 8)
        cost[at] = np.where(counts[at] > 0, seen, escape[context[at]] + below)
    # The escapes down to where a byte is coded are those of the whole context less those left.
    # What the next byte's context may cost is added here, so a text's length is one plain sum.
    after = np.where(length <= ORDER, np.arange(len(grams)), suffix)
    bits = cost - open_[context] + open_[after]
    bits[0] = cost[0]
    return Trees(languages, grams, bits.astype(np.float32), open_[after].astype(np.float32))


def longest_known(data: np.ndarray, trees: Trees) -> np.ndarray:
    """For each place the row of the longest node that ends there."""
    found, left = np.zeros(len(data), np.int64), np.arange(len(data))
    for length in range(ORDER + 1, 0, -1):
        low, high = np.searchsorted(trees.grams, np.array([length, length + 1]) << 8 * (ORDER + 1))
        if low == high:
            continue
        key, grams = last_bytes(data, length)[left], trees.grams[low:high]
        at = np.minimum(np.searchsorted(grams, key), len(grams) - 1)
        hit = grams[at] == key
        found[left[hit]] = low + at[hit]
        left = left[~hit]
    return found


def code_lengths(texts: list[bytes], trees: Trees) -> np.ndarray:
    """Bits that each text takes in each language."""
    total = np.zeros((len(texts), len(trees.languages)))
    lead = ORDER + 1
    data = np.frombuffer(BREAK * lead + b"".join(t + BREAK for t in texts), np.uint8)
    ends = lead + np.cumsum([len(t) + 1 for t in texts]) - 1
    for start in range(lead, len(data), WINDOW):
        part = data[start - lead:start + WINDOW]
        at = longest_known(part, trees)
        bits = trees.bits[at[lead:]]
        stop = start + len(bits)
        first, last = np.searchsorted(ends, [start, stop - 1])
        close = ends[first:last + 1]
        close = close[close < stop] - start
        # At a text's end, the context left open is taken back, and the first one's is added.
        bits[close] = trees.open[0] - np.where((part[close + lead - 1] == 255)[:, None], trees.open[0],
                                               trees.open[at[close + lead - 1]])
        begins = np.append(0, close + 1)
        begins = begins[begins < len(bits)]
        total[first:first + len(begins)] += np.add.reduceat(bits, begins, axis=0, dtype=float)
    return total


def learn(labelled: DataFrame, text: str = "text", language: str = "lang",
          learn_bytes: int = LEARN_BYTES, nodes: int = NODES) -> Trees:
    """Context trees from rows with a text and its language; others are passed over.

    Each language is learned from about ``learn_bytes`` of text in rows picked at random, and
    keeps its most frequent nodes, at most an equal share of ``nodes``. Repeated rows count as
    often as they are picked. Without any usable row there are no languages.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).where(
        "language IS NOT NULL AND text != ''")
    sizes = {r[0]: r[1] for r in rows.groupBy("language").agg(F.sum(F.octet_length("text"))).collect()}
    languages = sorted(sizes)
    if not languages:
        return Trees([], *[np.zeros(0)] * 3)
    number = {name: i for i, name in enumerate(languages)}
    picked = rows.sampleBy("language", {k: min(1.0, learn_bytes / n) for k, n in sizes.items()}, 17)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for name in np.unique(names):
                grams, counts = count_grams([texts[i] for i in np.flatnonzero(names == name)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), name)), pa.array(grams), pa.array(counts)],
                    ["language", "gram", "count"])

    counted = (picked.mapInArrow(count, "language long, gram long, count long")
               .groupBy("language", "gram").agg(F.sum("count").alias("count")).persist())
    try:
        floors = [0] * len(languages)
        kept = [0] * len(languages)
        full = set()
        for name, size, grams in (counted.groupBy("language", "count").agg(F.count("*").alias("grams"))
                                  .orderBy("language", F.desc("count")).toLocalIterator()):
            kept[name] += grams
            if name not in full and kept[name] > nodes // len(languages):
                full.add(name)
                floors[name] = size
        floor = F.element_at(F.array(*map(F.lit, floors)), (F.col("language") + 1).cast("int"))
        table = counted.where(F.col("count") > floor).toArrow()  # at most ``nodes`` rows
    finally:
        counted.unpersist()
    return build_trees(languages, *(table[c].to_numpy() for c in ("language", "gram", "count")))


def identify(docs: DataFrame, trees: Trees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``: how likely that language is, from 0 to 1, if
    one of the learned ones is right and all are equally common. NULL texts and those without a
    letter are ``und`` with a score of 0, and so are all texts if no language was learned. Each row
    is judged by itself, so repeated rows get equal results; an empty table stays empty. Of
    languages that do equally well, the first in alphabetical order is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    languages = len(trees.languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            if languages:
                bits = code_lengths(texts, shared.value)
                best = bits.argmin(1)
                sure = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                names = pa.array(shared.value.languages).take(pa.array(best))
            else:
                names, sure = pa.nulls(len(texts), pa.string()), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(sure), batch.column(2)],
                                             ["doc_id", "language", "sure", "letters"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(score, f"doc_id {kind}, language string, sure double, letters boolean")
    known = F.col("letters") & F.col("language").isNotNull()
    return found.select("doc_id", F.when(known, F.col("language")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(known, F.col("sure")).otherwise(0.0).alias("score"))
