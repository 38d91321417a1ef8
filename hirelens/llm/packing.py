"""Packing token sequences of fixed capacity from documents of any length.

The packing is planned over the histogram of piece lengths, never over the
documents: best-fit decreasing takes lengths from the longest down and puts each
into the fullest sequence that still has room. A histogram has at most as many
entries as a sequence has places, whatever the size of the corpus, so the plan
is made on the driver and is small. Pieces then take the planned slots by their
rank among pieces of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm.shared import stored
from hirelens.llm.token_counts import WORDS, byte_letters

#: Token ids are kept as little-endian unsigned 32-bit numbers.
ID_BYTES = 4
#: Runs of white space that are too long for tiktoken's word pattern.
LONG_SPACE = re.compile(r"\s{5000}")


class TextIds:
    """Token ids of whole texts as bytes, equal to those of the tokenizers library.

    The merges of a byte-level BPE file also serve tiktoken, which is several times faster. It
    joins any two neighbours that make up a known token, whatever pair the file lists for it. Both
    give the same ids as long as no known token is out of reach of its own merges, so those that
    are get left out: no text ever has them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        letters = byte_letters()
        known = [name for name in dict.fromkeys([*letters, *map("".join, merges)])
                 if len(self.tokenizer.model.tokenize(name)) == 1]
        value = {letter: byte for byte, letter in enumerate(letters)}
        self.fast = tiktoken.Encoding(
            "merges", pat_str=WORDS.pattern, special_tokens={},
            mergeable_ranks={bytes(value[x] for x in name): rank for rank, name in enumerate(known)})
        self.ids = np.array([spec["model"]["vocab"][name] for name in known], "<u4")

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(t in text for t in self.whole) or LONG_SPACE.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return self.ids[self.fast.encode_ordinary(text)].tobytes()


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    """One encoder per Python worker, kept between tasks."""
    return TextIds(path)


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """The token ids of every document, cut only where they exceed ``capacity``.

    Each document is its whole text's ids followed by ``end_id``; a NULL text is
    an empty one. Documents over ``capacity`` become full pieces, of which only
    the first may be shorter. Returns ``doc_id, piece, start, length,
    ids_crc32`` and, if asked for, the ``ids`` themselves. ``tokenizer`` is the
    path of a byte-level BPE file on every worker, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names there.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "byte_bpe_50k.json"))
        for batch in batches:
            rows, taken = [], []
            for at, value in enumerate(batch.column(1)):
                ids = encoder.of_text(value.as_py()) + end_id.to_bytes(ID_BYTES, "little")
                size = len(ids) // ID_BYTES
                first = size % capacity or capacity
                edges = [0, *range(first, size + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    own = ids[start * ID_BYTES:end * ID_BYTES]
                    taken.append(at)
                    rows.append((piece, start, end - start, zlib.crc32(own), own))
            piece, start, length, crc, own = zip(*rows) if rows else [()] * 5
            columns = {"doc_id": batch.column(0).take(pa.array(taken, pa.int64())),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(
                    [memoryview(x).cast("I").tolist() for x in own], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(doc_id, text).mapInArrow(cut, schema + ", ids array<long>" * with_ids)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Slots for ``counts[length]`` pieces of each length, best fit, longest first.

    Each row is a run of equal slots: ``length, first_rank, end_rank, each,
    sequence, offset``. The run's pieces fill consecutive sequences from
    ``sequence`` on, ``each`` of them per sequence, from ``offset`` on.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        for space in range(length, capacity + 1):
            each = space // length
            while rank < end and (room[space] or space == capacity):
                if room[space]:
                    first, many = room[space].pop()
                else:
                    first, many = opened, -(-(end - rank) // each)
                    opened += many
                full = min(many, (end - rank) // each)
                for n, size in ((full, each), (int(full < many), (end - rank) % each)):
                    if n and size and rank < end:
                        plan.append((length, rank, rank + n * size, size, first, capacity - space))
                        room[space - size * length].append((first, n))
                        rank, first, many = rank + n * size, first + n, many - n
                if many:
                    room[space].append((first, many))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    Needs a long ``length`` between 1 and ``capacity``; all other columns are
    kept and may be NULL or repeated, except earlier ones called like the added columns, which
    are replaced. Sequences have no gaps and no overlaps.
    Pieces of one length may be most of the table: they are ranked within
    buckets, and the buckets' counts give each bucket its first rank. An empty
    table stays empty.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The bucket has to be the same whenever a lost task is repeated, so the rows are stored first.
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id())
                  .withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets))))
    counts = rows.groupBy("length", "_bucket").agg(F.count("*").alias("n"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    if any(not n or not 0 < n <= capacity for n in histogram):
        raise ValueError(f"piece lengths have to be from 1 to {capacity}")
    plan = spark.createDataFrame(
        best_fit_plan(histogram, capacity),
        "_length long, _first long, _end long, _each long, _sequence long, _slot long")
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("_row")
    ranked = (rows.withColumn("_rank", F.row_number().over(within) - 1)
              .join(offsets, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The plan's size follows from the capacity alone, so it is always small enough to send around.
    nth = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
            .select(*[F.col(f"`{c}`") for c in pieces.columns],
                    (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_slot") + nth % F.col("_each") * F.col("length")).alias("offset")))
