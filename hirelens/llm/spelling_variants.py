"""Words that are one letter apart, and the frequent form that each rare spelling stands for.

All words are laid into two tries, one read forwards and one backwards, whose nodes are numbered.
A word cut at any place is then a pair of numbers: the node of what comes before and the node of
what comes after. Words that give the same pair when a letter is left out differ in that letter; a
pair that another word gives uncut is that word with a letter inserted. So exact neighbours meet
in one equi-join on two integers, and at most one word for each letter shares a pair.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import count, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.shared import attach, stored

#: Letters of a word: ASCII and the rest of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
#: Characters from which on a text's words are taken one at a time.
LONG_TEXT = 1_000_000
#: Nodes that one partition can number.
PART_NODES = 1 << 36
#: How a word came to a pair of nodes: whole, or without one letter. Where letters repeat, as in
#: "aa", leaving out any of them gives the same word; only the first one counts as an insertion.
WHOLE, SHORTER, REPEATED = 0, 1, 2


def border_paths(edges: list[tuple[int, str, str]]) -> dict[int, tuple[str, list[int]]]:
    """The nodes that each partition but the first shares with the one before it.

    ``edges`` has each partition's number, first and last word, in order. Returns the common
    beginning of the words on both sides and the numbers of its nodes, the root's 0 included.
    """
    numbers, paths, path = count(1), {}, [0]
    for (_, first, last), (part, after, _) in pairwise(edges):
        beginning = commonprefix([last, after])
        path = path[:min(len(commonprefix([first, last])), len(beginning)) + 1]
        path = path + [next(numbers) for _ in range(len(beginning) + 1 - len(path))]
        paths[part] = beginning, path
    return paths


def trie_paths(words: DataFrame) -> DataFrame:
    """``words`` with a ``path``: the numbers of the trie nodes from the root to the whole word.

    Takes distinct words in ``word``, and adds their ``place`` in ascending order too. Each task
    numbers the nodes of a sorted range of words; the driver only sees the words at its ends.
    """
    ordered = stored(words.repartitionByRange("word").sortWithinPartitions("word")
                     .withColumn("part", F.spark_partition_id()))
    edges = [tuple(r) for r in ordered.groupBy("part").agg(F.min("word"), F.max("word")).orderBy("part").collect()]
    paths = border_paths(edges)
    leaving = {part: paths[after] for (part, *_), (after, *_) in pairwise(edges)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found, places = [], []
            for word in batch.column("word").to_pylist():
                if before is None:
                    part = batch.column("part")[0].as_py()
                    before, path = paths.get(part, ("", [0]))
                    end, end_path = leaving.get(part, ("", [0]))
                    fresh, place = count((part + 1) * PART_NODES), count(part * PART_NODES)
                path = path[:len(commonprefix([before, word])) + 1]
                path += end_path[len(path):len(commonprefix([end, word])) + 1]
                path += [next(fresh) for _ in range(len(word) + 1 - len(path))]
                before = word
                found.append(path)
                places.append(next(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.int64())],
                [*batch.schema.names[:-1], "path", "place"])

    schema = ", ".join(f"{c} {t}" for c, t in words.dtypes)
    return ordered.mapInArrow(number, f"{schema}, path array<long>, place long")


def neighbours(words: DataFrame) -> DataFrame:
    """For distinct words with a count ``n``: ``word, n, place, n_near, near``.

    ``near`` is the most frequent word one letter away, as its ``n`` and negative ``place``, so of
    equally frequent ones the first in alphabetical order.
    """
    ends = trie_paths(words.select(F.reverse("word").alias("word"))).select(
        F.reverse("word").alias("word"), F.col("path").alias("ends"))
    both = stored(trie_paths(words.select("word", "n")).join(ends, "word").withColumn("letters", F.split("word", "")))
    cut = lambda i, left_out, kind: F.struct(
        F.get("path", i).alias("before"), F.get("ends", F.size("path") - 1 - i - left_out).alias("after"),
        kind.cast("int").alias("kind"))
    repeats = lambda i: (i > 0) & (F.get("letters", i) == F.get("letters", i - 1))
    cuts = F.concat(
        F.transform(F.sequence(F.lit(0), F.size("path") - 1), lambda i: cut(i, 0, F.lit(WHOLE))),
        F.transform(F.sequence(F.lit(0), F.size("path") - 2),
                    lambda i: cut(i, 1, F.when(repeats(i), REPEATED).otherwise(SHORTER))))
    # At most one whole word, and one shortened word for each letter, share a pair.
    meeting = (both.select("n", (-F.col("place")).alias("place"), F.explode(cuts).alias("cut"))
               .groupBy("cut.before", "cut.after")
               .agg(F.collect_list(F.struct("n", "place", "cut.kind")).alias("words"))
               .where("size(words) > 1").select(F.sort_array("words", False).alias("words")))
    near = lambda x, y: (x["place"] != y["place"]) & ((x["kind"] + y["kind"] == SHORTER)
                                                      | ((x["kind"] != WHOLE) & (y["kind"] != WHOLE)))
    found = meeting.select(F.explode(F.transform("words", lambda x: F.struct(
        (-x["place"]).alias("place"), F.filter("words", lambda y: near(x, y)).alias("near")))).alias("x"))
    counted = found.groupBy("x.place").agg(
        F.sum(F.size("x.near")).alias("n_near"), F.max(F.get("x.near", F.lit(0))).alias("near"))
    return (both.select("word", "n", "place").join(counted, "place", "left")
            .withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("long"))))


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 6,
                least: int = 5, slip: int | None = None) -> DataFrame:
    """``word, n`` for every word of at least ``shortest`` letters found ``least`` times or more.

    Only A to Z are lower-cased. With ``slip``, about one in so many words of a document loses a
    letter, always the same one, to see how well such slips are found again. NULL texts have no
    words, repeated rows count again.
    """
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")
    lower = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

    def slipped(number: int | None, word: str) -> str:
        at = zlib.crc32(f"{'' if number is None else number}:{word}".encode())
        return word if at % slip else word[:at % len(word)] + word[at % len(word) + 1:]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for number, whole in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                whole = (whole.as_py() or b"").translate(lower).decode()
                found = words.findall(whole) if len(whole) < LONG_TEXT else (m[0] for m in words.finditer(whole))
                if slip:
                    for word, times in Counter(found).items():
                        total[slipped(number, word)] += times
                else:
                    total.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                             ["word", "n"])

    return (docs.select(doc_id, text).mapInArrow(tally, "word string, n long")
            .where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """The usual form of every word, for distinct words in ``word`` with their counts ``n``.

    Words are near if one inserted, deleted or replaced letter turns one into the other. Returns
    ``word``; ``form``, its most frequent near word (of equally frequent ones the first in
    code-point order) if that is at least ``factor`` times as frequent, else NULL; ``root``, where
    following the forms ends, the word itself if it has none; ``n``; ``n_near``, how many near
    words there are; and ``form_n``, the form's count. An empty table stays empty.
    """
    near = stored(neighbours(words).withColumn(
        "form_place", F.when(F.col("near.n") >= factor * F.col("n"), -F.col("near.place"))))
    most = near.agg(F.max("n")).first()[0] or 1
    root = near.where("form_place IS NOT NULL").select("place", F.col("form_place").alias("root_place"))
    # Counts grow by the factor at each step, so chains are short. Each round doubles the steps.
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, factor))))):
        root = stored(root)
        ahead = root.select(F.col("place").alias("root_place"), F.col("root_place").alias("next"))
        root = attach(root, ahead, "root_place").select("place", F.coalesce("next", "root_place").alias("root_place"))
    linked = stored(near.join(root, "place", "left"))
    names = near.select("place", "word", "n")
    linked = stored(attach(linked, names.select(F.col("place").alias("form_place"), F.col("word").alias("form"),
                                                F.col("n").alias("form_n")), "form_place"))
    linked = attach(linked, names.select(F.col("place").alias("root_place"), F.col("word").alias("root")), "root_place")
    return linked.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
