"""Token counts by byte-pair merging, without building token ids.

A tokenizer file of the byte-level BPE kind lists which adjacent symbols merge
and in which order. Each word of a text starts as one symbol per byte; the
lowest-ranked adjacent pair merges until none is left, so a word's token count
is its bytes less its merges. A heap holds the candidate pairs and a linked list
the symbols, which keeps even a word of a million letters at n log n steps.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family divide a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Longer texts are read word by word instead of as one list of words.
LONG_TEXT = 1 << 20
#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, all others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def tokens_in_word(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once every listed pair has merged."""
    symbols, size = list(symbols), len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
             if pair in ranks]
    heapq.heapify(pairs)
    merges = 0
    while pairs:
        _, i, pair = heapq.heappop(pairs)
        j = after[i]
        if j >= size or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has merged with another neighbour meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[i] < size:
            before[after[i]] = i
        merges += 1
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < size:
                pair = (symbols[left], symbols[right])
                if pair in ranks:
                    heapq.heappush(pairs, (ranks[pair], left, pair))
    return size - merges


class WordCounts(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.letters = byte_letters()
        whole = [regex.escape(t["content"]) for t in spec.get("added_tokens", ())]
        self.whole = regex.compile("|".join(sorted(whole, key=len, reverse=True))) if whole else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = tokens_in_word([self.letters[b] for b in word.encode()], self.ranks)
        if len(word) < 100:
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.whole.split(text) if self.whole else [text]
        total = len(parts) - 1  # each added token inside the text is one token
        for part in parts:
            words = (WORDS.findall(part) if len(part) < LONG_TEXT
                     else (m[0] for m in WORDS.finditer(part)))
            total += sum(map(self.__getitem__, words))
        return total


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    """One table per Python worker, kept between tasks."""
    return WordCounts(path)


def with_token_counts(docs: DataFrame, text: str = "text", tokenizer: str | None = None,
                      output: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, readable on every worker; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names there. No begin,
    end or padding tokens are counted; an added token written out in a text
    counts as one. NULL and empty texts have 0 tokens. Each row is counted by
    itself: repeats are counted again, an empty table stays empty, and a column
    that is already called ``output`` is replaced.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_counts(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"],
                                                      "byte_bpe_50k.json"))
        for texts in batches:
            yield pd.Series([table.of_text(t) for t in texts], dtype="int64")

    return docs.withColumn(output, count(F.col(text)))
