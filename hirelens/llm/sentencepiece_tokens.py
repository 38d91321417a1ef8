"""Encoding and decoding with a SentencePiece model on the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and normaliser settings are read
from there and rebuilt as a tokenizer that encodes whole batches on several threads. The
sentencepiece library confirms the ids of each word, and corrects them where the two differ.

Where the model has no piece that goes on past a word, texts are encoded word by word: each
new word goes through both libraries once, and its ids are remembered.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"  # the visible mark that stands for a space in pieces
#: Numbers that the model format gives to kinds of piece and of model.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Words whose ids a Python worker remembers before it starts afresh, and their greatest length.
REMEMBERED, LONG_WORD = 250_000, 100
#: New words that the rebuilt tokenizer encodes as one text.
TOGETHER = 64
#: The space in front of each word but the first, which every encoded word gets back.
BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?= *[^ ])")


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        number, wire = key >> 3, key & 7
        if wire == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(wire) or varint()
            yield number, message[at:at + size]
            at += size


def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer that a unigram or BPE model file describes."""
    parts = list(fields(model))
    pieces = []
    for piece in (dict(v) for n, v in ((n, fields(v)) for n, v in parts if n == 1)):
        pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                       piece.get(3, NORMAL)))
    trainer = dict(fields(next((v for n, v in parts if n == 2), b"")))
    rules = dict(fields(next((v for n, v in parts if n == 3), b"")))
    kinds = [kind for _, _, kind in pieces]
    unknown, by_bytes = kinds.index(UNKNOWN), BYTE in kinds

    if trainer.get(3, UNIGRAM) == UNIGRAM:
        # Control pieces never stand for text; a NUL in their name keeps them from matching.
        scores = [(name if kind != CONTROL else "\0" + name, score) for name, score, kind in pieces]
        tokenizer = Tokenizer(models.Unigram(scores, unknown, by_bytes))
    elif trainer[3] == BPE:
        usable = {name: score for name, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(name[:i], name[i:]) for name in sorted(usable, key=usable.get, reverse=True)
                  for i in range(1, len(name)) if name[:i] in usable and name[i:] in usable]
        tokenizer = Tokenizer(models.BPE({name: i for i, (name, _, _) in enumerate(pieces)}, merges,
                                         unk_token=pieces[unknown][0], fuse_unk=True,
                                         byte_fallback=by_bytes))
    else:
        raise ValueError("only unigram and BPE models have pieces with scores")
    tokenizer.add_tokens([name for name, _, kind in pieces if kind == USER_DEFINED])

    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules.get(4, 1):
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    steps += [normalizers.Prepend(" ")] if rules.get(3, 1) else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in name.lstrip(SPACE) for name, _, _ in pieces):
        # No piece goes on past a word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(SPACE, " ")]
        + ([decoders.Strip(" ", 1, 0)] if rules.get(3, 1) else []))
    return tokenizer


class Encoder:
    """Both readings of a model, and the ids of the words met so far."""

    def __init__(self, model: bytes):
        self.tokenizer = build_tokenizer(model)
        self.reference = SentencePieceProcessor(model_proto=model)
        rules = dict(fields(next((v for n, v in fields(model) if n == 3), b"")))
        # Words can stand alone if the normaliser only marks spaces and puts one in front.
        self.by_words = (self.tokenizer.pre_tokenizer is not None and not rules.get(2)
                         and not rules.get(4, 1) and bool(rules.get(3, 1)))
        self.ids: dict[str, bytes] = {}
        self.unequal: set[str] = set()

    def words(self, text: str) -> list[str]:
        """The parts of a text that can be encoded one by one."""
        if not self.by_words or SPACE in text:
            return [text]
        even = "  " not in text and text.strip(" ") == text
        return text.split(" ") if even else BETWEEN_WORDS.split(text)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The 32-bit ids of each text, and whether both libraries agree on them."""
        texts = [self.words(t) for t in texts]
        if len(self.ids) >= REMEMBERED:
            self.ids.clear()
            self.unequal.clear()
        fresh = list({word for words in texts for word in words}.difference(self.ids))
        right = self.reference.encode(fresh, num_threads=1)
        # The rebuilt tokenizer takes many words as one text, which costs it much less than one by
        # one. Its ids are kept where sentencepiece confirms them. Only if those of such a text
        # differ is each word encoded alone, and a word that still differs is corrected.
        together = TOGETHER if self.by_words else 1
        starts = range(0, len(fresh), together)
        joined = self.tokenizer.encode_batch_fast(
            [" ".join(fresh[i:i + together]) for i in starts], add_special_tokens=False)
        for i, own in zip(starts, joined):
            words, confirmed = fresh[i:i + together], right[i:i + together]
            found = array("i", own.ids)
            if found == array("i", chain.from_iterable(confirmed)):
                ends = list(accumulate(map(len, confirmed)))
                self.ids.update((word, found[start:end].tobytes()) for word, start, end in zip(words, [0, *ends], ends))
                continue
            for word, alone, ids in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), confirmed):
                self.ids[word] = array("i", alone.ids if alone.ids == ids else ids).tobytes()
                if alone.ids != ids:
                    self.unequal.add(word)
        ids = [b"".join(map(self.ids.__getitem__, words)) for words in texts]
        parity = [self.unequal.isdisjoint(words) for words in texts]
        for word in fresh:
            if len(word) > LONG_WORD:
                del self.ids[word]
                self.unequal.discard(word)
        return ids, parity


@lru_cache(maxsize=2)
def load(path: str | None) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Encoder(file.read())


def encode(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
           model: str | None = None, at_once: int = 64,
           keep_text: bool = False) -> DataFrame:
    """The token ids of every whole text, without begin and end tokens.

    Returns ``doc_id``, ``ids`` and ``parity``: whether the sentencepiece library confirms the
    rebuilt tokenizer's ids; where it doesn't, they are corrected. With ``keep_text`` there is the ``text``, too. ``model`` is the
    path of a SentencePiece model on every worker, by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names there.
    A NULL text has NULL ids, an empty one none. Repeated rows are encoded alike, and an
    empty table stays empty.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(model)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.slice(start, at_once)
                texts = part.column(1).to_pylist()
                ids, parity = encoder.encode([t or "" for t in texts])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)),
                    mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(parity), *[part.column(1)] * keep_text],
                    ["doc_id", "ids", "parity", *["text"] * keep_text])

    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, ids array<int>, parity boolean" + ", text string" * keep_text)


def decode(tokens: DataFrame, ids: str = "ids", output: str = "text",
           model: str | None = None, at_once: int = 64) -> DataFrame:
    """``tokens`` with the text that the token ids stand for; NULL ids give NULL.

    ``at_once`` rows are decoded together, which bounds the memory that their ids take.
    """

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load(model).tokenizer
        for batch in batches:
            texts = []
            for start in range(0, len(batch), at_once):
                part = [x if x is None else x.tolist() for x in batch.iloc[start:start + at_once]]
                decoded = tokenizer.decode_batch([x or [] for x in part], skip_special_tokens=False)
                texts += [None if x is None else t for x, t in zip(part, decoded)]
            yield pd.Series(texts, dtype=object)

    return tokens.withColumn(output, run(F.col(ids)))
