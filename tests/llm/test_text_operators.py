"""The text operators against plain re-implementations, round trips and labels.

All rows here are made up for the tests; the labelled documents come from the test tables.
"""

from __future__ import annotations

import os
import random
import re
import struct
import zlib

import pytest

from hirelens.llm import (license_scan, packing, quality_classifier, quality_rules,
                          sentencepiece_tokens, token_counts)

TEXTS = [None, "", " \n\t", "one", "Ünïcode wörds 日本語 \U0001F600 here.", "a b c a b c a b c.",
         "same line here.\nsame line here.\n\nother | line | of | a menu |", "don't  stop\n \n x",
         "<|endoftext|> and  <|endoftext|>x", "word " * 3000, "x" * 20_000, "one", "%%% *** #a# 1,2"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns named like the operators' own outputs."""
    return spark.createDataFrame(
        [(i, t, True, 1.0) for i, t in enumerate(TEXTS)],
        "doc_id long, text string, kept boolean, score double").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_measures_match_a_plain_count(docs):
    rows = by_id(quality_rules.judge(docs, min_words=3))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = {k + n for v in places.values() if len(v) > 1 for k in v for n in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated))
        row = rows[i]
        assert want == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert row.base_failed == (len(words) < 3 or 2 * len(repeated) > len(words))


def test_failing_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    good = "This sentence has a proper end, and it says something. "
    rows = spark.createDataFrame(
        [(1, good * 9 + "\nHome | News | About us | Contact |"), (2, good + "\n" + "cut off in the " * 30),
         (3, good * 9)], "doc_id long, text string")
    found = by_id(quality_rules.judge(rows, min_words=20, max_repeated=1.0))
    assert (found[1].kept, found[2].kept, found[3].kept) == (True, False, True)
    assert found[1].clean_text == good * 9 and found[3].loss == 0
    kept = quality_rules.judge(rows, min_words=20, max_repeated=1.0).where("kept").select("doc_id")
    assert sorted(r[0] for r in kept.collect()) == [1, 3]


def test_page_furniture_is_weighed_against_the_line(spark):
    story = "They asked us to read more about the harbour, and so we spent the whole winter in its archive. " * 2
    lines = {story: False, "Read more.": True, "© 2020 Example. All rights reserved.": True,
             "Nous avons lu la suite.": False, "Lire la suite.": True, "TOUS DROITS RÉSERVÉS.": True,
             "Hier klicken!": True, "Haga clic aquí.": True, "Leer más.": True, "Unser Impressum.": True,
             "The blog inspired them.": False, " ": False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    fails = rows.select("line", quality_rules.line_fails(rows.line)).collect()
    assert dict(map(tuple, fails)) == lines


def test_token_counts_and_ids_equal_the_library(docs, spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counts = by_id(token_counts.with_token_counts(docs))
    assert [counts[i].n_tokens for i in range(len(TEXTS))] == [len(x) for x in ids]

    pieces = packing.token_pieces(docs, capacity=64, with_ids=True).collect()
    for i, own in enumerate(ids):
        parts = sorted((p.piece, p) for p in pieces if p.doc_id == i)
        joined = [x for _, p in parts for x in p.ids]
        assert joined == [*own, 0]
        assert all(p.length == 64 for _, p in parts[1:])
        for _, p in parts:
            assert p.start == sum(q.length for _, q in parts[:p.piece])
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{p.length}I", *p.ids))


def test_sequences_are_full_gapless_and_few(spark):
    draw = random.Random(4)
    lengths = [draw.randint(1, 100) for _ in range(900)] + [100] * 400  # one length is hot
    rows = spark.createDataFrame([(x, "extra") for x in lengths], "length long, sequence string")
    packed = packing.pack(rows, capacity=100).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(packed) == len(lengths)
    assert len(sequences) <= 1.01 * -(-sum(lengths) // 100) + 1
    assert packing.pack(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(rows, capacity=50)


def test_best_fit_plan_places_every_piece_once():
    counts = {60: 5, 50: 3, 40: 4, 10: 25, 1: 3}
    plan = packing.best_fit_plan(counts, 100)
    for length, many in counts.items():
        ranks = sorted((a, b) for size, a, b, *_ in plan if size == length)
        assert ranks[0][0] == 0 and ranks[-1][1] == many
        assert all(x[1] == y[0] for x, y in zip(ranks, ranks[1:]))


def test_sentencepiece_round_trip_and_parity(docs):
    encoded = sentencepiece_tokens.encode(docs, keep_text=True)
    rows = sentencepiece_tokens.decode(encoded, output="decoded").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.parity and r.decoded == r.text and (r.ids is None) == (r.text is None)


def test_unigram_models_are_rebuilt():
    """A tiny unigram model, written by hand, gives the ids of the sentencepiece library."""
    from sentencepiece import SentencePieceProcessor

    def field(number, value):
        if isinstance(value, int):
            return bytes([number << 3, value])
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        return bytes([number << 3 | 2, len(value)]) + value

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -3.0, 1), ("a", -2.0, 1),
              ("b", -2.5, 1), ("ab", -3.0, 1), ("▁a", -2.2, 1), ("▁ab", -6.0, 1), ("bb", -4.0, 1)]
    model = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    model += field(2, field(3, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 1))
    library, own = SentencePieceProcessor(model_proto=model), sentencepiece_tokens.build_tokenizer(model)
    for text in ("ab", "a b  abb", " bba ", "", "abba b", "aab bab"):
        assert own.encode(text, add_special_tokens=False).ids == library.encode(text), text


def test_license_templates(spark):
    mit = re.sub(r"<\d+>", "the example authors", license_scan.TEMPLATES["MIT"])
    whole, short = mit.replace("[", "").replace("]", ""), re.sub(r"\[.*?\]", "", mit)
    texts = [None, "", f"x y {whole.upper()} z", short, short.replace("merge", "mix"),
             "CC-BY, cc by\nCC  by", "all rights-reserved", "general publicly license"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {i: [(m.label, m.start) for m in r.matches] for i, r in by_id(license_scan.scan(rows)).items()}
    assert found == {0: [], 1: [], 2: [("MIT", 2)], 3: [("MIT", 0)], 4: [],
                     5: [("cc-by", 0), ("cc-by", 2), ("cc-by", 4)], 6: [("reserved", 0)], 7: []}


def test_more_licenses_are_recognised(spark):
    bsd = [license_scan.BSD_CLAUSES, license_scan.BSD_THIRD_CLAUSE, license_scan.BSD_DISCLAIMER]
    bsd = [re.sub(r"<\d+>", "the example authors", part).replace("[", "").replace("]", "") for part in bsd]
    free = ("This library is free software; you can redistribute it and/or modify it under the terms of the"
            " GNU {} General Public License as published by the Free Software Foundation; either version"
            " 2.1 of the License, or (at your option) any later version.")
    texts = {"BSD-2-Clause": bsd[0] + bsd[2], "BSD-3-Clause": "".join(bsd),
             "LGPL-notice": free.format("Lesser"), "AGPL-notice": free.format("Affero"),
             "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."}
    rows = spark.createDataFrame([*enumerate(texts.values())], "doc_id long, text string")
    found = by_id(license_scan.scan(rows))
    assert [{m.label for m in found[i].matches} - {"gpl"} for i in range(len(texts))] == [{x} for x in texts]


def test_whole_licenses_match_only_unchanged(spark):
    rows = []
    for name in license_scan.WHOLE_LICENSES:
        body = license_scan.terms(name)
        middle = body.index(" not ", len(body) // 2)
        rows += [(f"{name}-text", "Title\n" + " ".join(body.split()) + "\nEND"),
                 (f"{name} changed", body[:middle] + body[middle + 4:]),
                 (f"{name} begun", body[:300])]
    found = by_id(license_scan.scan(spark.createDataFrame(rows, "doc_id string, text string")))
    whole = {i: {m.label for m in r.matches if m.label.endswith("-text")} for i, r in found.items()}
    assert whole == {i: {i} if i.endswith("-text") else set() for i, _ in rows}


def test_license_places_equal_a_plain_search(spark):
    """Random texts of a few words, so that phrases overlap, repeat and break off."""
    draw = random.Random(6)
    words = ["cc", "by", "CC-BY", "general", "public", "License", "all rights", "reserved", "é", "x1"]
    texts = [draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(200)]
    found = by_id(license_scan.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        want = sorted((k, label) for label, phrase in license_scan.PHRASES.items() for k in range(len(own))
                      if own[k:k + len(phrase.split())] == phrase.split())
        assert found[i].n_words == len(own)
        assert sorted((m.start, m.label) for m in found[i].matches) == want


def test_classifier_agrees_with_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_classifier.classify(docs).join(labels, "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_classifier_takes_odd_and_empty_tables(docs):
    assert quality_classifier.classify(docs).count() == len(TEXTS)
    assert quality_classifier.classify(docs.limit(0)).columns == ["doc_id", "text", "score", "kept"]
