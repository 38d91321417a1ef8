"""Language identification, the conversation trie and spelling variants against brute force.

All texts and chat turns here are made up for the tests, unless they come from the test tables.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import conversation_trie, language_id, queries, spelling_variants
from hirelens.llm.shared import attach

ENGLISH = ["the cat sat on the mat", "the dog ate the bone", "x"]
GERMAN = ["der hund und die katze", "das haus über dem see"]


def plain_code_length(learned, text):
    """What coding byte by byte costs, with escapes to shorter and shorter contexts."""
    after = defaultdict(Counter)
    for known in map(str.encode, learned):
        for i, byte in enumerate(known):
            for k in range(min(i, language_id.ORDER) + 1):
                after[known[i - k:i]][byte] += 1
    bits, text = 0, text.encode()
    for i, byte in enumerate(text):
        for k in range(min(i, language_id.ORDER), -1, -1):
            if seen := after.get(text[i - k:i]):
                room = sum(seen.values()) + len(seen)
                if byte in seen:
                    bits += math.log2(room / seen[byte])
                    break
                bits += math.log2(room / len(seen))
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_code_lengths_are_those_of_a_plain_coder(monkeypatch, window):
    monkeypatch.setattr(language_id, "WINDOW", window)
    counted = [language_id.count_grams([t.encode() for t in texts]) for texts in (ENGLISH, GERMAN)]
    trees = language_id.build_trees(
        ["en", "de"], np.repeat([0, 1], [len(g) for g, _ in counted]), *map(np.concatenate, zip(*counted)))
    texts = ["the cat und", "", "über!", "t", "katze the mat on hunde", "日本"]
    got = language_id.code_lengths([t.encode() for t in texts], trees)
    want = [[plain_code_length(ENGLISH, t), plain_code_length(GERMAN, t)] for t in texts]
    assert np.allclose(got, want, atol=1e-3)


def test_languages_of_odd_rows(spark):
    rows = [(i, t, lang, 1.0) for i, (t, lang) in enumerate(
        [*[(t, "en") for t in ENGLISH], *[(t, "de") for t in GERMAN], (None, "fr"), ("the cat", None)])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    trees = language_id.learn(labelled)
    assert trees.languages == ["de", "en"]
    asked = spark.createDataFrame(
        [(1, "the dog sat", 0.5), (2, "die katze und das haus", 0.5), (3, None, None), (4, "12 !? 3", 0.1),
         (5, "", 0.1), (1, "the dog sat", 0.5), (None, "the mat " * 50_000, 0.5)],
        "doc_id long, text string, score double")
    found = sorted((r.doc_id or 0, r.lang_pred) for r in language_id.identify(asked, trees).collect())
    assert found == [(0, "en"), (1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    assert all(0 <= r.score <= 1 for r in language_id.identify(asked, trees).collect())
    assert language_id.identify(asked.limit(0), trees).count() == 0
    nothing = language_id.learn(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_nodes_of_large_trees_are_limited(spark):
    labelled = spark.createDataFrame([("en", t) for t in ENGLISH] + [("de", t) for t in GERMAN], "lang string, text string")
    trees = language_id.learn(labelled, nodes=60)
    assert len(trees.grams) <= 61 and trees.bits.shape == (len(trees.grams), 2)


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.identify_languages(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    right, all_ = found.where("held_out").join(docs, "doc_id").agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert all_ > 100 and right >= 0.97 * all_


def plain_trie(rows, graft):
    own, members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    for conv in sorted(own):
        many = zlib.crc32(str(conv).encode()) % 9 if graft else 0
        turns = tuple(own.get(conv - conv % 5, [])[:many] + own[conv][many:])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(members[node]) - 1) * size
    return Counter(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(below[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.fixture(scope="module")
def chats():
    """Chats with few different turns, repeated rows, NULLs, a long one and many equal ones."""
    dice = random.Random(4)
    rows = [(c, t, dice.choice(["user", "assistant", None]), dice.choice(["hi", "hé", "", None]))
            for c in range(60) for t in range(dice.randrange(1, 7))]
    rows += [(c, t, "user", "same") for c in range(100, 1300) for t in (1, 2)]
    rows += [(2000, t % 300, "user", f"turn {t}") for t in range(600)]
    return rows + rows[:5] + [(3, None, "system", "first"), (None, 1, "user", "nobody"), (4001, 1, "user", "alone")]


@pytest.mark.parametrize("graft", [False, True])
def test_trie_equals_a_plain_one(spark, chats, graft, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PART", 100)
    monkeypatch.setattr(conversation_trie, "PIECE", 7)
    table = spark.createDataFrame([(*r, 1) for r in chats], "conv_id long, turn long, role string, text string, depth int")
    conv = F.col("conv_id")
    how = dict(base=conv - conv % 5, shared=F.crc32(conv.cast("string")) % 9, most=8) if graft else {}
    found = conversation_trie.prefix_trie(table.repartition(5), **how)
    assert Counter(map(tuple, found.collect())) == plain_trie(chats, graft)
    assert conversation_trie.prefix_trie(table.limit(0), **how).count() == 0


def test_trie_query_over_odd_tables(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    found = queries.share_prefixes(spark, odd)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                             "saved_tokens", "ends_sha256"]
    assert Counter(map(tuple, found.collect())) == plain_trie(map(tuple, rows), True)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    dice = random.Random(8)
    counts = {"".join(dice.choice("abé") for _ in range(dice.randrange(1, 7))): dice.choice([5, 6, 30, 200, 1000])
              for _ in range(400)} | {"q" * 3000: 9, "q" * 2999: 50}
    words = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, place int").repartition(6)
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r.word: tuple(r) for r in spelling_variants.group_variants(words.drop("place")).collect()}
    assert got == {w: (w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert spelling_variants.group_variants(words.drop("place").limit(0)).count() == 0


def test_words_are_counted_after_slips(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LONG_TEXT", 300)
    texts = [None, "", "Straße STRASSE straße x", "naïve Ünicode_words and日words ÀÉ", "letter " * 500, "letter " * 500]
    rows = [(i // 2 * 7, t) for i, t in enumerate(texts * 3)] + [(None, "letter")]
    want = Counter()
    for number, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            at = zlib.crc32(f"{'' if number is None else number}:{word}".encode())
            if at % 3 == 0:
                word = word[:at % len(word)] + word[at % len(word) + 1:]
            want[word] += len(word) > 4
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = spelling_variants.count_words(docs, shortest=5, least=2, slip=3)
    assert dict(map(tuple, got.collect())) == {w: n for w, n in want.items() if n > 1}


def test_frequent_keys_find_their_row(spark):
    facts = spark.createDataFrame([(i, 1 if i % 2 else i) for i in range(3000)] + [(-1, None), (-2, 9999)], "id long, key long")
    table = spark.createDataFrame([(i, i * 10) for i in range(0, 3000, 3)] + [(1, 10)], "key long, value long")
    plain = facts.join(table, "key", "left").select("id", "key", "value")
    assert Counter(map(tuple, attach(facts, table, "key").select("id", "key", "value").collect())) == Counter(map(tuple, plain.collect()))
