"""Near-duplicates against brute force, and archives and chats against their input.

All rows here, the chat turns and pages among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelens.llm import chat, embedding_dedup, shared, simhash, warc


def smallest_reachable(ids, linked):
    """For each id the smallest one reachable, by plain label spreading."""
    label = np.array(ids)
    while True:
        new = np.where(linked, label[None, :], label.max()).min(1)
        new = np.minimum(new, label)
        if (new == label).all():
            return dict(zip(ids, label.tolist()))
        label = new


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7), (0, 1)]
    found = shared.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(1, 41)} | {99: 98, 100: 98}
    assert shared.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [2, 4, 7])
@pytest.mark.parametrize("block", [3, 1024])
def test_ring_chains_lose_no_link(spark, distance, block):
    random = np.random.default_rng(distance)
    bits = []
    for start in random.integers(0, 2**63, 40, dtype=np.uint64):
        for _ in range(6):
            bits.append(start)
            for bit in random.choice(64, random.integers(1, distance + 2), replace=False):
                start = start ^ np.uint64(1 << int(bit))
    bits = np.unique(np.array(bits, np.uint64))
    ids = list(range(len(bits)))
    want = smallest_reachable(ids, np.bitwise_count(bits[:, None] ^ bits) <= distance)
    keyed = spark.createDataFrame([*zip(bits.view(np.int64).tolist(), ids)], "bits long, id long").select(
        "bits", "id", F.explode(simhash.chain_keys(F.col("bits"), distance)).alias("key"))
    links = simhash.links(simhash.shared_key_groups(keyed, block), distance)
    found = dict(map(tuple, shared.connected_components(links).collect()))
    assert {i: found.get(i, i) for i in ids} == want


def test_near_copies_and_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (7, None), (8, " "), (8, " "), (None, text),
            (1, "something else entirely, and short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit(1))
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 9: 3, 7: 7, 8: 7, None: 3, 1: 1}
    assert {r.fingerprint for r in found if r.doc_id in (7, 8)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(300))
    rows = [(4, text("a")), (2, text("a")), (2, text("a")), (None, text("a")), (None, text("b")),
            (None, text("c")), (None, text("c")), (2, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 2), ("b", None), ("c", None), ("d", 2)]


def test_embedding_links_against_brute_force(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(150, 16))
    copies = base[:40].repeat(4, axis=0) + random.normal(size=(160, 16)) * 0.05
    rows = np.concatenate([base, copies, base[:10], base[:5] * 3]).astype("float32").astype(float)
    ids = [int(i) for i in random.permutation(len(rows))]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]),
           (1004, [None] + [1.0] * 15), (1005, [float("inf")] * 16)]
    short = [(1006, [1.0, 2.0]), (1007, [2.0, 4.0]), (1008, [2.0, -1.0]), (1009, [1.01, 2.0])]
    table = spark.createDataFrame([*zip(ids, rows.tolist()), *odd, *short], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(found) == len(rows) + len(odd) + len(short)
    assert [found[i][1:3] for i, _ in short] == [(2, 1006), (2, 1006), (0, 1008), (2, 1006)]
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)
    got = np.array([found[i].n_links for i in ids])
    true = linked.sum(1) - 1
    assert (got <= true).all() and got.sum() >= 0.9 * true.sum()
    want = smallest_reachable(ids, linked)
    assert sum(found[i].component_id == want[i] for i in ids) >= 0.95 * len(ids)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_links_reach_across_all_shards_of_a_large_cluster(spark):
    random = np.random.default_rng(4)
    rows = random.normal(size=16) + random.normal(size=(3000, 16)) * 0.1
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    nodes = spark.createDataFrame([(i, 1, r) for i, r in enumerate(rows.tolist())],
                                  "id long, copies long, vector array<double>")
    centres = embedding_dedup.fit_centres(unit, 40)
    longest = (2 - 2 * 0.95) ** 0.5
    found = embedding_dedup.find_links(nodes, centres, 3, 0.95, longest).groupBy("id").agg(F.sum("links")).collect()
    got = np.array([links for _, links in sorted(map(tuple, found))])
    assert len(got) == len(rows) and (got <= true).all() and got.sum() >= 0.98 * true.sum()


def test_archives_give_every_page_back(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}", f"<html><p>page number {i}</p>" + "<li>item</li>" * (i % 50))
             for i in range(300)]
    same = "y" * 200
    pages += [(900, "a", same), (800, "b", same), (1000, None, None), (1001, "c\r\nd", ""),
              (1002, "e", "short"), (1003, "f", "short"), (None, "g", "z" * 150)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write(warc.with_revisits(table), f"file://{tmp_path}/archives")
    found = {r.page_id: r for r in warc.read(archives).collect()}
    assert len(found) == len(pages) == sum(r.records for r in archives.collect())
    for page_id, _, html in pages:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        if page_id == 900:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 800, None)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, data)
    first = next((tmp_path / "archives").glob("*.zst")).read_bytes()[:4]
    assert first == warc.DICTIONARY_FRAME.to_bytes(4, "little")
    assert warc.read(warc.write(warc.with_revisits(table.limit(0)), f"file://{tmp_path}/none")).count() == 0


def test_full_archives_are_followed_by_others(spark, tmp_path):
    table = (spark.range(0, 3000, 1, 2).withColumnRenamed("id", "page_id")
             .withColumn("url", F.lit("u")).withColumn("html", F.sha2(F.col("page_id").cast("string"), 256)))
    archives = warc.write(warc.with_revisits(table), f"file://{tmp_path}/archives", archive_bytes=4096)
    assert archives.count() >= 6
    assert sorted(r.page_id for r in warc.read(archives).select("page_id").collect()) == [*range(3000)]


def test_a_payload_that_differs_from_its_digest_is_an_error(spark, tmp_path):
    # Deliberately wrong, made up for the test: the digest is that of another payload.
    page = {"page_id": 1, "url": "u", "payload": b"one", "refers_to": None,
            "digest": hashlib.sha256(b"two").hexdigest()}
    with open(tmp_path / "wrong.warc.zst", "wb") as file:
        warc.write_archive(iter([warc.record(page, "1970-01-01T00:00:00Z")]), file, 1 << 20)
    archives = spark.createDataFrame([(f"file://{tmp_path}/wrong.warc.zst",)], "path string")
    with pytest.raises(Exception, match="payload differs from its headers"):
        warc.read(archives).collect()


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bo b", "Hello"),
             (1, 2, "bo b", "Hello"), (1, 3, "ann", None), (2, 0, "system", "alone"), (3, None, None, "?")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.speaker): r for r in chat.rotate(table).collect()}
    assert set(found) == {(1, "ann"), (1, "bo_b"), (3, "unknown")}
    row = found[1, "bo_b"]
    assert row.text == ("<|im_start|>system\nBe kind.<|im_end|>\n"
                        "<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>assistant\nHello<|im_end|>\n"
                        "<|im_start|>user name=ann\n<|im_end|>\n")
    assert [row.text[a:b] for a, b in row.spans] == ["Hello<|im_end|>"]
    row = found[1, "ann"]
    assert [row.text[a:b] for a, b in row.spans] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    parts = chat.rotate(table, turns_per_part=2).where("conv_id = 1").collect()
    assert {(r.part, r.speaker) for r in parts} == {(0, "ann"), (0, "bo_b"), (1, "ann"), (1, "bo_b")}


def test_speakers_with_similar_names_stay_apart(spark):
    turns = [(1, 0, "\u0930\u093e\u092e", "a"), (1, 1, "\u0930\u0940\u092e", "b"), (1, 2, "\U0001f600", "c"),
             (1, 3, "\U0001f60e", "d"), (1, 4, None, "e"), (1, 5, "unknown", "f")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for size in 256, 6, 5:
        rows = chat.rotate(table, turns_per_part=size).collect()
        own = sorted(r.text[a:b][0] for r in rows for a, b in r.spans)
        assert own == [*"abcdef"] and all(len(r.spans) <= 1 for r in rows)
        assert {r.speaker for r in rows} == {turns[0][2], turns[1][2], "_", "unknown"}


def test_parts_of_a_long_conversation_give_it_whole_to_everyone(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1000, "ann", "a"), (1, 2000, "bo", "b"), (1, 3000, "ann", "c"),
             (1, 4000, "ann", "d"), (1, 5000, "ann", "e"), (1, 5000, "cy", "f"), (2, 7000, "ann", "short"),
             *[(None, 5, "ann", f"{i}") for i in range(10, 17)]]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    found = {(r.conv_id, r.speaker, r.part): r for r in chat.rotate(table, turns_per_part=3).collect()}
    assert set(found) == ({(1, s, p) for s in ("ann", "bo", "cy") for p in range(3)}
                          | {(None, "ann", p) for p in range(3)} | {(2, "ann", 0)})
    scene = "<|im_start|>system\nBe kind.<|im_end|>\n"
    for speaker, own in ("ann", "acde"), ("bo", "b"), ("cy", "f"):
        parts = [found[1, speaker, p] for p in range(3)]
        assert [r.n_turns for r in parts] == [3, 3, 1]
        assert all(r.text.startswith(scene) and r.text.count(scene) == 1 for r in parts)
        said = [line.removesuffix("<|im_end|>") for r in parts for line in r.text.split("\n")[3::2]]
        assert "".join(said) == "abcdef"
        assert "".join(r.text[a:b].removesuffix("<|im_end|>") for r in parts for a, b in r.spans) == own
    assert [found[None, "ann", p].n_turns for p in range(3)] == [3, 3, 1]
