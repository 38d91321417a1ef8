"""Each operator over a folder of tables, as functions of ``(spark, root)``.

They read the whole table, call the operator with its production settings and derive
compact columns from its output, so that results can be kept and compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (chat, conversation_trie, embedding_dedup, language_id, license_scan, packing,
                          quality_classifier, quality_rules, sentencepiece_tokens, simhash,
                          spelling_variants, token_counts, warc)
from hirelens.llm.shared import read_table, stored
from hirelens.session import checkpoint_root


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return quality_rules.judge(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "loss")


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = sentencepiece_tokens.encode(docs, keep_text=True)
    return sentencepiece_tokens.decode(encoded, output="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "parity",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def count_tokens(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, root, "documents")))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_classifier.classify(docs).select("doc_id", "score", "kept")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and templates found in every document."""
    found = license_scan.scan(read_table(spark, root, "documents"))
    phrases = F.filter("matches", lambda m: m["label"].isin(*license_scan.PHRASES))
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda places: F.array_join(
        F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"), "score")


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and component of every vector."""
    return embedding_dedup.near_duplicates(read_table(spark, root, "embeddings"), least=0.95)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into archives in the shared folder, and list what they hold."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    archives = warc.write(warc.with_revisits(read_table(spark, root, "pages")), folder)
    return warc.read(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rotate_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from each speaker's point of view."""
    return chat.rotate(read_table(spark, root, "conversations"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def share_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of all conversations, many of which begin with another one's first turns."""
    conv_id = F.col("conv_id")
    return conversation_trie.prefix_trie(
        read_table(spark, root, "conversations"), base=conv_id - conv_id % 5,
        shared=F.crc32(conv_id.cast("string")) % 9, most=8)


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word with its usual form, some words having lost a letter beforehand."""
    words = spelling_variants.count_words(read_table(spark, root, "documents"), slip=199)
    return spelling_variants.group_variants(stored(words))
