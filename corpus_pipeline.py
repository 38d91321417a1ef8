"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, and the folder of the other
tables. All but the last return documents with the columns that they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import packing, quality_classifier, quality_rules, simhash
from hirelens.session import checkpoint_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the trained quality classifier keeps."""
    judged = quality_classifier.classify(docs)
    return judged.where("kept").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the line rules, without the lines that fail them."""
    judged = quality_rules.judge(docs).where("kept")
    return (judged.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")})
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, since ids can be NULL or repeated. A NULL
    id comes last, and of rows with the same id one stays per group.
    """
    path = f"{checkpoint_root(spark)}/numbered-{uuid.uuid4().hex}"
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows, doc_id="row_number", shingle=4, distance=4)
    first = (groups.select(F.col("doc_id").alias("row_number"), "component_id")
             .join(rows.select("row_number", "doc_id"), "row_number").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row_number")).alias("first")))
    return rows.join(first.select("first.row_number"), "row_number", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", clean_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's result is written as Parquet to the shared checkpoint folder and read from
    there by the next, so a failure never goes back beyond one stage.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
