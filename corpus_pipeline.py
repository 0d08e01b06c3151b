"""Turn raw documents into training sequences: filter, de-duplicate, mix and pack.

Each stage reads what the one before wrote. All but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.llm import mixing, near_copies, packing, quality, repeated_lines
from churnscope.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.train(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that earlier documents hold, and drop documents that lose all their text."""
    cut = repeated_lines.drop_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and cut it into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy groups", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of data_dir; returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
