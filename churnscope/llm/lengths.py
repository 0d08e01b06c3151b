"""Exact token counts of a corpus as a histogram of encoded lengths.

Documents are counted by length; running sums from the longest down then answer totals,
quantiles and truncated totals for every context limit without another pass over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from churnscope.llm.tokens import default_tokenizer, encoder
from churnscope.llm.words import texts_of

#: Lengths that share a band; running sums go over bands first, then within each.
BAND = 1024


def _lengths(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in texts_of(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(encoder(path).counts(texts))], ["n_tokens"])

    return count


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Number of documents of docs (text) for each encoded length; a null text has length 0."""
    path = tokenizer or default_tokenizer()
    lengths = docs.select("text").mapInArrow(_lengths(path), "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add what a context limit of n_tokens means for the corpus, for every length that occurs.

    documents_from, tokens_from: documents at least that long and their tokens;
    truncated_tokens: tokens left when each document is cut to n_tokens;
    total_tokens: tokens of the whole corpus; share_whole: share of documents that stay whole.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    banded = histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND))
    bands = banded.groupBy("band").agg(F.sum("documents").alias("docs"), F.sum(tokens).alias("toks"))
    down = Window.orderBy(F.desc("band"))
    everything = Window.partitionBy()
    above = bands.select(
        "band",
        (F.sum("docs").over(down) - F.col("docs")).alias("docs_above"),
        (F.sum("toks").over(down) - F.col("toks")).alias("toks_above"),
        F.sum("docs").over(everything).alias("total_documents"),
        F.sum("toks").over(everything).alias("total_tokens"),
    )
    within = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return (
        banded.join(above, "band")
        .withColumn("documents_from", F.col("docs_above") + F.sum("documents").over(within))
        .withColumn("tokens_from", F.col("toks_above") + F.sum(tokens).over(within))
        .select(
            "n_tokens",
            "documents",
            "documents_from",
            "tokens_from",
            (F.col("total_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
            "total_tokens",
            (1 - (F.col("documents_from") - F.col("documents")) / F.col("total_documents")).alias("share_whole"),
        )
    )


def length_at(sums: DataFrame, share: float) -> DataFrame:
    """The shortest context limit that keeps at least `share` of the documents whole."""
    return sums.where(F.col("share_whole") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def document_lengths(spark, data_dir: str) -> DataFrame:
    """Token-length histogram of all documents with totals for every context limit."""
    return with_suffix_sums(length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet")))
