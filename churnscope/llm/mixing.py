"""Mix sources to target weights by repeating or leaving out whole documents.

A source's target divided by its size is the number of copies that each of its documents
should get. The fraction is rounded by pivotal sampling: two documents trade probability,
weighed by size, until one of them is settled. Which one gains is drawn such that neither gains
on average, so every document keeps its own chance. Groups of documents leave one unsettled
document each, and these are settled in further rounds of groups, so a source ends near its target.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from churnscope.llm.storage import stored
from churnscope.llm.words import texts_of, word_counts

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_DOCUMENTS = 5_000


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [n for _, texts in texts_of(batch.column(2)) for n in word_counts(texts).tolist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words, 0 for a null text) of docs; rows of one document are summed."""
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(_sizes, f"doc_id {key}, source string, size long")
    return rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source: documents, source_size and target.

    Sources in code-point order, null last, take the weights in turn and share the words of the
    corpus by weight. A target stops at `most` times the source's size, and the excess is shared
    again until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    level = 0.0
    while True:
        full = F.col("most") <= level * F.col("weight")
        total, capped, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = ((total or 0) - (capped or 0)) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _draw(doc_id, seed: str) -> float:
    """A number from 0 to 1 that depends on the document and the seed alone."""
    return int.from_bytes(hashlib.blake2b(f"{seed}:{doc_id}".encode(), digest_size=8).digest()) / 2**64


def _snap(share: float) -> float:
    return float(round(share)) if abs(share - round(share)) < 1e-9 else share


def _settle(seed: str, last: bool):
    """Round the fractional copies of one group; all but one document of it are settled.

    From the longest document on, the unsettled one trades words with the next. Trades keep the
    words that the group takes. The one that stays open at the end is mostly short.
    """

    def settle(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("size", "descending"), ("doc_id", "ascending")]).to_pydict()
        ids, sizes, shares = rows["doc_id"], rows["size"], rows["share"]
        held = None
        for k, size in enumerate(sizes):
            if size == 0 or shares[k] in (0.0, 1.0):
                shares[k] = float(shares[k] == 1.0)
                continue
            if held is not None:
                gain = min((1 - shares[held]) * sizes[held], shares[k] * size)
                loss = min(shares[held] * sizes[held], (1 - shares[k]) * size)
                moved = gain if _draw(ids[k], seed) * (gain + loss) < loss else -loss
                shares[held] = _snap(shares[held] + moved / sizes[held])
                shares[k] = _snap(shares[k] - moved / size)
            if held is None or shares[held] in (0.0, 1.0):
                held = k if 0 < shares[k] < 1 else None
        if last and held is not None:
            shares[held] = float(_draw(ids[held], f"{seed}:last") < shares[held])
        return group.schema.empty_table() if not ids else pa.Table.from_pydict(rows, schema=group.schema)

    return settle


def copies(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """sizes with source_size, target and copies: how often the mix takes each document.

    The same input gives the same copies. A document gets the whole part of target /
    source_size, or one more. Documents without words and sources without target get that
    whole part. The number of rounds grows with the logarithm of the largest source.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(rate + 1e-9))
        .withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .drop("_source")
    )
    largest, size_of_group = int(targets.agg(F.max("documents")).first()[0] or 0), GROUP_DOCUMENTS
    settled = None
    while True:
        group = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / size_of_group))
        rounds = rows.groupBy("source", group.alias("_group")).applyInArrow(_settle(f"{seed}:{size_of_group}", largest <= size_of_group), rows.schema)
        rounds = stored(rounds)
        done = rounds.where("share in (0, 1)")
        settled = done if settled is None else settled.union(done)
        if largest <= size_of_group:
            break
        rows, size_of_group = rounds.where("share not in (0, 1)"), size_of_group * GROUP_DOCUMENTS
    return settled.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("share").cast("long")).alias("copies")
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """docs with each row repeated, or left out, as its source's target asks; columns stay as they are."""
    sizes = stored(document_sizes(docs))
    taken = copies(sizes, source_targets(sizes, weights, most), seed).where("copies > 0")
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").cast("string").eqNullSafe(F.col("_source"))
    repeated = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return docs.join(taken, same).withColumn("_copy", repeated).select(*(docs[name] for name in docs.columns))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Mix all documents to the target weights; shows what the mix takes of each."""
    sizes = stored(document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return copies(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
