"""Quality scores from a logistic regression on hashed word n-grams.

The model is trained with the follow-the-regularised-leader rule, one document at a time,
on a bounded sample of labelled documents; every document is then scored by a sparse dot
product with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.words import Texts, mix, texts_of, word_hashes

SLOTS = 1 << 18
#: Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 12_000
PASSES = 3
ACCEPTED = 0.7


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashed slots of its words and word pairs, and values of length one.

    A pair is hashed by the difference of its words, so a word said twice in a row always
    falls into the same slot. An empty text has no slots.
    """
    words, bounds = word_hashes(texts, fold_case=False)
    for first, last in zip(bounds[:-1], bounds[1:]):
        own = words[first:last]
        grams = np.concatenate([own, mix(np.diff(own) + np.uint64(1))])
        slots, counts = np.unique((grams % np.uint64(SLOTS)).astype(np.int32), return_counts=True)
        values = np.log1p(counts)
        yield slots, values / max(np.sqrt(values @ values), 1e-9)


class FtrlLogistic:
    """Logistic regression updated by FTRL-proximal; slot SLOTS holds the intercept."""

    def __init__(self, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smoothing = rate, smoothing
        self.l1, self.l2 = np.full(SLOTS + 1, l1), np.full(SLOTS + 1, l2)
        self.l1[SLOTS] = self.l2[SLOTS] = 0  # short texts rest on the intercept
        self.leader, self.squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, slots=slice(None)) -> np.ndarray:
        leader, squares = self.leader[slots], self.squares[slots]
        shrunk = np.sign(leader) * np.maximum(np.abs(leader) - self.l1[slots], 0)
        return -shrunk / ((self.smoothing + np.sqrt(squares)) / self.rate + self.l2[slots])

    def update(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        slots, values = np.append(slots, SLOTS), np.append(values, 1.0)
        weights = self.weights(slots)
        gradient = (_sigmoid(values @ weights) - label) * values
        squares = self.squares[slots]
        grown = squares + gradient**2
        self.leader[slots] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[slots] = grown


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for first, texts in texts_of(batch.column("text")):
            examples += zip(features(texts), labels[first:])
    model = FtrlLogistic()
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            (slots, values), label = examples[k]
            model.update(slots, values, label)
    yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from docs (doc_id, text) that labels (doc_id, label 0 or 1) covers.

    At most max_documents labelled documents are used, picked by a hash of doc_id. Rows with a
    null doc_id or label are left out; with no labelled document every weight is zero, which
    scores all documents 0.5.
    """
    sample = (
        labels.select(F.col("doc_id"), F.col("label").cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
    ordered = examples.repartition(1).sortWithinPartitions("doc_id").select("text", "label")
    model = ordered.mapInArrow(_train, "weights binary").first()  # none without a labelled document
    return np.frombuffer(model[0], np.float32) if model else np.zeros(SLOTS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """docs with a column `into`: the probability (0 to 1) that a text is of good quality.

    An empty or null text gets the model's intercept alone. A column named `into` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(column):
        weights = shared.value
        scores = []
        for _, texts in texts_of(pa.array(column, pa.string())):
            scores += [_sigmoid(values @ weights[slots] + weights[SLOTS]) for slots, values in features(texts)]
        return column.__class__(scores, index=column.index, dtype="float64")

    return docs.withColumn(into, scored(F.col(text)))


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = ACCEPTED) -> DataFrame:
    """The rows of docs that score at least `threshold`; columns stay as they are."""
    return score(docs, weights, into="_quality").where(F.col("_quality") >= threshold).drop("_quality")


def fold(doc_id) -> Column:
    """The fold, 0 to 3, of a document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def document_quality(spark, data_dir: str) -> DataFrame:
    """Score every document, learning from labelled documents outside fold 2."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train(docs, labels.where(fold(F.col("doc_id")) != 2))
    return score(docs, weights).select(
        "doc_id",
        (fold(F.col("doc_id")) == 2).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
