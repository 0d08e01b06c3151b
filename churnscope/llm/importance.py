"""Resample documents towards a target collection of texts by importance weights.

Words and pairs of neighbouring words fall into hashed buckets. A bucket's gain says how much more
frequent it is in the target than in the corpus, and a document weighs the mean gain of its own.
Random noise from its doc_id is added, and the highest sums are drawn: this samples without
replacement in proportion to the weights. The order comes from parallel sorting by regular sampling.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.ranking import with_ranks
from churnscope.llm.storage import stored

BUCKETS = 10_000
#: Gains and scores are whole thousandths of natural logarithms.
SCALE = 1000
PERCENT = 25
LEAST_WORDS = 20
SEED = 7
#: Words that are hashed at once, so that a very long text needs no more memory.
STRETCH = 200_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Stretch by stretch, the number of words and the buckets of all words and neighbouring pairs."""
    before = None
    for words in batched((match[0] for match in _WORD.finditer(text.lower())), STRETCH):
        hashes = list(map(crc32, words))
        spaced = map(crc32, repeat(b" "), hashes if before is None else [before, *hashes])
        pairs = list(map(crc32, words[1:] if before is None else words, spaced))
        before = hashes[-1]
        yield len(words), np.array(hashes + pairs, np.int64) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.large_binary()):
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _texts(batch.column(0)):
            for _, buckets in feature_buckets(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": found, "n": counts[found]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows of texts (text) fall into each bucket; a null text has none."""
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed frequencies in target and corpus, in whole thousandths, rounded down."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """A Gumbel variate in whole thousandths that depends on seed and doc_id alone."""
    draw = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((draw + 0.5) / 2**32)))


def _weigh(gains: np.ndarray, least_words: int, seed: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                words = features = total = 0
                for n, buckets in feature_buckets(text):
                    words, features, total = words + n, features + len(buckets), total + int(gains[buckets].sum())
                weight = total // features if features else 0
                score = weight + noise(doc_id, seed)
                rows.append((doc_id, features, weight, score, score if words >= least_words else None))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "score", "entry"])

    return weigh


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of docs (doc_id, text).

    Of the documents with at least `least_words` words, `percent` hundredths are drawn, highest
    score first, and ranked 1, 2, 3 ...; the others have no rank. Ties go to the smaller doc_id, no
    doc_id before all. A null or empty text has no features and weight 0. Rows that repeat a doc_id
    are documents of their own. target (text) is the collection to resemble; if it is empty, common
    features weigh little. Other columns are not read. The same rows always give the same draw.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    weighed = stored(rows.mapInArrow(_weigh(gains, least_words, seed), "doc_id long, n_features long, weight long, score long, entry long"))
    drawn = percent * weighed.agg(F.count("entry")).first()[0] // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return with_ranks(weighed, "entry", "doc_id").select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn rows of docs as they are; rows that share a doc_id stay if one of them is drawn."""
    drawn = draw_documents(docs, target, percent, least_words, seed).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").cast("long").eqNullSafe(F.col("_drawn")), "left_semi")


def resampled_documents(spark, data_dir: str) -> DataFrame:
    """Draw a quarter of all documents such that they resemble the benchmark texts."""
    return draw_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
