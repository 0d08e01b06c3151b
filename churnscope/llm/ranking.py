"""Exact ranks of a whole table by parallel sorting with regular sampling.

Every partition is sorted on its own. Regular samples of these runs give splitters that cut the
order into segments of similar size; rows are exchanged by segment and merged there, and the sizes
of the segments before give each row its rank.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from churnscope.llm.storage import discard, stored

#: Samples that the driver sorts, at most. Fewer samples make segments less even, ranks stay exact.
MOST_SAMPLES = 1_000_000
#: monotonically_increasing_id keeps the place within a partition in this many bits.
_PLACE_BITS = 33


def _place(score, key, row) -> tuple:
    """Sorts like falling scores, nulls last, then rising keys, nulls first."""
    return score is None, -(score or 0), key is not None, key or 0, row


def with_ranks(rows: DataFrame, score: str, key: str) -> DataFrame:
    """rows with `rank`, 1 for the highest integer `score`; null scores come last.

    Equal scores rank by rising integer `key`, nulls first; rows equal in both get ranks of their
    own. No task holds more than a segment, however many rows share a score and a key.
    """
    spark = rows.sparkSession
    order = F.desc_nulls_last(score), F.asc_nulls_first(key)
    runs = stored(rows.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total, count = runs.agg(F.count(F.lit(1)), F.count_distinct(F.shiftright("_row", _PLACE_BITS))).first()
    stride = max(1, total // max(1, min(segments * count, MOST_SAMPLES)))
    sampled = runs.where(F.col("_row") % (1 << _PLACE_BITS) % stride == stride // 2).select(score, key, "_row")
    samples = sorted(_place(*row) for row in sampled.collect())
    splitters = [samples[k * len(samples) // segments] for k in range(1, segments)] if samples else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = map(_place, *(batch.column(name).to_pylist() for name in (score, key, "_row")))
            yield batch.append_column("_segment", pa.array([bisect_left(splitters, place) for place in places], pa.int32()))

    dealt = stored(runs.mapInArrow(deal, StructType([*runs.schema.fields, StructField("_segment", IntegerType())])))
    discard(runs)
    sizes = sorted(dealt.groupBy("_segment").count().collect())
    before = list(zip([row["_segment"] for row in sizes], accumulate([0, *(row["count"] for row in sizes)])))
    offsets = F.broadcast(spark.createDataFrame(before, "_segment int, _before long"))  # a row per segment
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(*order, "_row"))
    return dealt.withColumn("rank", within).join(offsets, "_segment").select(*rows.columns, (F.col("rank") + F.col("_before")).alias("rank"))
