"""Document fingerprints that survive edits, from content-defined chunks.

A gear hash rolls over the bytes of a text and ends a chunk where its low bits are zero, so
an insertion moves only the chunks that it touches. Fewer bits are asked for once a chunk
is longer than normal, which keeps lengths even. A fingerprint is the set of chunk digests
with their lengths; containment is the share of a text's length that another one has too.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType

from churnscope.llm.words import Texts, byte_values, mix, powers_to, texts_of

SHORTEST, NORMAL, LONGEST = 16, 64, 256
STRICT_BITS, LOOSE_BITS = 7, 5
#: Texts that a task looks at together hold about so many bytes.
SLICE_BYTES = 500_000
_GEAR = (byte_values(23) >> np.uint64(32)).astype(np.uint32)
_DIGEST = byte_values(29)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the last 32 gear values, shifted left by their age."""
    hashes = _GEAR[data]
    for age in (1, 2, 4, 8, 16):
        if age < len(hashes):
            older = hashes[:-age] << np.uint32(age)
            hashes = hashes.copy()
            hashes[age:] += older
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of one text end; depends on nothing but its bytes."""
    top = _gear_hashes(data) >> np.uint32(32 - STRICT_BITS)
    loose = np.flatnonzero(top >> np.uint32(STRICT_BITS - LOOSE_BITS) == 0)
    strict = (loose[top[loose] == 0] + 1).tolist()
    loose = (loose + 1).tolist()
    ends, start, size, s, e = [], 0, len(data), 0, 0
    while start < size:
        s = bisect_left(strict, start + SHORTEST, s)
        if s < len(strict) and strict[s] <= start + NORMAL:
            start = strict[s]
        else:
            e = bisect_left(loose, start + NORMAL, e)
            start = min(loose[e] if e < len(loose) else size, start + LONGEST, size)
        ends.append(start)
    return ends


def _fingerprints(texts: Texts) -> list[str]:
    ends = [chunk_ends(texts.data[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
    counts = np.fromiter(map(len, ends), np.int64, len(ends))
    if not counts.sum():
        return [""] * len(ends)
    flat = np.fromiter((e for own in ends for e in own), np.int64, int(counts.sum())) + np.repeat(texts.bounds[:-1], counts)
    starts = np.append(0, flat[:-1])
    lengths = flat - starts
    values = _DIGEST[texts.data] * powers_to(LONGEST)[np.arange(len(texts.data)) - np.repeat(starts, lengths)]
    digests = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64)) >> np.uint64(24)
    chunks = [f"{digest:010x}:{length}" for digest, length in zip(digests.tolist(), lengths.tolist())]
    bounds = np.append(0, np.cumsum(counts)).tolist()
    return [",".join(sorted(set(chunks[a:b]))) for a, b in zip(bounds[:-1], bounds[1:])]


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Distinct chunks of a text as digest:length, sorted and comma-joined; empty for an empty or null text."""
    prints = [own for _, texts in texts_of(pa.array(text, pa.string())) for own in _fingerprints(texts)]
    return pd.Series(prints, index=text.index, dtype=object)


def _weight(chunks: set[str]) -> int:
    return sum(int(chunk[11:]) for chunk in chunks)


def _share(one: str, other: str) -> float:
    if not one or one == other:
        return float(one == other)
    own = set(one.split(","))
    return _weight(own & set(other.split(",")) - {""}) / _weight(own)


@F.pandas_udf(DoubleType())
def containment(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share (0 to 1) of the length in fingerprint `one` that `other` holds too; 1 for two empty ones."""
    return pd.Series([_share(a or "", b or "") for a, b in zip(one, other)], index=one.index, dtype="float64")


def beside_next(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """docs with a column next_in_line: whether a row stands only for the start of the following range.

    Rows are dealt to ranges of falling `key`. The first row of each range is repeated at the end
    of the one before, and the first row of all after the last, so that every row meets its
    successor within its own `range`, in the order of next_in_line, then falling `key`.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = docs.approxQuantile(key, [k / ranges for k in range(1, ranges)], 0.25 / ranges)
    above = F.size(F.filter(F.array(*map(F.lit, sorted(set(splits)))), lambda split: split < F.col(key))) if splits else F.lit(0)
    dealt = docs.withColumn("range", above)
    firsts = sorted(dealt.where(F.col(key).isNotNull()).groupBy("range").agg(F.max(key).alias("first")).collect(), reverse=True)
    if not firsts:
        return dealt.withColumn("next_in_line", F.lit(False))
    before = {row["first"]: firsts[k - 1]["range"] for k, row in enumerate(firsts)}
    moved = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col(key)]
    heads = dealt.where(F.col(key).isin(list(before))).withColumn("range", moved)
    return dealt.withColumn("next_in_line", F.lit(False)).union(heads.withColumn("next_in_line", F.lit(True)))


def _edited_rows(pairs: list[tuple]) -> pa.RecordBatch:
    """What an edit of each text by the start of its successor does to its fingerprint."""
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for _, text, _, after, _ in pairs]
    prints = [one for _, texts in texts_of(pa.array(edited, pa.large_string()), SLICE_BYTES) for one in _fingerprints(texts)]
    rows = [
        (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, new, _share(own, new), _share(own, following))
        for (doc_id, text, own, _, following), changed, new in zip(pairs, edited, prints)
    ]
    return pa.RecordBatch.from_pylist([dict(zip(_EDITED.names, row)) for row in rows], _EDITED)


_EDITED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _edit_in_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come range by range, each followed by its successor, so every text is fingerprinted once."""
    waiting = None
    for batch in batches:
        for first, texts in texts_of(batch["text"], SLICE_BYTES):
            keys = batch.select(["range", "doc_id", "next_in_line"]).slice(first, len(texts)).to_pylist()
            pairs = []
            for row, start, end, own in zip(keys, texts.bounds[:-1], texts.bounds[1:], _fingerprints(texts)):
                text = texts.data[start:end].tobytes().decode()
                if waiting:
                    follows = waiting[0] == row["range"]
                    pairs.append((*waiting[1:], text if follows else "", own if follows else ""))
                waiting = None if row["next_in_line"] else (row["range"], row["doc_id"], text, own)
            if pairs:
                yield _edited_rows(pairs)
    if waiting:
        yield _edited_rows([(*waiting[1:], "", "")])


def edit_and_compare(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of docs (doc_id, text), a copy edited from the next row, and compare.

    The copy's last third is replaced by as much of the start of the next text, by falling doc_id;
    the first follows the last. Null texts count as empty. Rows without a doc_id, and rows that
    share one, stand in any order beside each other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    line = beside_next(rows).repartition("range").sortWithinPartitions("range", "next_in_line", F.desc("doc_id"))
    return line.mapInArrow(
        _edit_in_line,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def edited_documents(spark, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third is replaced from the next document."""
    return edit_and_compare(spark.read.parquet(f"{data_dir}/documents.parquet"))
