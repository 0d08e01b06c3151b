"""Remove every byte that lies in a 100-byte string which also occurs earlier.

Windows of PASSAGE bytes are grouped by their anchor, the 32-byte string in them with the
smallest hash, so equal windows always share one. Anchors that occur once need no more work, and
of equal stretches around an anchor only the first does. Stretches that differ are laid out in
shards, whose suffix arrays bring equal windows together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from churnscope.llm.groups import in_block_pairs
from churnscope.llm.storage import stored
from churnscope.llm.words import Texts, byte_values, mix, texts_of

PASSAGE = 100
ANCHOR = 32
#: Stretches of text that one shard holds, about.
SHARD_STRETCHES = 20_000
#: Texts that a task looks at together hold about so many bytes; it needs about 70 times as much.
SLICE_BYTES = 500_000
#: Stretches that leave a task in one batch.
CUT_STRETCHES = 5_000

_BYTES = byte_values(31)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)


def _ahead(values: np.ndarray, by: int, fill: int) -> np.ndarray:
    return np.concatenate([values[by:], np.full(min(by, len(values)), fill, values.dtype)])


def stretches(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: text, start in it, number of windows, anchor and content."""
    hashes, size, base = _BYTES[texts.data], 1, _BASE
    while size < 64:
        if size == ANCHOR:
            anchors = mix(hashes)
        hashes = hashes * np.uint64(base) + _ahead(hashes, size, 0)
        base, size = base * base % 2**64, 2 * size
    least = anchors & ~_PLACE | np.arange(len(anchors), dtype=np.uint64)
    span = PASSAGE - ANCHOR + 1
    size = 1
    while 2 * size <= span:
        least, size = np.minimum(least, _ahead(least, size, 2**64 - 1)), 2 * size
    at = (np.minimum(least, _ahead(least, span - size, 2**64 - 1)) & _PLACE).astype(np.int64)
    windows = np.maximum(np.diff(texts.bounds) - PASSAGE + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = texts.bounds[text] + inside
    at = at[place]
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (inside == 0))
    count = np.diff(np.append(first, len(at)))
    begin, end = place[first], place[first] + count + PASSAGE - 1
    content = hashes[begin] * np.uint64(3) + mix(hashes[np.minimum(begin + 64, end - 64)]) * np.uint64(5) + mix(hashes[end - 64] + count.astype(np.uint64))
    return {"text": text[first], "start": inside[first], "windows": count, "anchor": anchors[at[first]], "content": mix(content)}


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in texts_of(batch.column(1), SLICE_BYTES):
            found = stretches(texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(first + found["text"])),
                "start": found["start"],
                "windows": found["windows"],
                "anchor": found["anchor"].view(np.int64),
                "content": found["content"].view(np.int64),
            })


def suffix_classes(data: np.ndarray, room: np.ndarray, depth: int) -> np.ndarray:
    """For each place with `depth` bytes of room its class: equal strings of that length, equal numbers.

    Suffixes are ranked by eight bytes; then ranks of twice the length come from pairs of
    ranks, and only suffixes that still share a rank, and have the room, are sorted again.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + len(data)]
    open_, length, rank = np.arange(len(data), dtype=np.int32), 8, np.zeros(len(data), np.int32)
    while True:
        order = np.argsort(keys)
        open_, keys = open_[order], keys[order]
        fresh = np.append(True, keys[1:] != keys[:-1])
        places = np.arange(len(keys), dtype=np.int32)
        old = rank[open_]
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), places, 0))
        rank[open_] = old + np.maximum.accumulate(np.where(fresh, places, 0)) - group
        if length == depth:
            return rank
        step = min(length, depth - length)
        length += step
        open_ = open_[~(fresh & np.append(fresh[1:], True))]
        open_ = open_[room[open_] >= length]
        if len(open_) == 0:
            return rank
        keys = rank[open_].astype(np.int64) * len(data) + rank[open_ + step]


def _search(table: pa.Table) -> pa.Table:
    """Ranges of bytes in one shard whose windows occur earlier in it."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    doc_ids, starts, windows = (table[name].to_numpy() for name in ("doc_id", "start", "windows"))
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    ends = np.cumsum(windows + PASSAGE - 1)
    room = np.repeat(ends, windows + PASSAGE - 1) - np.arange(len(data))
    row = np.repeat(np.arange(len(windows)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    own, first = suffix_classes(data, room, PASSAGE)[room >= PASSAGE], np.empty(len(data), np.int64)
    first[own[::-1]] = np.arange(len(row))[::-1]  # of equal windows the earliest is written last
    repeated = np.flatnonzero(first[own] < np.arange(len(row)))
    row, place = row[repeated], starts[row[repeated]] + inside[repeated]
    edge = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    last = np.append(edge[1:], len(row))[: len(edge)] - 1
    return pa.table({"doc_id": doc_ids[row[edge]], "start": place[edge], "end": place[last] + PASSAGE})


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        owners = pc.list_parent_indices(batch.column("wanted"))
        wanted = pa.Table.from_struct_array(batch.column("wanted").flatten())
        wanted = wanted.add_column(0, "doc_id", batch.column("doc_id").take(owners)).add_column(0, "owner", owners)
        owner, text = None, b""
        for part in wanted.to_batches(max_chunksize=CUT_STRETCHES):
            found = []
            for k, start, windows in zip(*(part.column(name).to_pylist() for name in ("owner", "start", "windows"))):
                if k != owner:
                    owner, text = k, texts[k].as_py()
                found.append(text[start : start + windows + PASSAGE - 1])
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in _CUT.names[:-1]), pa.array(found, pa.binary())], schema=_CUT)


_CUT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("shard", pa.int64()), ("parts", pa.int64()), ("bytes", pa.binary())])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of byte ranges of docs (doc_id, text) that occur earlier; they may overlap."""
    docs = docs.where("doc_id is not null")
    found = docs.where("octet_length(text) >= 100").mapInArrow(_stretch_rows, "doc_id long, start long, windows long, anchor long, content long")
    # Counted beside the rows, not joined to them, so that texts are hashed only once.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    found = stored(found.withColumn("sharing", sharing).where("sharing > 1").drop("sharing"))
    place = F.struct("doc_id", "start")
    firsts = stored(found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first")))
    copies = found.join(firsts, ["anchor", "content"]).where(place > F.struct("first.doc_id", "first.start"))
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("windows") + PASSAGE - 1).alias("end"))
    mixed = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).where("stretches > 1")
    shards = 1 + mixed.agg(F.coalesce(F.sum("stretches"), F.lit(0))).first()[0] // SHARD_STRETCHES
    mixed = mixed.select(
        "anchor",
        F.when(F.col("stretches") > SHARD_STRETCHES, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(shards))).alias("shard"),
        F.ceil(F.col("stretches") / SHARD_STRETCHES).alias("parts"),
    )
    wanted = firsts.join(mixed, "anchor").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.start", "first.windows", "shard", "parts")).alias("wanted")
    )
    cut = docs.join(wanted, "doc_id").mapInArrow(_cut_stretches, "doc_id long, start long, windows long, shard long, parts long, bytes binary")
    tasks = in_block_pairs(cut.withColumnRenamed("parts", "blocks"), F.col("blocks"), "doc_id")
    return copies.union(tasks.groupBy("shard", "blocks", "pair").applyInArrow(_search, "doc_id long, start long, end long"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("ranges").to_pylist()):
            text = text or b""
            kept, at, removed, spans = [], 0, 0, 0
            for start, end in sorted((one["start"], min(one["end"], len(text))) for one in ranges or []):
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans, at = spans + 1, start
                removed += max(0, end - at)
                at = max(at, end)
            rows.append((len(text), removed, spans, b"".join([*kept, text[at:]])))
        columns = list(zip(*rows)) or [(), (), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the bytes left, for each row of docs (doc_id, text).

    A byte goes if a string of PASSAGE bytes that covers it also starts earlier, in a document with
    a smaller doc_id or earlier in its own; what is removed still counts for later ones. Cuts may
    fall inside a character. Null texts count as empty, rows without doc_id stay whole, and rows that
    share a doc_id are cut alike. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    if dict(docs.dtypes)["doc_id"] != "bigint":
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    # Texts are dealt out by doc_id once, for the search and for the cuts: both joins read the same shuffle as long
    # as their plans are alike, so a cast that does nothing must not stand in one of them.
    cut = docs.where("doc_id is not null").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")
    whole = docs.where("doc_id is null").withColumn("ranges", F.lit(None).cast(cut.schema["ranges"].dataType))
    return cut.union(whole).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Cut all documents free of passages that earlier ones hold; shows digests of what is left."""
    cut = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
