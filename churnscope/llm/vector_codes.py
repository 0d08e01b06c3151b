"""Compress vectors to one byte for each of their parts, by a codebook for every part position.

The codebooks come from rounds of k-means in whole numbers. Each part keeps its closest entries
in order, a lower bound on the distance to each, and one bound for all the others. When entries
move, bounds shrink by how far they moved; only a part whose own entry is no longer surely the
closest is measured again, exactly. How many entries are kept follows from how many were needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.storage import discard, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components beyond this, either way, count as this, so that distances stay exact.
LARGEST = 1 << 20
#: Entries that a part keeps at first and at least, and the share of parts for which they must do.
KEPT, LEAST_KEPT, SERVED = 16, 4, 0.99
#: Labels with more vectors than this are too large for one task.
HOT_LABEL = 100_000

_STATE = "vec_id long, label {label}, vector array<int>, near array<short>, bounds array<float>, needed array<short>, error long"


def _exactly(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all words; whole numbers small enough for doubles."""
    return ((points**2).sum(1)[:, None] + (words**2).sum(1) - 2 * points @ words.T).astype(np.int64)


def _below(distances: np.ndarray) -> np.ndarray:
    """Lower bounds in single precision."""
    return (distances * (1 - 1e-6)).astype(np.float32)


def full_search(points: np.ndarray, words: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `kept` closest words in order, ties by index; bounds for them and all others; least squared distances."""
    keys = _exactly(points, words) * len(words) + np.arange(len(words))
    kept = min(kept, len(words))
    if kept < len(words):
        keys = np.partition(keys, kept, axis=1)[:, : kept + 1]
    keys.sort(axis=1)
    squares, near = np.divmod(keys, len(words))
    bounds = _below(np.sqrt(squares))
    if kept == len(words):
        bounds = np.column_stack([bounds, np.full(len(points), np.inf, np.float32)])
    return near[:, :kept], bounds, squares[:, 0]


def bounded_search(
    points: np.ndarray, words: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As full_search, from what the last round left, after words moved by `moved`.

    Also returns how many of the kept entries each point needed, or one more than there are when
    it had to look at all words.
    """
    kept = near.shape[1]
    near = near.copy()
    bounds = _below(np.maximum(bounds - np.column_stack([moved[near], np.full(len(near), moved.max())]), 0))
    squares = ((points - words[near[:, 0]]) ** 2).sum(1).astype(np.int64)
    reached = bounds[:, 1:] <= np.sqrt(squares)[:, None] * (1 + 1e-9)
    needed = np.where(reached.any(1), kept - reached[:, ::-1].argmax(1) + 1, 1)
    bounds[:, 0] = _below(np.sqrt(squares))
    open_ = np.flatnonzero(needed > 1)
    if len(open_):
        keys = ((points[open_][:, None] - words[near[open_]]) ** 2).sum(2).astype(np.int64) * len(words) + near[open_]
        keys.sort(axis=1)
        found, order = np.divmod(keys, len(words))
        near[open_], squares[open_] = order, found[:, 0]
        bounds[open_, :-1] = _below(np.sqrt(found))
        needed[open_] = np.minimum(needed[open_], kept)
        outside = open_[bounds[open_, -1] <= np.sqrt(found[:, 0]) * (1 + 1e-9)]
        if len(outside):
            near[outside], bounds[outside], squares[outside] = full_search(points[outside], words, kept)
            needed[outside] = kept + 1
    return near, bounds, squares, needed


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _assign(codebooks: np.ndarray, moved: np.ndarray | None, kept: int):
    """Tasks that give every part its closest entry; without `moved` they look at all entries."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            matrix = lambda name, kind: batch[name].flatten().to_numpy().astype(kind).reshape(n, parts, -1)
            if not n:
                continue
            vectors = matrix("vector", np.float64) if width else np.zeros((n, parts, 0))
            found = []
            for part, words in enumerate(codebooks):
                if moved is None:
                    found.append((*full_search(vectors[:, part], words, kept), np.ones(n)))
                else:
                    near, bounds = matrix("near", np.int64)[:, part], matrix("bounds", np.float32)[:, part]
                    if kept < near.shape[1]:
                        bounds = np.column_stack([bounds[:, :kept], bounds[:, kept:].min(1)])
                    found.append(bounded_search(vectors[:, part], words, moved[part], near[:, :kept], bounds))
            near, bounds, squares, needed = (np.stack(each, 1) for each in zip(*found))
            lists = lambda values, kind: _lists(values.reshape(n, -1).astype(kind))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], lists(near, np.int16), lists(bounds, np.float32), lists(needed, np.int16), pa.array(squares.sum(1))],
                ["vec_id", "label", "vector", "near", "bounds", "needed", "error"],
            )

    return assign


def _add_up(parts: int, entries: int, width: int):
    """Tasks that sum the vectors' parts by entry; the slot after an entry's components counts its parts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            own = batch["near"].flatten().to_numpy().reshape(n, parts, -1)[:, :, 0]
            vectors = np.ones((n, parts, width + 1), np.int64)
            vectors[:, :, :width] = batch["vector"].flatten().to_numpy().reshape(n, parts, width)
            for part in range(parts):
                np.add.at(sums[part], own[:, part], vectors[:, part])
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"slot": slots, "total": sums.ravel()[slots]})

    return add_up


def _moved_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the floored mean of its parts; unused ones stay."""
    parts, entries, width = codebooks.shape
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, total in state.mapInArrow(_add_up(parts, entries, width), "slot long, total long").groupBy("slot").sum("total").collect():
        sums[slot] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), codebooks).astype(np.float64)


def _entries_to_keep(state: DataFrame, kept: int) -> int:
    """The least number of kept entries that serves a share SERVED of all parts."""
    counts = dict(state.select(F.explode("needed").alias("needed")).groupBy("needed").count().collect())
    total, served = sum(counts.values()), 0
    for needed in range(1, kept):
        served += counts.get(needed, 0)
        if served >= SERVED * total:
            return max(needed, min(LEAST_KEPT, kept))
    return kept


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (vec_id, embedding, label), and the codebooks (part, entry, component).

    The codes have vec_id, label, code (two hex digits for each part, at most 256 entries) and error,
    the squared distance of the vector, in whole 1/SCALE, to what its code stands for. Rows whose
    vector is null or holds null or non-finite components are left out, as are vectors that don't
    have the length of most. Codebooks start from the `entries` smallest vec_ids, or all if there are fewer.
    Rows that repeat a vec_id count one by one. Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", "label", scaled.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    length = common["width"] if common else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    first = [row["vector"] for row in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    codebooks = np.array(first, np.float64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    schema = _STATE.format(label=vectors.schema["label"].dataType.simpleString())
    if not first:
        return vectors.sparkSession.createDataFrame([], schema).select("vec_id", "label", F.lit("").alias("code"), "error"), codebooks
    kept = min(KEPT, len(first))
    state = stored(rows.mapInArrow(_assign(codebooks, None, kept), schema))
    for _ in range(rounds):
        new = _moved_entries(state, codebooks)
        moved = np.sqrt(((new - codebooks) ** 2).sum(2)) * (1 + 1e-6)
        codebooks, old = new, state
        state = stored(old.mapInArrow(_assign(codebooks, moved, kept), schema))
        discard(old)
        kept = _entries_to_keep(state, kept)
    own = [F.get("near", (F.size("near") / parts * part).cast("int")) for part in range(parts)]
    digits = [F.lpad(F.lower(F.hex(entry)), 2, "0") for entry in own]
    return state.select("vec_id", "label", F.concat(*digits).alias("code"), "error"), codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """codes with label_error, the error summed over equal labels; null is a label too."""
    sums = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_n")))
    hot = F.broadcast(sums.where(F.col("_n") > HOT_LABEL))  # at most one row for every HOT_LABEL vectors
    same = F.col("label").eqNullSafe(F.col("_label"))
    marked = codes.join(hot.select("_label", F.col("label_error").alias("_hot")), same, "left").drop("_label")
    rare = marked.where("_hot is null").join(sums.where(F.col("_n") <= HOT_LABEL), same).select(*codes.columns, "label_error")
    return rare.union(marked.where("_hot is not null").select(*codes.columns, F.col("_hot").alias("label_error")))


def compressed_embeddings(spark, data_dir: str) -> DataFrame:
    """Compress all embeddings; shows codes, errors and a digest of the codebooks."""
    codes, codebooks = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    return with_label_error(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
