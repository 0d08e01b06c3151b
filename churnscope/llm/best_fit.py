"""Pack tokenised documents into few sequences of equal room, cutting only longer documents.

Each task packs its own pieces, longest first, each into the fullest sequence that still has room.
Nearly full sequences are done. The others climb a tree: every node takes those of some lower
ones as items of their own and packs them by best fit again, until the root has done so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.storage import stored
from churnscope.llm.tokens import default_tokenizer, encoder
from churnscope.llm.words import texts_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Tokens that a task packs at once.
RUN_TOKENS = 4_000_000
#: Sequences with less than this share of room left are done.
SPARE = 1 / 32
#: Sequences that a run or node passes up, at most, emptiest first; the others stay as they are.
PASSED_UP = 1_000
#: Lower nodes under one node.
FAN_IN = 32

#: A sequence's number within its run, and a run's within its partition, take so many bits.
_BITS = 20


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and its place there, and how much each bin holds.

    Items go in by falling length, ties by their order, into the bin with the least room that is
    enough, or into a new one.
    """
    bins, places, held = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_room = [[] for _ in range(room + 1)]
    rooms = 0  # bit r is set while some bin has room r
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        enough = rooms >> size
        if enough:
            left = size + (enough & -enough).bit_length() - 1
            own = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            left, own = room, len(held)
            held.append(0)
        bins[item], places[item] = own, held[own]
        held[own] += size
        if left > size:
            with_room[left - size].append(own)
            rooms |= 1 << left - size
    return bins, places, np.array(held, np.int64)


def _passed_up(held: np.ndarray, room: int) -> np.ndarray:
    """Which bins go up the tree."""
    chosen = np.argsort(held, kind="stable")[:PASSED_UP]
    up = np.zeros(len(held), bool)
    up[chosen[held[chosen] < room * (1 - SPARE)]] = True
    return up


def _packed_run(run: int, room: int, keys: pa.Array, tokens: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """The pieces of one run; `open` is what a sequence that goes up holds, in its first piece."""
    pieces = -(-tokens // room)
    document = np.repeat(np.arange(len(tokens)), pieces)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(room, tokens[document] - piece * room)
    bins, places, held = best_fit(lengths, room)
    climbs = _passed_up(held, room)[bins] & (places == 0)
    bounds = np.append(0, 4 * np.cumsum(lengths)).astype(np.int32)
    columns = {
        "doc_id": keys.take(pa.array(document)),
        "piece": pa.array(piece, pa.int32()),
        "start": pa.array(piece * room),
        "length": pa.array(lengths),
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
        "bin": pa.array((run << _BITS) + bins),
        "place": pa.array(places),
        "open": pa.array(held[bins], mask=~climbs),
    }
    return pa.RecordBatch.from_pydict(columns)


def _pack_runs(path: str, end: int, room: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = TaskContext.get().partitionId() << _BITS, []

        def packed() -> pa.RecordBatch:
            keys, tokens, ids = zip(*held)
            return _packed_run(run, room, pa.concat_arrays(keys), np.concatenate(tokens), np.concatenate(ids))

        for batch in batches:
            for first, texts in texts_of(batch.column(1)):
                ids, bounds = encoder(path).encode(texts)
                held.append((batch.column(0).slice(first, len(texts)), np.diff(bounds) + 1, np.insert(ids, bounds[1:], end).astype("<u4")))
                if sum(len(ids) for _, _, ids in held) >= RUN_TOKENS:
                    yield packed()
                    run, held = run + 1, []
        if held:
            yield packed()

    return pack


def _merge(room: int):
    def merge(table: pa.Table) -> pa.Table:
        """Pack the open sequences of one node; `open` is null for rows that are done."""
        sequence_ids, first, own = np.unique(table["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        bins, places, held = best_fit(table["open"].to_numpy()[first], room)
        leads = np.zeros(len(held), np.int64)
        leads[bins[places == 0]] = sequence_ids[places == 0]
        into = bins[own]
        return pa.table({
            "bin": table["bin"],
            "sequence_id": leads[into],
            "shift": table["shift"].to_numpy() + places[own],
            "open": pa.array(held[into], mask=~_passed_up(held, room)[into]),
        })

    return merge


def merge_open(bins: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """bin, sequence_id and shift: where the tree puts each of bins (bin, open).

    A bin's contents start at `shift` in their new sequence.
    """
    schema = "bin long, sequence_id long, shift long, open long"
    rows = bins.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"), "open")
    nodes = rows.agg(F.max(F.shiftright("bin", 2 * _BITS))).first()[0] or 0
    width, done = 1, None
    while True:
        width *= FAN_IN
        node = F.floor(F.shiftright("bin", 2 * _BITS) / width)
        rows = stored(rows.groupBy(node.alias("node")).applyInArrow(_merge(room), schema))
        if width > nodes:
            return rows.drop("open") if done is None else done.union(rows).drop("open")
        settled = rows.where("open is null")
        done = settled if done is None else done.union(settled)
        rows = rows.where("open is not null")


def pack(docs: DataFrame, tokenizer: str | None = None, end_of_document: int = END_OF_DOCUMENT, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of docs (doc_id, text), packed into sequences of at most `room` tokens.

    Only documents of more than `room` tokens are cut, into full pieces and a last, shorter one.
    Columns: doc_id, piece (from 0), start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit), sequence_id (any number) and offset (the piece's place there,
    without gaps from 0). A null or empty text is its end mark alone. Rows that repeat a doc_id, or
    have none, are documents of their own. Other columns are not read. `tokenizer` is a tokenizer
    file present on every machine.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pack_runs(tokenizer or default_tokenizer(), end_of_document, room),
        f"doc_id {key}, piece int, start long, length long, ids binary, bin long, place long, open long",
    ))
    moved = stored(merge_open(pieces.where("open is not null").select("bin", "open"), room).where("bin <> sequence_id"))
    return pieces.join(moved, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def closely_packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack all documents into few sequences; each piece shows a checksum of its ids."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
