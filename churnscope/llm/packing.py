"""Pack tokenised documents into training sequences without padding.

A document of n tokens is cut into full sequences and then into the powers of two of its
remainder, longest first. Each piece is a sequence of its own, so no sequence crosses
documents, and sequences of equal length form a bucket that batches without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.tokens import default_tokenizer, encoder
from churnscope.llm.words import texts_of

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the pieces of a document: full sequences, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _pieces(path: str, end: int, longest: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for first, texts in texts_of(batch.column(1)):
                ids, bounds = encoder(path).encode(texts)
                ids = np.insert(ids, bounds[1:], end).astype("<u4")
                tokens = np.diff(bounds) + 1
                lengths = [binary_lengths(int(n), longest) for n in tokens]
                pieces = np.fromiter(map(len, lengths), np.int64, len(lengths))
                lengths = np.fromiter((n for own in lengths for n in own), np.int64, int(pieces.sum()))
                ends = np.cumsum(lengths)
                document = np.repeat(np.arange(len(tokens)), pieces)
                starts = ends - lengths - (np.cumsum(tokens) - tokens)[document]
                offsets = np.append(0, 4 * ends).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(first + document)),
                        pa.array(tokens[document]),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "doc_tokens", "start", "length", "ids"],
                )

    return cut


def pack(
    docs: DataFrame, tokenizer: str | None = None, end_of_document: int = END_OF_DOCUMENT, longest: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per training sequence of docs (doc_id, text): a power of two of tokens, at most `longest`.

    Columns: doc_id, doc_tokens (the document's ids with its end mark), start (its ids before
    this piece), length (also the bucket), ids (little-endian unsigned 32-bit), sequence_id
    (unique) and offset (0: a sequence holds one piece). A null or empty text is the end mark
    alone. Rows that repeat a doc_id, or have none, are packed one by one. Other columns are
    not read. `tokenizer` is a tokenizer file present on every machine.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer or default_tokenizer()
    key = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        _pieces(path, end_of_document, longest), f"doc_id {key}, doc_tokens long, start long, length long, ids binary"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder for each length, ready to be batched."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack all documents; each piece shows a checksum of its ids."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
