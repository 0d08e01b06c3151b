"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells. A vector lives in the
cell of its nearest codewords and also visits the cells next to it, nearest first, as far as
a near duplicate is likely to have strayed. Vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.groups import Forest, components, in_block_pairs
from churnscope.llm.storage import stored

LEAST_COSINE = 0.95
TARGET_RECALL = 0.98
#: Vectors that the codebooks are fitted on, at most.
CODEBOOK_SAMPLE = 20_000
CELL_VECTORS = 64
BLOCK_VECTORS = 2_000


@dataclass
class MultiIndex:
    """Codewords of both halves, and how far a search goes from a vector's own cell."""

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    def _excess(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half the own codeword, and the squared distance to the region of every codeword."""
        half = self.left.shape[1]
        found = []
        for words, part in ((self.left, vectors[:, :half]), (self.right, vectors[:, half:])):
            squares = (words**2).sum(1) - 2 * part @ words.T
            own = squares.argmin(1)
            apart = np.sqrt(np.maximum(((words[:, None] - words[None]) ** 2).sum(2), 1e-12))
            beyond = (squares - squares[np.arange(len(own)), own][:, None]) / (2 * apart[own])
            found.append((own, beyond**2))
        return found

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        (left, _), (right, _) = self._excess(vectors)
        return left * len(self.right) + right

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Each vector's own cell, and all cells it visits, nearest first."""
        (left, far_left), (right, far_right) = self._excess(vectors)
        cells = []
        for a, b in zip(far_left, far_right):
            rows, columns = np.flatnonzero(a <= self.reach), np.flatnonzero(b <= self.reach)
            total = a[rows][:, None] + b[columns][None]
            i, j = np.nonzero(total <= self.reach)
            order = np.argsort(total[i, j], kind="stable")
            cells.append((rows[i] * len(self.right) + columns[j])[order].tolist())
        return left * len(self.right) + right, cells


def _codewords(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    words = points[rng.permutation(len(points))[:count]]
    for _ in range(12):
        own = ((words**2).sum(1) - 2 * points @ words.T).argmin(1)
        sizes = np.bincount(own, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, own, points)
        words = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], words)
    return words


def fit_index(sample: np.ndarray, vectors: int, least: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> MultiIndex:
    """Fit the codebooks on unit vectors, for an index of `vectors` of them.

    The reach is the distance within which a share `recall` of copies of the sample, turned
    away by the largest angle that still counts, find their cell.
    """
    rng = np.random.default_rng(5)
    half, words = sample.shape[1] // 2, max(1, min(int((vectors / CELL_VECTORS) ** 0.5), len(sample) // 8))
    index = MultiIndex(_codewords(sample[:, :half], words, rng), _codewords(sample[:, half:], words, rng))
    probes = sample[:2000]
    noise = rng.normal(size=probes.shape)
    noise -= (noise * probes).sum(1)[:, None] * probes
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    (left, _), (right, _) = index._excess(least * probes + np.sqrt(1 - least**2) * noise)
    (_, far_left), (_, far_right) = index._excess(probes)
    at = np.arange(len(probes))
    index.reach = float(np.quantile(far_left[at, left] + far_right[at, right], recall)) if len(probes) else 0.0
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    vectors = np.asarray(column.flatten().cast(pa.float64())).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, initial=0)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _visit(index):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, cells = index.value.visits(_matrix(batch.column(2)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), pa.array(cells, pa.list_(pa.int64()))], ["id", "copies", "vector", "home", "cells"])

    return visit


def _compare(least: float):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Links among the vectors of one task: how many each has, and links that join them up."""
        table = table.combine_chunks().sort_by([("home", "ascending"), ("id", "ascending")])
        cell, pair, parts = (value.as_py() for value in key)
        ids, copies, home, block = (table[name].to_numpy() for name in ("id", "copies", "home", "block"))
        vectors = _matrix(table["vector"].chunk(0))
        own = home == cell
        tree, found = Forest(len(ids)), np.zeros(len(ids), np.int64)
        stays = np.flatnonzero(own)
        lists = table["cells"].chunk(0)
        members = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        visited = lists.flatten().to_numpy()
        for other in np.unique(home):
            guests = np.flatnonzero(home == other)
            hosts = stays
            if other < cell:  # pairs that also meet in the guests' cell count there
                hosts = np.setdiff1d(stays, members[visited == other])
            if not len(hosts):
                continue
            linked = vectors[guests] @ vectors[hosts].T >= least
            if pair // parts != pair % parts:
                linked &= block[guests][:, None] != block[hosts][None]
            if other == cell:
                np.fill_diagonal(linked, False)
            else:
                found[hosts] += copies[guests] @ linked
            found[guests] += linked @ copies[hosts]
            roots = tree.roots()
            for guest in np.flatnonzero(linked.any(1)):
                row = linked[guest]
                if (roots[hosts[row]] != roots[guests[guest]]).any():
                    tree.join(np.append(hosts[row], guests[guest]))
                    roots = tree.roots()
        return pa.table({"id": ids, "links": found, "root": ids[tree.roots()]}).filter(pa.array(found > 0))

    return compare


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of vectors (vec_id, embedding).

    Two vectors link when their cosine is at least `least`; at least about `recall` of the links
    are found, and none is wrong. component_id is the smallest vec_id that links reach; kept says
    that it is the row's own. Vectors that are null, zero, hold null or non-finite components, or
    are not as long as most, link with nothing. Rows with the same vec_id count as vectors of
    their own. Other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(sound)
    width = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("vector") == width["n"])
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.select("id", "copies", "vector"))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(CODEBOOK_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = vectors.sparkSession.sparkContext.broadcast(fit_index(_matrix(sample), distinct.count(), least, recall))
    placed = distinct.mapInArrow(_visit(index), "id long, copies long, vector array<double>, home long, cells array<long>")
    placed = placed.withColumn("cell", F.explode("cells"))
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max(F.col("home") == F.col("cell")).alias("lived_in"))
    sizes = sizes.where("size > 1 and lived_in").drop("lived_in")
    tasks = in_block_pairs(placed.join(sizes, "cell"), F.ceil(F.col("size") / BLOCK_VECTORS), "id")
    found = stored(tasks.groupBy("cell", "pair", "parts").applyInArrow(_compare(least), "id long, links long, root long"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(counts, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .where("n_links > 0")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """Link all near-duplicate embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
