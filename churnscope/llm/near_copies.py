"""Groups of near-copies: documents whose sets of word shingles have a high Jaccard similarity.

Similar sets must share many shingles (T-occurrence), so most of the inverted index is never
merged. Each document posts the low end of its hashed shingles, sets its longest lists aside,
and stays a candidate only if enough short lists hold others too. Documents meet under the
smallest document of a list that they share. Those that meet are searched with an inverted
index of their own: short lists are merged, long ones probed by binary search (DivideSkip).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnscope.llm.groups import Forest, components, in_block_pairs
from churnscope.llm.storage import stored
from churnscope.llm.words import shingles, texts_of, word_hashes

WORDS = 5
PERCENT = 80
#: Shingles that one task compares, about; larger groups are split over several tasks.
TASK_SHINGLES = 500_000
#: Shingles of small groups that share a task, about.
SHARD_SHINGLES = 400_000
#: What it costs to probe a list, against merging it; the higher, the fewer lists are probed.
PROBE_COST = 0.1


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of `size` shares with any similar one, at least."""
    return -(-percent * size // 100)


def spare(size: int) -> int:
    """Shared lists beyond the first that a set of `size` posts, so that as many long ones can be left out."""
    return size // 20


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, texts in texts_of(column):
        hashes, bounds = word_hashes(texts)
        for first, last in zip(bounds[:-1], bounds[1:]):
            yield shingles(hashes[first:last], words)


def _describe(words: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, needed, lists = [], [], [], []
            for own in _sets(batch.column(1), words):
                overlap = least_overlap(len(own), percent)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                needed.append(1 + spare(overlap))  # a partner may be as small as the overlap
                lists.append(own[: len(own) - overlap + 1 + spare(len(own))].view(np.int64))
            offsets = np.append(0, np.cumsum([len(own) for own in lists])).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *lists])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(needed, pa.int32()), keys],
                ["doc_id", "n_shingles", "digest", "needed", "keys"],
            )

    return describe


def candidates(sets: DataFrame) -> DataFrame:
    """Where documents of sets (doc_id, needed, keys) meet: rows of doc_id and group.

    Any two similar documents have a group in common; others may have one too.
    """
    posted = sets.select("doc_id", "needed", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count(F.lit(1)).alias("length"), F.min("doc_id").alias("first")).where("length > 1")
    kept = F.slice(F.array_sort("lists"), F.lit(1), F.size("lists") - F.col("needed") + 1)
    return (
        posted.join(shared.hint("merge"), "key")
        .groupBy("doc_id", "needed").agg(F.collect_list(F.struct("length", "key", "first")).alias("lists"))
        .where(F.size("lists") >= F.col("needed"))
        .select("doc_id", F.explode(F.array_distinct(F.transform(kept, lambda x: x["first"]))).alias("group"))
    )


class Index:
    """Inverted index over sets of hashes; a list holds the sets that have one hash, in order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, lists, self.lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.lists = np.split(lists, np.cumsum(self.sizes)[:-1])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.postings = np.sort(lists * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))

    def merge(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets in any of the lists, and how many of them hold each."""
        lengths = self.lengths[lists]
        places = np.arange(lengths.sum()) + np.repeat(self.begins[lists] - np.cumsum(lengths) + lengths, lengths)
        return np.unique(self.postings[places] % len(self.sizes), return_counts=True)

    def probe(self, lists: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """How many of the lists hold each of the sets, by binary search."""
        sought = lists * len(self.sizes) + sets[:, None]
        places = np.minimum(np.searchsorted(self.postings, sought), len(self.postings) - 1)
        return (self.postings[places] == sought).sum(axis=1)

    def similar(self, query: int, apart: np.ndarray, percent: int) -> np.ndarray:
        """Later sets, among those that are `apart`, with at least `percent` similarity to the query."""
        lists = self.lists[query]
        lists = lists[self.lengths[lists] > 1]
        least = least_overlap(self.sizes[query], percent)
        if len(lists) < least or not least:
            return lists[:0]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        long = min(least - 1, int(least / (1 + PROBE_COST * np.log2(self.lengths[lists[-1]]))))
        short = len(lists) - long
        near, common = self.merge(lists[:short])
        open_ = (common >= least - long) & (near > query) & apart[near]
        near, common = near[open_], common[open_]
        if long and len(near):
            common = common + self.probe(lists[short:], near)
        return near[100 * common >= percent * (self.sizes[query] + self.sizes[near] - common)]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links of at least `percent` similarity reach.

    Sets that are already known to be connected are not compared again.
    """
    index, tree = Index(sets), Forest(len(sets))
    for query in range(len(sets) - 1):
        roots = tree.roots()
        similar = index.similar(query, roots != roots[query], percent)
        if len(similar):
            tree.join(np.append(similar, query))
    return tree.roots()


def _search(words: int, percent: int):
    def search(table: pa.Table) -> pa.Table:
        """Links within each group of the table."""
        table = table.sort_by([("group", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        sets = list(_sets(table["text"].chunk(0), words))
        _, begins = np.unique(table["group"].to_numpy(), return_index=True)
        ends = np.append(begins[1:], len(sets))
        roots = np.concatenate([begin + linked(sets[begin:end], percent) for begin, end in zip(begins, ends)])
        return pa.table({"a": table["doc_id"], "b": table["doc_id"].take(pa.array(roots))})

    return search


def group_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of docs (doc_id, text).

    A document's set holds its distinct runs of `words` words, in lower case; a shorter text is
    one run, and an empty or null one has none and links with nothing. Documents link when their
    sets' intersection is at least `percent` hundredths of their union. component_id is the smallest
    doc_id that links reach. Rows with the same doc_id are one document when it comes to links; a
    row without doc_id has no component. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(docs.mapInArrow(_describe(words, percent), "doc_id long, n_shingles long, digest binary, needed int, keys array<long>"))
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    members = stored(candidates(filled).join(equal, "doc_id").select("doc_id", "n_shingles", "group").distinct())
    groups = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles")).where("size > 1")
    parts = F.ceil(F.col("shingles") / TASK_SHINGLES)
    tasks = in_block_pairs(members.join(groups, "group").select("doc_id", "group", "shingles"), parts, "doc_id")
    shards = 1 + (groups.agg(F.sum("shingles")).first()[0] or 0) // SHARD_SHINGLES
    shard = F.when(F.col("parts") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(shards)))
    links = docs.join(tasks.withColumn("shard", shard).hint("merge"), "doc_id").select("shard", "group", "pair", "doc_id", "text").groupBy("shard", "pair")
    found = components(links.applyInArrow(_search(words, percent), "a long, b long"))
    classes = equal.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    classes = classes.select("digest", F.coalesce("component", "doc_id").alias("component"))
    return sets.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """docs without near-copies: of each group the row with the smallest doc_id stays, as it is.

    A row without doc_id stays only if its whole group has none. Of rows that repeat both doc_id and
    text any one stays, also if the text is empty.
    """
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(row.alias("_row"), "doc_id").groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("times"))
    groups = group_near_copies(docs.select(row.alias("doc_id"), "text"), words, percent).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "times")).alias("first")
    kept = stored(groups.join(rows, "_row").groupBy("component_id").agg(first).select("first._row", "first.times"))
    others = rows.select("_row").join(kept.where("times = 1"), "_row", "left_anti")
    marked = docs.withColumn("_row", row)
    repeated = marked.join(kept.where("times > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return marked.join(others, "_row", "left_anti").union(repeated).drop("_row")


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Group all documents that share 85% of their four-word shingles."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
