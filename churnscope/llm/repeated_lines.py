"""Remove runs of lines that repeat from earlier documents.

From each line on, and back from each line, the shortest window of whole lines with enough words
is hashed, by all its lines and by the smallest hash among them. Windows with the same hashes say
the same, and all but the earliest are deleted. So a line goes if, and only if, it lies in a run
of at least MIN_WORDS words of whole lines that also occurs earlier, by doc_id and then by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MIN_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _windows(filled: Column, least: int) -> Column:
    """The shortest windows of at least `least` words that start or end at each line."""

    def grown(lines: Column) -> Column:
        """How many of the lines are needed, and their words."""
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        return F.aggregate(
            lines,
            start,
            lambda so_far, line: F.when(so_far["words"] >= least, so_far).otherwise(
                F.struct((so_far["lines"] + 1).alias("lines"), (so_far["words"] + line["words"]).alias("words"))
            ),
        )

    def window(lines: Column, backwards: bool) -> Column:
        def described(size: Column) -> Column:
            own = F.slice(F.reverse(lines) if backwards else lines, 1, F.greatest(size["lines"], F.lit(1)))
            own = F.reverse(own) if backwards else own
            hashes = F.transform(own, lambda line: line["hash"])
            return F.struct(
                (size["words"] >= least).alias("full"),
                F.array_min(hashes).alias("fingerprint"),
                F.xxhash64(hashes).alias("content"),
                own[0]["place"].alias("first"),
                F.element_at(own, -1)["place"].alias("last"),
            )

        size = grown(F.reverse(lines) if backwards else lines)
        return F.transform(F.array(size), described)[0]

    places = F.sequence(F.lit(1), F.size(filled))
    forwards = F.transform(places, lambda k: window(F.slice(filled, k, F.lit(least)), False))
    backwards = F.transform(places, lambda k: window(F.slice(filled, F.greatest(k - least + 1, F.lit(1)), F.least(k, F.lit(least))), True))
    return F.array_distinct(F.filter(F.concat(forwards, backwards), lambda found: found["full"]))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, text_hash and runs (first and last line, from 0) of the lines of docs to delete."""
    line = lambda text, place: F.struct(
        place.alias("place"),
        F.xxhash64(F.trim(text)).alias("hash"),
        F.when(F.trim(text) == "", 0).otherwise(F.length(F.trim(text)) - F.length(F.replace(F.trim(text), F.lit(" "), F.lit(""))) + 1).alias("words"),
    )
    filled = F.filter(F.transform(_lines(F.col("text")), line), lambda one: one["words"] > 0)
    windows = (
        docs.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), filled.alias("filled"))
        .where(F.size("filled") > 0)
        .select("doc_id", "text_hash", F.explode(_windows(F.col("filled"), min_words)).alias("window"))
        .select("doc_id", "text_hash", "window.fingerprint", "window.content", "window.first", "window.last")
    )
    place = F.struct("doc_id", "text_hash", "first")
    earliest = windows.groupBy("fingerprint", "content").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    later = windows.join(earliest.where("earliest <> latest"), ["fingerprint", "content"]).where(place > F.col("earliest"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """docs with repeated runs of lines cut from text, and n_lines and n_removed.

    Lines are compared without the blanks around them, and their words are counted by single
    blanks. Texts shorter than min_words, empty and null ones stay as they are. Rows that repeat both doc_id
    and text are one document and are cut alike; rows without doc_id come first. Columns named
    n_lines or n_removed are replaced.
    """
    runs = repeated_runs(docs, min_words).toDF("_doc_id", "_text_hash", "_runs")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    lines = _lines(F.col("text"))
    gone = lambda place: F.exists("_runs", lambda run: (run["first"] <= place) & (place <= run["last"]))
    kept = F.when(F.col("_runs").isNull(), lines).otherwise(F.filter(lines, lambda _, place: ~gone(place)))
    joined = docs.drop("n_lines", "n_removed").join(runs, same, "left").withColumn("_kept", kept)
    return joined.withColumns({
        "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")),
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_removed": F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)),
    }).drop("_doc_id", "_text_hash", "_runs", "_kept")


def documents_without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier ones hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
