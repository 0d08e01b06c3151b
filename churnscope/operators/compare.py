"""Compare two tables row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _equal(one: Column, other: Column, dtype: str, tolerance: float) -> Column:
    """Null equals null; doubles may differ by a relative `tolerance`."""
    same = one.eqNullSafe(other)
    if dtype not in ("double", "float"):
        return same
    near = F.abs(one - other) <= F.lit(tolerance) * F.greatest(F.abs(one), F.abs(other))
    return same | F.coalesce(near & (F.abs(one - other) < float("inf")), F.lit(False))


def compare_tables(left: DataFrame, right: DataFrame, keys: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """Per key: n_left and n_right rows, n_only_left, n_only_right and n_different.

    Rows match by key, each with one of the other side; surplus rows have no match. Of matched rows,
    n_different don't agree in all other columns. The tables have the same columns. Identical rows
    are counted before anything is sorted, so a key with many copies is no burden.
    """
    values = [c for c in left.columns if c not in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*values))

    def side(table: DataFrame, name: str) -> DataFrame:
        distinct = table.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n")).withColumn("_place", place)
        return distinct.select(*keys, "_place", F.struct("_n", *values).alias(name))

    sides = side(left, "_left").unionByName(side(right, "_right"), allowMissingColumns=True)
    pairs = sides.groupBy(*keys, "_place").agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("_left", "_right")])
    dtypes = dict(left.dtypes)
    agree = F.col("_left").isNotNull() & F.col("_right").isNotNull()
    for c in values:
        agree = agree & _equal(F.col(f"_left.{c}"), F.col(f"_right.{c}"), dtypes[c], tolerance)
    count = {name: F.coalesce(f"_{name}._n", F.lit(0)) for name in ("left", "right")}
    sums = pairs.groupBy(*keys).agg(
        *[F.sum(n).alias(f"n_{name}") for name, n in count.items()],
        F.sum(F.when(agree, F.least(*count.values())).otherwise(0)).alias("_agree"),
    )
    surplus = F.col("n_left") - F.col("n_right")
    return sums.select(
        *keys,
        "n_left",
        "n_right",
        F.greatest(surplus, F.lit(0)).alias("n_only_left"),
        F.greatest(-surplus, F.lit(0)).alias("n_only_right"),
        (F.least("n_left", "n_right") - F.col("_agree")).alias("n_different"),
    )
