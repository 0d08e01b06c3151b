"""Linear churn models: design matrix, scaling, class weights, fitting, calibration, scoring.

A fitted model is a small bundle: for each calibration fold an intercept, a
Platt sigmoid (a, b) and one term per input column (transform, centre, scale,
weight). Scoring is a plain column expression built from the bundle, so it runs
inside whole-stage code generation with no model object on the executors:

    margin_f = intercept_f + sum_j weight_fj * (tr_j(x_j) - center_fj) / scale_fj
    p_f      = 1 / (1 + exp(a_f * margin_f + b_f))
    p        = mean_f p_f

The bundle is stored as two tables with exactly that layout (folds, terms).
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from churnscope import config as C
from churnscope.functions.expressions import zero_if_missing
from churnscope.sources.tables import is_written

NON_FEATURES = (C.KEY, C.SNAPSHOT, C.LABEL)


class SingleClassError(ValueError):
    """Raised when a training set or fold holds only one class."""


@dataclass(frozen=True)
class Term:
    feature: str
    transform: str  # 'none', 'cap365' or 'log1p'
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class Fold:
    fold: int
    intercept: float
    platt_a: float
    platt_b: float
    terms: tuple[Term, ...]


@dataclass
class LinearBundle:
    model_id: str
    folds: list[Fold]
    meta: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return [t.feature for t in self.folds[0].terms]


def transform_for(feature: str, enabled: bool = True) -> str:
    """Training transform of a feature column: cap recency, log-scale counts."""
    if not enabled:
        return "none"
    if feature == "recency_days":
        return "cap365"
    if feature.startswith(("n_events_last_", "active_days_last_", "cnt_")) or feature == "n_orders":
        return "log1p"
    return "none"


def apply_transform(x: Column, transform: str) -> Column:
    if transform == "cap365":
        return F.least(x, F.lit(float(C.RECENCY_CAP)))
    if transform == "log1p":
        return F.log1p(x)
    if transform == "none":
        return x
    raise ValueError(f"unknown transform {transform!r}")


def model_inputs(features: DataFrame) -> list[str]:
    """Numeric feature columns the model may see (revenue columns withheld)."""
    return inputs_of(features.schema)


def inputs_of(schema: StructType) -> list[str]:
    skip = set(NON_FEATURES) | set(C.WITHHELD_FEATURES)
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    return [f.name for f in schema if f.name not in skip and f.dataType.simpleString() in numeric]


def design_matrix(labelled: DataFrame, transform: bool = True, keep: Sequence[str] = (C.KEY,)) -> DataFrame:
    """Numeric model inputs as doubles: zero-filled, recency capped, counts log1p-scaled."""
    cols = model_inputs(labelled)
    exprs = [F.col(k) for k in keep if k in labelled.columns]
    for c in cols:
        x = zero_if_missing(F.col(c).cast("double")).cast("double")
        exprs.append(apply_transform(x, transform_for(c, transform)).alias(c))
    return labelled.select(*exprs)


#: The column in which `pack_inputs` leaves the inputs of a row, as doubles end to end.
INPUTS = "model_inputs"


def pack_inputs(table: DataFrame, cols: Sequence[str], keep: Sequence[Column | str], transform: bool) -> DataFrame:
    """The columns `keep`, and the given columns as `design_matrix` gives them in one binary column.

    Fits read their rows many times, and one column is read much faster than dozens. Spark's own
    expressions for all inputs would also make a method too long to be compiled.
    """
    how = [transform_for(c, transform) for c in cols]
    rows = table.select(*keep, *[F.col(c).cast("double") for c in cols])
    kept = rows.schema.fields[: len(keep)]
    schema = StructType([*kept, StructField(INPUTS, BinaryType())])
    return rows.mapInArrow(lambda batches: packed_batches(batches, how, schema.names), schema)


def packed_rows(source: DataFrame, build: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: StructType,
                keep: Sequence[str], transform: bool) -> DataFrame:
    """What `pack_inputs` makes of the table that `build` makes of `source`, in one step.

    So dozens of columns need not travel from Python to Spark and back. `build` must read all of its
    input before it gives anything out, for the reason that `packed_batches` names.
    """
    cols = inputs_of(schema)
    how = [transform_for(c, transform) for c in cols]
    out = StructType([*(schema[k] for k in keep), StructField(INPUTS, BinaryType())])
    wanted, names = [*keep, *cols], out.names
    return source.mapInArrow(lambda batches: (packed_batch(batch.select(wanted), how, names) for batch in build(batches)), out)


def packed_batches(batches: Iterable[pa.RecordBatch], how: Sequence[str], names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Batches whose last columns, transformed as `how` says, are joined in one.

    Nothing is given out before all is read. As much comes out as goes in, and if both ways of the
    connection to a Python worker fill up at once, the system may hold it up for a quarter of an hour.
    """
    yield from [packed_batch(batch, how, names) for batch in batches]


def packed_batch(batch: pa.RecordBatch, how: Sequence[str], names: Sequence[str]) -> pa.RecordBatch:
    kept = batch.columns[: -len(how)]
    x = np.empty((batch.num_rows, len(how)))
    for j, one in enumerate(how):
        values = np.nan_to_num(batch.column(len(kept) + j).to_numpy(zero_copy_only=False), nan=0.0, posinf=0.0, neginf=0.0)
        x[:, j] = np.minimum(values, C.RECENCY_CAP) if one == "cap365" else np.log1p(values) if one == "log1p" else values
    ends = np.arange(batch.num_rows + 1, dtype="int32") * 8 * len(how)
    packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(x)])
    return pa.RecordBatch.from_arrays([*kept, packed], names)


def align_columns(features: DataFrame, feature_list: Sequence[str], keep: Sequence[str] = (C.KEY,)) -> DataFrame:
    """Exactly `feature_list`, in order, as doubles; absent or missing values become 0."""
    have = set(features.columns)
    exprs = [F.col(k) for k in keep if k in have]
    for c in feature_list:
        x = zero_if_missing(F.col(c).cast("double")).cast("double") if c in have else F.lit(0.0)
        exprs.append(x.alias(c))
    return features.select(*exprs)


def _input(feature: str, present: set[str] | None) -> Column:
    """A model input as a double; a missing value or column is 0."""
    if present is not None and feature not in present:
        return F.lit(0.0)
    return zero_if_missing(F.col(feature).cast("double")).cast("double")


def probability_expr(bundle: LinearBundle, present: set[str] | None = None) -> Column:
    """The bundle's mean calibrated probability as one column expression."""
    ps = []
    for f in bundle.folds:
        m = F.lit(float(f.intercept))
        for t in f.terms:
            z = (apply_transform(_input(t.feature, present), t.transform) - F.lit(float(t.center))) / F.lit(float(t.scale))
            m = m + F.lit(float(t.weight)) * z
        ps.append(F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(f.platt_a)) * m + F.lit(float(f.platt_b)))))
    total = ps[0]
    for p in ps[1:]:
        total = total + p
    return total / F.lit(float(len(ps)))


def score(features: DataFrame, bundle: LinearBundle) -> DataFrame:
    """(key, churn_probability) for every row of a feature table."""
    return features.select(C.KEY, probability_expr(bundle, set(features.columns)).alias(C.PROBABILITY))


def reasons(features: DataFrame, bundle: LinearBundle, most: int = 3) -> DataFrame:
    """For every row of a feature table the features that raise its score most, at most `most`.

    A feature's push is what it adds to the sigmoid's argument, as a mean over the folds. Equal
    pushes are ordered by feature name. Rows without a push above 0 are left out.
    """
    present = set(features.columns)
    pushes = []
    for name in sorted({t.feature for f in bundle.folds for t in f.terms}):
        x, total = _input(name, present), F.lit(0.0)
        for f in bundle.folds:
            for t in (t for t in f.terms if t.feature == name):
                total = total - F.lit(f.platt_a * t.weight) * (apply_transform(x, t.transform) - F.lit(t.center)) / F.lit(t.scale)
        pushes.append(F.struct((-total / len(bundle.folds)).alias("relief"), F.lit(name).alias("feature"), x.alias("feature_value")))
    top = F.slice(F.array_sort(F.filter(F.array(*pushes), lambda one: one["relief"] < 0)), 1, most)
    return features.select(C.KEY, probability_expr(bundle, present).alias(C.PROBABILITY), F.posexplode(top)).select(
        C.KEY, C.PROBABILITY, (F.col("pos") + 1).alias("reason_rank"), "col.feature", "col.feature_value", (-F.col("col.relief")).alias("push")
    )


# -- storage ------------------------------------------------------------------------------

FOLDS_SCHEMA = (
    "model_id string, fold bigint, intercept double, platt_a double, platt_b double, n_folds bigint"
)
TERMS_SCHEMA = (
    "model_id string, fold bigint, position bigint, feature string, transform string, "
    "center double, scale double, weight double"
)


def bundle_from_tables(folds: DataFrame, terms: DataFrame, model_id: str) -> LinearBundle:
    """Read one model's bundle from fold and term tables."""
    t_rows = (
        terms.where(F.col("model_id") == model_id)
        .orderBy("fold", "position")
        .collect()
    )
    f_rows = folds.where(F.col("model_id") == model_id).orderBy("fold").collect()
    if not f_rows:
        raise ValueError(f"no model {model_id!r} in the fold table")
    out = []
    for fr in f_rows:
        ts = tuple(
            Term(r["feature"], r["transform"], r["center"], r["scale"], r["weight"])
            for r in t_rows
            if r["fold"] == fr["fold"]
        )
        out.append(Fold(int(fr["fold"]), fr["intercept"], fr["platt_a"], fr["platt_b"], ts))
    return LinearBundle(model_id, out)


def bundle_tables(spark: SparkSession, bundle: LinearBundle) -> tuple[DataFrame, DataFrame]:
    n = len(bundle.folds)
    folds = spark.createDataFrame(
        [(bundle.model_id, f.fold, f.intercept, f.platt_a, f.platt_b, n) for f in bundle.folds], FOLDS_SCHEMA
    )
    terms = spark.createDataFrame(
        [
            (bundle.model_id, f.fold, i, t.feature, t.transform, t.center, t.scale, t.weight)
            for f in bundle.folds
            for i, t in enumerate(f.terms)
        ],
        TERMS_SCHEMA,
    )
    return folds, terms


def save_bundle(spark: SparkSession, bundle: LinearBundle, path: str) -> None:
    """Persist folds, terms and run metadata under `path` (replacing earlier output)."""
    folds, terms = bundle_tables(spark, bundle)
    folds.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "model_folds"))
    terms.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "model_terms"))
    meta = spark.createDataFrame([(bundle.model_id, json.dumps(bundle.meta, default=str))], "model_id string, meta string")
    meta.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "metadata"))


def load_bundle(spark: SparkSession, path: str, model_id: str | None = None) -> LinearBundle:
    folds = spark.read.parquet(os.path.join(path, "model_folds"))
    terms = spark.read.parquet(os.path.join(path, "model_terms"))
    mid = model_id or folds.select("model_id").first()[0]
    b = bundle_from_tables(folds, terms, mid)
    meta_row = spark.read.parquet(os.path.join(path, "metadata")).where(F.col("model_id") == mid).first()
    if meta_row is not None:
        b.meta = json.loads(meta_row["meta"])
    return b


def make_current(spark: SparkSession, base: str, path: str) -> None:
    """Record the saved bundle at `path` as the current model of the folder `base`.

    The record only ever grows by one small file, whose commit is the moment of the switch: readers
    see the model before or the one after, also if this run is stopped.
    """
    record = os.path.join(base, "current")
    last = spark.read.parquet(record).agg(F.max("number")).first()[0] if is_written(spark, record) else 0
    row = spark.createDataFrame([(last + 1, path)], "number long, path string")
    row.coalesce(1).write.mode("append").parquet(record)


def load_current(spark: SparkSession, base: str) -> LinearBundle:
    """The current model of a folder in which `make_current` recorded one."""
    return load_bundle(spark, spark.read.parquet(os.path.join(base, "current")).orderBy(F.desc("number")).first()["path"])
