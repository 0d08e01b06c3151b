"""Model fitting, bundle round trips, and restartable streaming and incremental jobs."""

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.operators import cleaning, model as md
from churnscope.streaming import incremental


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up training rows: the label follows x1 strongly and ignores x2.
    import random

    rnd = random.Random(1)
    rows = []
    for i in range(600):
        x1 = rnd.gauss(0, 1)
        x2 = rnd.gauss(0, 1)
        y = 1 if x1 + 0.3 * rnd.gauss(0, 1) > 0.2 else 0
        rows.append((f"k{i}", y, x1, x2, 1.0))
    return spark.createDataFrame(rows, "external_customerkey string, churn_label int, x1 double, x2 double, flat double")


def test_inputs_are_packed_after_all_are_read():
    read = []

    def batches():
        for k in range(3):
            read.append(k)
            yield pa.RecordBatch.from_pydict({"key": [f"k{k}"], "n_orders": [float(k)], "recency_days": [400.0]})

    packed = md.packed_batches(batches(), ["log1p", "cap365"], ["key", md.INPUTS])
    first = next(packed)
    assert read == [0, 1, 2]
    rows = [(row["key"], *np.frombuffer(row[md.INPUTS])) for batch in (first, *packed) for row in batch.to_pylist()]
    assert rows == [(f"k{k}", pytest.approx(np.log1p(k)), 365) for k in range(3)]


def test_fixed_bundle_scoring_matches_formula(spark):
    terms = (md.Term("recency_days", "cap365", 10.0, 2.0, 0.5), md.Term("n_orders", "log1p", 0.0, 1.0, -1.0))
    bundle = md.LinearBundle("m", [md.Fold(0, 0.1, -1.2, 0.3, terms), md.Fold(1, -0.2, -0.8, 0.0, terms)])
    df = spark.createDataFrame([("a", 400.0, 3.0), ("b", None, float("nan"))],
                               "external_customerkey string, recency_days double, n_orders double")
    import math

    def p(rec, orders):
        out = []
        for f in bundle.folds:
            m = f.intercept + 0.5 * (min(rec, 365) - 10) / 2 - 1.0 * math.log1p(orders)
            out.append(1 / (1 + math.exp(f.platt_a * m + f.platt_b)))
        return sum(out) / 2

    got = {r[0]: r[1] for r in md.score(df, bundle).collect()}
    assert got["a"] == pytest.approx(p(400.0, 3.0))
    assert got["b"] == pytest.approx(p(0.0, 0.0))


def _landing(spark, sf001, parts=3):
    raw = spark.read.parquet(os.path.join(sf001, "interactions.parquet"))
    bounds = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    span = (bounds[1] - bounds[0]) / parts
    edges = [bounds[0] + span * i for i in range(1, parts)]
    pieces, lo = [], None
    for hi in edges + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= F.lit(hi))
        pieces.append(raw.where(cond))
        lo = hi
    return raw, pieces


def test_incremental_load_resumes_without_loss(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "interactions.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="load-"), "t")
    first = incremental.load_increment(spark, raw, target, batch_days=60, max_batches=3)
    assert first == 3
    incremental.load_increment(spark, raw, target, batch_days=60)
    incremental.load_increment(spark, raw, target, batch_days=60)
    got = incremental.loaded_table(spark, target)
    want = cleaning.clean_interactions(raw).select(*C.LOG_COLUMNS, C.LOADED_AT)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
