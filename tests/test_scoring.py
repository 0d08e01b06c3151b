"""Scores from saved models, their reasons, drift and outcome, with values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnscope.operators import model as md, risk
from churnscope.sources.tables import read_export_csv

KEY = "external_customerkey"
SCORES = f"{KEY} string, churn_probability double, scored_at timestamp_ntz"
FIRST, SECOND = dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)


@pytest.fixture
def bundle():
    term = lambda name, weight, center=0.0: md.Term(name, "none", center, 2.0, weight)
    folds = [md.Fold(0, 0.5, -1.0, 0.0, (term("a", 2.0), term("b", 1.0, 4.0))), md.Fold(1, 0.0, -1.0, 0.0, (term("a", 4.0), term("c", 1.0)))]
    return md.LinearBundle("m", folds)


def test_reasons(spark, bundle):
    rows = spark.createDataFrame([("x", 1.0, 8.0, None), ("y", -1.0, 0.0, 0.0)], f"{KEY} string, a double, b double, c double")
    found = md.reasons(rows, bundle).orderBy("reason_rank").collect()
    assert [(r[KEY], r["reason_rank"], r["feature"], r["feature_value"], r["push"]) for r in found] == [("x", 1, "a", 1.0, 1.5), ("x", 2, "b", 8.0, 1.0)]
    expected = (1 / (1 + math.exp(-3.5)) + 1 / (1 + math.exp(-2))) / 2
    assert found[0]["churn_probability"] == pytest.approx(expected)


def test_drift_by_run(spark):
    rows = [("x", 0.2, FIRST), ("x", 0.6, FIRST), ("y", 0.9, FIRST), ("z", float("nan"), FIRST), ("z", 1.5, SECOND), ("x", None, SECOND)]
    first, second = risk.drift_by_run(spark.createDataFrame(rows, SCORES)).orderBy("scored_at").collect()
    assert tuple(first)[1:] == (2, 0.75, 0.0, 0.5, 0.0, 0.5)
    assert tuple(second)[1:] == (0, None, None, None, None, None)


def test_outcome_by_bucket(spark):
    rows = [("x", 0.2, FIRST), ("y", 0.3, FIRST), ("z", 0.9, FIRST), ("z", 0.95, FIRST), ("x", 0.2, SECOND), ("w", None, FIRST)]
    events = [("x", FIRST), ("y", FIRST + dt.timedelta(days=30)), ("z", FIRST + dt.timedelta(days=30, microseconds=1))]
    found = risk.outcome_by_bucket(
        spark.createDataFrame(rows, SCORES), spark.createDataFrame(events, f"{KEY} string, event_time timestamp_ntz"), [FIRST]
    )
    assert [tuple(r)[1:] for r in found.orderBy("risk_bucket").collect()] == [("critical", 1, 1, 1.0, 0.95), ("low", 2, 1, 0.5, 0.25)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_is_read_in_parts(spark, tmp_path, end):
    path, size = tmp_path / "export.csv", "spark.sql.files.maxPartitionBytes"
    lines = ["a,b", *(f'{k},"x, ""{k}"""' for k in range(2000)), ",", "", 'last,""']
    before = spark.conf.get(size)
    spark.conf.set(size, "4000")
    try:
        path.write_bytes(end.join(lines).encode())
        rows = read_export_csv(spark, str(path))
        assert rows.rdd.getNumPartitions() > 1
        expected = {(str(k), f'x, "{k}"') for k in range(2000)} | {(None, None), ("last", None)}
        assert rows.count() == 2002 and set(map(tuple, rows.collect())) == expected
        path.write_bytes(end.join([*lines, 'more,"one\n2,3\ntwo"']).encode())
        rows = read_export_csv(spark, str(path)).collect()
        assert len(rows) == 2003 and set(map(tuple, rows)) == expected | {("more", "one\n2,3\ntwo")}
    finally:
        spark.conf.set(size, before)
