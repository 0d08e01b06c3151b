"""Panels, late rows, backtests and model promotion on small made-up logs."""

import contextlib
import datetime as dt
import io
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.config import FeatureConfig
from churnscope.operators import features as fe, metrics as mt, model as md
from churnscope.operators.compare import compare_tables
from churnscope.operators.snapshots import TimeBounds
from churnscope.plans import modeling
from churnscope.plans.common import LogContext
from churnscope.sources.tables import read_export_csv, replace_snapshots

T = dt.datetime
A = T(2024, 6, 1, 12)
TYPES = C.TOP_10_CHURN_SIGNAL_FEATURES
LOG = "external_customerkey string, event_time timestamp_ntz, interaction_type string, amount double, loaded_at timestamp_ntz"
OPEN, ORDER, OTHER = "emarsys_open", "order", "emarsys_soft_bounce"


def made_up_log(spark, rows: int, customers: int, days: int, seed: int = 1):
    """Random rows up to A + 9 days; many fall on the very hour at which windows begin and end."""
    rnd = random.Random(seed)
    out = []
    for _ in range(rows):
        t = A + dt.timedelta(days=9 - rnd.randrange(days), hours=rnd.choice([0, 0, -1, 1, 11, 13]))
        late = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 8, 40]))
        out.append((f"c{rnd.randrange(customers)}", t, rnd.choice([OPEN, ORDER, OTHER]), rnd.choice([None, 5.0, -1.5]), t + late))
    return spark.createDataFrame(out, LOG)


def test_panel_with_uneven_windows(spark):
    log = made_up_log(spark, 400, 25, 60)
    cfg = FeatureConfig(windows=(5, 12, 70), horizon=9, inactivity_thresholds=(3,))
    panel = fe.feature_panel(log, TYPES, A, 7, 0, 5, cfg)
    alone = fe.features_at_each(log, TYPES, [A - dt.timedelta(days=7 * k) for k in range(6)], cfg)
    assert panel.columns == alone.columns
    found = compare_tables(panel, alone, [C.SNAPSHOT, C.KEY])
    assert found.count() > 100 and found.where("n_left <> 1 or n_right <> 1 or n_different <> 0").isEmpty()


def test_panels_do_not_copy_cells(spark):
    """Spark hands each cell over once; copies for every snapshot took most of a panel's time and memory."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        fe.feature_panel(made_up_log(spark, 50, 5, 60), TYPES, A, 30, 1, 2, n_rows=50).explain()
    assert "MapInArrow" in text.getvalue() and not any(step in text.getvalue() for step in ("Generate", "Window", "Sort "))


def test_packed_panel_holds_the_same_inputs(spark):
    log, args = made_up_log(spark, 400, 25, 200), (TYPES, A, 30, 0, 4)
    plain, packed = (fe.feature_panel(log, *args, n_rows=400, packed=packed) for packed in (False, True))
    expected = md.pack_inputs(plain, md.model_inputs(plain), (C.KEY, C.SNAPSHOT, C.LABEL), True)
    assert packed.columns == expected.columns and packed.count() > 50
    assert sorted(map(tuple, packed.collect())) == sorted(map(tuple, expected.collect()))


def test_windows_copy_few_cells(spark):
    """An old cell reaches the snapshots whose windows hold it, and not every later one."""
    cells = spark.createDataFrame([(500, OPEN), (500, None), (-10, OPEN)], "_d long, _type string")
    enters = fe._oldest_snapshot(30, 20)
    reached = cells.select(F.sort_array(fe._reached(C.DEFAULT_FEATURES, 30, 1, 20, 30, enters))).collect()
    assert [row[0] for row in reached] == [[14, 15, 16, 17], [16], []]


def test_single_tables_copy_a_row_to_few_snapshots(spark):
    snapshots = [T(2024, 1, 1) + dt.timedelta(days=30 * k) for k in range(40)]
    row = spark.createDataFrame([(T(2024, 6, 1),)], f"{C.TIME} timestamp_ntz")
    held_by = row.select(fe._held_by(F.array(*[F.lit(s).cast("timestamp_ntz") for s in snapshots]), C.DEFAULT_FEATURES)).first()[0]
    assert held_by == [s for s in snapshots if T(2024, 5, 2) <= s < T(2024, 8, 30)] and len(held_by) == 4


def test_panel_parts_grow_with_the_log(spark):
    """A task builds the panel rows of a bounded share of the log, each customer's in one place."""
    log = made_up_log(spark, 400, 25, 60)
    panel = fe.feature_panel(log, TYPES, A, 30, 1, 2, n_rows=30 * fe.ROWS_PER_TASK)
    assert panel.rdd.getNumPartitions() == 30
    assert panel.select(C.KEY, F.spark_partition_id().alias("part")).distinct().groupBy(C.KEY).count().where("count > 1").isEmpty()


def test_only_the_log_sets_how_panel_work_is_split(spark):
    """No step has the session's number of shuffle partitions, with which tasks would grow with the log."""
    log, n = made_up_log(spark, 50, 5, 60), 30 * fe.ROWS_PER_TASK
    late = fe.late_arrival_skew(log, TYPES, A, 30, 0, 1, n_rows=n).explain
    for explain in (fe.feature_panel(log, TYPES, A, 30, 1, 2, n_rows=n).explain, late):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            explain()
        by_customer = [line for line in text.getvalue().splitlines() if "Exchange hashpartitioning(external_customerkey" in line]
        assert len(by_customer) == 2 and all(", 30)" in line for line in by_customer)


def test_late_rows_by_hand(spark):
    day = lambda month, d: T(2024, month, d)
    rows = [
        ("a", day(4, 20), OPEN, None, day(4, 21)), ("a", day(5, 20), OPEN, None, day(6, 10)),  # late for June
        ("b", day(4, 25), OPEN, None, day(5, 10)),  # unknown in May
        ("c", day(4, 1), ORDER, 9.0, day(4, 2)), ("c", day(4, 1), ORDER, 9.0, day(6, 5)),  # delivered again
        ("d", day(4, 10), OTHER, None, day(5, 1)), ("d", day(4, 11), OTHER, None, day(7, 1)),  # no feature
        ("e", day(5, 30), OPEN, None, day(6, 2)),  # unknown in June
    ]
    found = fe.late_arrival_skew(spark.createDataFrame(rows, LOG), TYPES, A, 30, 0, 1).orderBy(C.SNAPSHOT).collect()
    assert [tuple(row) for row in found] == [(T(2024, 5, 2, 12), 4, 1, 1, 0.5), (A, 5, 1, 2, 0.6)]


def test_late_rows_against_two_feature_tables(spark):
    log = made_up_log(spark, 500, 40, 120)
    found = {row[C.SNAPSHOT]: tuple(row)[1:4] for row in fe.late_arrival_skew(log, TYPES, A, 30, 0, 2).collect()}
    for k in (0, 2):
        s = A - dt.timedelta(days=30 * k)
        now, then = ({row[C.KEY]: [v for v in row if not isinstance(v, float)] for row in fe.customer_features(rows, TYPES, s).collect()}
                     for rows in (log, log.where(F.col(C.LOADED_AT) <= F.lit(s))))
        assert found[s] == (len(now), len(now.keys() - then), sum(now[c] != then[c] for c in then))


def test_compare_tables(spark):
    nan = float("nan")
    left = [("a", 1.0, 1), ("a", 1.0, 1), ("b", 2.0, 1), ("c", nan, None), (None, 1.0, 1), ("e", 1.0, 1)]
    right = [("a", 1.0 + 1e-12, 1), ("b", 2.1, 1), ("c", nan, None), (None, 1.0, 1), ("d", 1.0, 1), ("e", 1.0, 1), ("e", 5.0, 1)]
    tables = (spark.createDataFrame(rows, "k string, x double, n int") for rows in (left, right))
    found = {row["k"]: tuple(row)[1:] for row in compare_tables(*tables, ["k"]).collect()}
    assert found == {"a": (2, 1, 1, 0, 0), "b": (1, 1, 0, 0, 1), "c": (1, 1, 0, 0, 0), None: (1, 1, 0, 0, 0), "d": (0, 1, 0, 1, 0), "e": (1, 2, 0, 1, 0)}


def small_context(spark) -> LogContext:
    """Eight months of 60 customers; before the last four nobody was ever inactive for long."""
    rnd, rows, start = random.Random(2), [], T(2024, 1, 1)
    for c in range(60):
        for week in range(36):
            if week < 20 or (c * 7 + week) % 10 < 3 + c % 5:
                rows.append((f"c{c}", start + dt.timedelta(weeks=week, hours=rnd.randrange(90)), OPEN, None, start))
            if week >= 20 and c % 3 == 0:
                break
    clean = spark.createDataFrame(rows, LOG).cache()
    low, high = clean.agg(F.min(C.TIME), F.max(C.TIME)).first()
    return LogContext(clean, TYPES, TimeBounds(low, high))


def test_backtest_skips_and_resumes(spark, monkeypatch):
    ctx = small_context(spark)
    splits = modeling.backtest_splits(ctx.bounds)
    first = modeling.backtest(spark, ctx, False, max_evals=1).collect()
    assert len(first) == 1 and first[0]["test_snapshot"] == splits[0][1]
    evaluated = []
    evaluate = modeling.evaluate_splits
    monkeypatch.setattr(modeling, "evaluate_splits", lambda design, some, *args: evaluated.extend(some) or evaluate(design, some, *args))
    table = modeling.backtest(spark, ctx, False)
    rows = table.collect()
    assert len(evaluated) == len(splits) - 1 and [row["test_snapshot"] for row in rows] == [test for _, test in reversed(splits)]
    assert rows[0]["roc_auc"] is None and rows[0]["train_churn_rate"] == 0 and rows[0]["train_rows"] == 60
    gate = mt.gate_backtest(table, min_roc=1.1, min_pr=None).first()
    assert gate["n_splits"] == len(splits) > gate["n_evaluated"] and not (gate["n_evaluated"] and gate["passed"])
    with pytest.raises(ValueError):
        modeling.backtest_splits(ctx.bounds, step=20)
    with pytest.raises(modeling.NoSplitError):
        modeling.backtest_splits(TimeBounds(A, A + dt.timedelta(days=140)))


def test_gate_floors(spark):
    splits = spark.createDataFrame([(0.7, 0.5), (0.9, None), (None, None)], "roc_auc double, pr_auc double")
    assert tuple(mt.gate_backtest(splits).first()) == (3, 1, 0.7, 0.5, True)
    assert not mt.gate_backtest(splits, min_roc=0.71).first()["passed"]
    assert mt.gate_backtest(splits, min_roc=None, min_pr=None).first()["passed"]
    assert tuple(mt.gate_backtest(splits.where("pr_auc > 1")).first()) == (0, 0, None, None, True)


def test_current_model_survives_sessions(spark):
    base = tempfile.mkdtemp(prefix="models-")
    for name in ("one", "two"):
        bundle = md.LinearBundle(name, [md.Fold(0, 0.5, -1.0, 0.0, (md.Term("recency_days", "none", 0.0, 1.0, 1.0),))])
        md.save_bundle(spark, bundle, os.path.join(base, name))
        md.make_current(spark, base, os.path.join(base, name))
        assert md.load_current(spark.newSession(), base).model_id == name


def test_promotion_keeps_the_better_model(spark, sf001):
    base = tempfile.mkdtemp(prefix="promotion-")
    rows = {row["candidate"]: row for row in modeling.promote_better_model(spark, sf001, base).collect()}
    better = "new" if rows["new"]["roc_auc"] > rows["stored"]["roc_auc"] else "stored"
    assert [name for name, row in rows.items() if row["is_current"]] == [better]
    assert rows["new"]["n_rows"] == rows["stored"]["n_rows"] and ("train_rows" in md.load_current(spark, base).meta) == (better == "new")


def test_csv_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv files-")
    for name, text in {"1.csv": "a,b\n1,2\n3,\n", "2.csv": 'b,a,c\n5,4,"x\ny"\n', "3.csv": "a,b\n6,7\n"}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    found = read_export_csv(spark, folder).select("a", "b", "c").collect()
    assert sorted(map(tuple, found)) == [("1", "2", None), ("3", None, None), ("4", "5", "x\ny"), ("6", "7", None)]


def test_snapshots_are_replaced_one_by_one(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="panel-"), "panel")
    days = [A, A + dt.timedelta(days=1, microseconds=5)]
    table = lambda *rows: spark.createDataFrame(rows, "external_customerkey string, snapshot_time timestamp_ntz, n int")
    replace_snapshots(spark, table(("a", days[0], 1), ("a", days[1], 1)), path)
    fresh = replace_snapshots(spark, table(("b", days[1], 2)), path, only=[days[1]])
    assert fresh.collect() == [("b", days[1], 2)]
    assert sorted(row["n"] for row in spark.read.parquet(path).collect()) == [1, 2]
