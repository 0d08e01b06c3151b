"""Hand-built cases for the operators, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnscope import config as C
from churnscope.config import CalendarConfig
from churnscope.functions.expressions import strip
from churnscope.operators import cleaning, features as fe, metrics as mt, profiling as pr, risk, snapshots as sn

T = dt.datetime
SCHEMA = "external_customerkey string, event_time timestamp_ntz, interaction_type string, amount double"

# Made-up interaction rows for the feature and label rules; the latest event is
# 2024-07-01 12:00, so the default snapshot is 2024-06-01 12:00.
FEATURE_ROWS = [
    ("c1", T(2024, 4, 2, 12), "order", None),
    ("c1", T(2024, 5, 2, 12), "order", 100.0),
    ("c1", T(2024, 6, 1, 8), "emarsys_click", None),
    ("c1", T(2024, 6, 1, 12), "emarsys_open", None),
    ("c1", T(2024, 7, 1, 12), "emarsys_open", None),
    ("c2", T(2024, 5, 17, 13), "emarsys_open", None),
    ("c2", T(2024, 5, 17, 13), "emarsys_open", None),
    ("c2", T(2024, 6, 10), "emarsys_soft_bounce", None),
    ("c3", T(2024, 1, 1), "order", -10.0),
    ("c3", T(2024, 4, 17, 12), "order", 40.0),
    ("c4", T(2024, 5, 30), "emarsys_unsub", None),
    ("c4", T(2024, 6, 1, 12, 0, 1), "emarsys_cancel", None),
    ("c5", T(2024, 6, 15), "emarsys_open", None),
    ("c6", T(2021, 1, 1, 12), "emarsys_open", None),
]
S = T(2024, 6, 1, 12)
TYPES = C.TOP_10_CHURN_SIGNAL_FEATURES


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(FEATURE_ROWS, SCHEMA)


def test_feature_table_hand_cases(log):
    rows = {
        r["external_customerkey"]: r
        for r in fe.customer_features(log, TYPES, S, label=True, observed_end=T(2024, 7, 1, 12)).collect()
    }
    assert sorted(rows) == ["c1", "c2", "c3", "c4", "c6"]
    expect = {
        "c1": (0, (2, 3, 4), (1, 2, 3), (1, 100.0, 100.0), (0.5, 0.6), (0, 0), 1, 0),
        "c2": (14, (2, 2, 2), (1, 1, 1), (0, 0.0, 0.0), (2 / 3, 2 / 3), (0, 0), 1, 1),
        "c3": (45, (0, 1, 1), (0, 1, 1), (2, 30.0, 15.0), (0.0, 0.5), (1, 1), 1, 1),
        "c4": (999, (0, 0, 0), (0, 0, 0), (0, 0.0, 0.0), (0.0, 0.0), (0, 0), 0, 0),
        "c6": (1247, (0, 0, 0), (0, 0, 0), (0, 0.0, 0.0), (0.0, 0.0), (1, 1), 1, 1),
    }
    for k, (rec, n, d, orders, trends, flags, has, churn) in expect.items():
        r = rows[k]
        assert r["recency_days"] == rec, k
        assert (r["n_events_last_30d"], r["n_events_last_60d"], r["n_events_last_90d"]) == n, k
        assert (r["active_days_last_30d"], r["active_days_last_60d"], r["active_days_last_90d"]) == d, k
        assert (r["n_orders"], r["total_revenue"], r["avg_order_value"]) == orders, k
        assert r["freq_trend_30_60"] == pytest.approx(trends[0]) and r["freq_trend_60_90"] == pytest.approx(trends[1])
        assert (r["inactive_14d"], r["inactive_30d"]) == flags, k
        assert r["has_any_strong_event_hist"] == has and r["churn_label"] == churn, k


def test_feature_columns_fixed_and_ordered(log):
    table = fe.customer_features(log, TYPES, S)
    assert table.columns == [C.KEY] + fe.feature_columns(C.DEFAULT_FEATURES)
    assert len(table.columns) == 50


def test_label_window_must_be_observed(log):
    with pytest.raises(fe.LabelWindowNotObserved):
        fe.customer_features(log, TYPES, T(2024, 6, 15), label=True, observed_end=T(2024, 7, 1, 12))


def test_future_rows_do_not_change_features(log):
    cut = log.where(F.col(C.TIME) <= F.lit(S))
    a = fe.customer_features(log, TYPES, S).orderBy(C.KEY).collect()
    b = fe.customer_features(cut, TYPES, S).orderBy(C.KEY).collect()
    assert a == b


def test_panel_equals_union_of_snapshots(spark, sf001):
    from churnscope.plans.common import log_context

    ctx = log_context(spark, sf001)
    t = ctx.bounds.max_time - dt.timedelta(days=30)
    cal = CalendarConfig(step=30, warmup=90, max_snapshots=4)
    n = sn.calendar_size(t, ctx.bounds.min_time, cal)
    panel = fe.feature_panel(ctx.clean, ctx.event_types, t, 30, 1, n, label=True, observed_end=ctx.bounds.max_time)
    union = None
    for k in range(1, n + 1):
        one = fe.customer_features(ctx.clean, ctx.event_types, t - dt.timedelta(days=30 * k), label=True,
                                   observed_end=ctx.bounds.max_time, keep_snapshot=True)
        union = one if union is None else union.unionByName(one)
    assert panel.columns == union.columns

    def rounded(df):
        # Sums of amounts may differ in the last bits with the order of addition.
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a, b = rounded(panel), rounded(union)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_counts_nest(spark, sf001):
    from churnscope.plans.features import customer_features_snapshot

    t = customer_features_snapshot(spark, sf001)
    assert t.where(
        (F.col("n_events_last_30d") > F.col("n_events_last_60d"))
        | (F.col("n_events_last_60d") > F.col("n_events_last_90d"))
    ).count() == 0
    cnt30 = [c for c in t.columns if c.startswith("cnt_") and c.endswith("_30d")]
    total = sum((F.col(c) for c in cnt30[1:]), F.col(cnt30[0]))
    assert t.where(total != F.col("n_events_last_30d")).count() == 0


def test_cleaning_strips_and_drops(spark):
    # Made-up dirty rows: padded key and type, missing values, NaN amount.
    rows = [(" c1\t", T(2024, 1, 1), " order ", 12.5), (None, T(2024, 1, 1), "order", 1.0),
            ("c2", None, "order", 1.0), ("c3", T(2024, 1, 1), None, 1.0),
            ("c4", T(2024, 1, 1), "emarsys_open", float("nan")), ("", T(2024, 1, 1), "x", None)]
    out = cleaning.clean_interactions(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(r[C.KEY], r[C.TYPE], r[C.AMOUNT]) for r in out}
    assert got == {("c1", "order", 12.5), ("c4", "emarsys_open", None), ("", "x", None)}


def test_export_parsing(spark):
    # Made-up export text covering the accepted and rejected forms.
    schema = ", ".join(f"{c} string" for c in C.LOG_COLUMNS)
    rows = [
        (" k1 ", "2025-05-09 07:12:22", "\topen ", "incoming", " Email", " 12.50 ", "sh-1"),
        ("k2", "2025-05-02T08:10:28.526256", "open", None, None, "1e3", None),
        ("k3", "2025-03-28", "open", None, None, "NaN", None),
        ("k4", "2025-03-07 03:37:42.088", "open", None, None, "abc", None),
        ("k5", "2025-02-30 10:00:00", "open", None, None, "1", None),
        ("k6", "31/05/2025 08:15", "open", None, None, "1", None),
        ("k7", "not a time", "open", None, None, "1", None),
        (None, "2025-03-28", "open", None, None, "1", None),
        ("nan", "  2025-03-28  ", "", None, None, "", None),
    ]
    out = {r[C.KEY]: r for r in cleaning.clean_export(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(out) == ["k1", "k2", "k3", "k4", "nan"]
    assert out["k1"][C.TYPE] == "open" and out["k1"][C.CHANNEL] == "Email" and out["k1"][C.AMOUNT] == 12.5
    assert out["k2"][C.AMOUNT] == 1000.0 and out["k2"][C.TIME] == T(2025, 5, 2, 8, 10, 28, 526256)
    assert out["k3"][C.AMOUNT] is None and out["k3"][C.TIME] == T(2025, 3, 28)
    assert out["k4"][C.AMOUNT] is None and out["k4"][C.TIME] == T(2025, 3, 7, 3, 37, 42, 88000)
    assert out["nan"][C.TYPE] == "" and out["nan"][C.AMOUNT] is None


def test_risk_bucket_edges(spark):
    vals = [0.0, 0.5, 0.500001, 0.7, 0.85, 0.850001, 1.0, -0.1, 1.1, float("nan"), None, float("inf")]
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(vals)], "external_customerkey string, churn_probability double")
    got = [r[C.BUCKET] for r in risk.assign_buckets(df).orderBy(F.expr("int(substr(external_customerkey, 2))")).collect()]
    assert got == ["low", "low", "medium", "medium", "high", "critical", "critical", None, None, None, None, None]


def _preds(spark, labels, scores):
    rows = [("m", f"k{i}", y, p) for i, (y, p) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "model_id string, external_customerkey string, churn_label int, churn_probability double")


def test_ranking_metrics_hand_cases(spark):
    df = _preds(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert mt.roc_auc(df, ["model_id"]).first()["roc_auc"] == pytest.approx(0.75)
    assert mt.average_precision(df, ["model_id"]).first()["pr_auc"] == pytest.approx(5 / 6)
    cm = mt.confusion_matrix(df, ["model_id"]).first()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (2, 0, 1, 1)
    ties = _preds(spark, [0, 0, 0, 1], [0.3] * 4)
    assert mt.roc_auc(ties, ["model_id"]).first()["roc_auc"] == pytest.approx(0.5)
    assert mt.average_precision(ties, ["model_id"]).first()["pr_auc"] == pytest.approx(0.25)
    one = _preds(spark, [0, 0], [0.3, 0.4])
    assert mt.roc_auc(one, ["model_id"]).first()["roc_auc"] is None
    assert mt.average_precision(one, ["model_id"]).first()["pr_auc"] is None


def test_roc_auc_matches_pair_count(spark):
    import random

    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    scores = [round(rnd.random(), 2) for _ in range(300)]
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    got = mt.roc_auc(_preds(spark, labels, scores), ["model_id"]).first()["roc_auc"]
    assert got == pytest.approx(brute)


def test_top_share_hand_case(spark):
    counts = [10, 5] + [1] * 9
    rows = [("t", f"k{i}", T(2024, 1, 1)) for i, n in enumerate(counts) for _ in range(n)]
    df = spark.createDataFrame(rows, "interaction_type string, external_customerkey string, event_time timestamp_ntz")
    assert pr.top_share(df).first()["top_10pct_customer_event_share"] == pytest.approx(15 / 24)


def test_order_follow_within_seven_days(spark):
    base = T(2024, 1, 1)
    rows = [
        ("a", base, "emarsys_open", None), ("a", base, "order", 1.0),
        ("b", base, "emarsys_open", None), ("b", base + dt.timedelta(days=7), "order", 1.0),
        ("c", base, "emarsys_open", None), ("c", base + dt.timedelta(days=7, seconds=1), "order", 1.0),
        ("d", base, "emarsys_click", None),
    ]
    out = {r[0]: r for r in pr.order_follow_rate(spark.createDataFrame(rows, SCHEMA), with_counts=True).collect()}
    assert out["emarsys_open"]["n_followed"] == 2 and out["emarsys_open"]["n_events"] == 3
    assert out["emarsys_click"]["pct_events_followed_by_order_within_7d"] == 0.0


def test_gaps_cross_days_and_repeats(spark):
    rows = [("a", T(2024, 1, 1, 23), "emarsys_open", None), ("a", T(2024, 1, 2, 1), "emarsys_open", None),
            ("a", T(2024, 1, 2, 1), "emarsys_open", None), ("a", T(2024, 1, 10, 2), "emarsys_open", None)]
    gaps = sorted(r["gap_days"] for r in pr.strong_gaps(spark.createDataFrame(rows, SCHEMA)).collect())
    assert gaps == [0, 0, 8]


def test_calendar_empty_fails(spark):
    with pytest.raises(sn.EmptyCalendarError):
        sn.snapshot_calendar(spark, T(2024, 3, 1), T(2024, 1, 1), CalendarConfig())


def test_strip_takes_only_outer_white_space(spark):
    texts = {" \t\n\r\v\fa b \r\n": "a b", "a \u2028": "a \u2028", "\u00a0a ": "\u00a0a", " \n": "", "": "", None: None}
    found = spark.createDataFrame([(text,) for text in texts], "s string").select("s", strip("s").alias("t")).collect()
    assert {row["s"]: row["t"] for row in found} == texts
