"""Profiles, labels, reports and risk lists against values worked out by hand; all rows are made up."""

import datetime as dt

import pytest

from churnscope import config as C
from churnscope.config import CalendarConfig
from churnscope.operators import cleaning, features as fe, metrics as mt, profiling as pr, risk, snapshots as sn

T = dt.datetime
MICRO = dt.timedelta(microseconds=1)
LOG = f"{C.KEY} string, {C.TIME} timestamp_ntz, {C.TYPE} string, {C.AMOUNT} double"
ROWS = [
    ("a", T(2025, 1, 1), "open", None),
    ("a", T(2025, 1, 3), "open", None),
    ("a", T(2025, 1, 7), "open", 5.0),
    ("a", T(2025, 2, 1), "order", 10.0),
    ("b", T(2025, 1, 1), "open", float("nan")),
    ("b", T(2025, 2, 1), "order", 20.0),
    ("b", T(2025, 2, 11), "order", None),
    ("c", T(2025, 3, 1), "click", None),
]
S = T(2025, 2, 1)
SCORES = f"{C.KEY} string, {C.PROBABILITY} double, {C.SCORED_AT} timestamp_ntz"


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, LOG)


def rows(df, *order):
    return [tuple(row) for row in (df.orderBy(*order) if order else df).collect()]


def scores(spark, *values, at=T(2025, 1, 1)):
    return spark.createDataFrame([(key, value, at) for key, value in values], SCORES)


def predictions(spark, labels, values):
    return spark.createDataFrame(list(zip(["m"] * len(labels), labels, values)), f"m string, {C.LABEL} int, {C.PROBABILITY} double")


def test_type_profile(log):
    assert rows(pr.event_type_profile(log)) == [
        ("open", 4, 2, 2.0, 3.0, 2.0, 1.0, 0.75),
        ("order", 3, 2, 1.5, 10.0, 2.0, 1.0, pytest.approx(2 / 3)),
        ("click", 1, 1, 1.0, None, 1.0, 1.0, 1.0),
    ]
    assert rows(pr.top_event_types(log, 2)) == [("open", 4, 1), ("order", 3, 2)]


def test_log_profile_and_missing_values(spark, log):
    raw = log.union(spark.createDataFrame([(None, T(2026, 1, 1), "open", 1.0)], LOG))
    assert rows(pr.log_profile(raw)) == [(9, 8, 3, 3, T(2025, 1, 1), T(2025, 3, 1))]
    assert rows(pr.missingness(raw, 3), "rank") == [(C.AMOUNT, pytest.approx(5 / 9), 1), (C.KEY, pytest.approx(1 / 9), 2), (C.TIME, 0.0, 3)]


def test_single_features(log):
    assert rows(fe.cohort(log, S), C.KEY) == [(S, "a"), (S, "b")]
    assert rows(fe.inactivity_labels(log, ["order"], S, observed_end=T(2025, 3, 3)), C.KEY) == [(S, "a", 0, 1), (S, "b", 1, 0)]
    strong = cleaning.filter_strong_events(log, ["open", "order"])
    assert rows(fe.recency_feature(strong, S), C.KEY) == [("a", 0), ("b", -10)]
    assert rows(fe.frequency_feature(strong, S), C.KEY) == [("a", 3), ("b", 1)]
    assert rows(fe.active_days_feature(strong, S), C.KEY) == [("a", 3), ("b", 1)]
    assert rows(fe.event_type_counts(strong, ["order", "open"], S), C.KEY) == [("a", 2, 1), ("b", 0, 1)]
    assert rows(fe.order_value_features(strong), C.KEY) == [("a", 1, 10.0, 10.0), ("b", 1, 20.0, 20.0)]


def test_snapshots(spark):
    anchors = rows(sn.snapshot_anchors(spark, sn.TimeBounds(T(2025, 1, 1), T(2025, 3, 1))))
    assert anchors == [(T(2025, 1, 1), T(2025, 3, 1), T(2025, 3, 1), T(2025, 1, 30), T(2024, 12, 31))]
    calendar = sn.snapshot_calendar(spark, T(2025, 6, 1), T(2025, 1, 1), CalendarConfig(step=30, warmup=90))
    assert rows(calendar, "k") == [(1, T(2025, 5, 2)), (2, T(2025, 4, 2))]


def test_slices_at_their_edges(spark):
    month = dt.timedelta(days=30)
    times = {"old": S - month, "recent": S - month + MICRO, "now": S, "next": S + MICRO, "last": S + month, "beyond": S + month + MICRO}
    log = spark.createDataFrame([(key, time, "open", None) for key, time in times.items()], LOG)
    found = {(row[C.KEY], row["slice"]) for row in cleaning.slice_events(log, S).collect()}
    assert found == {
        ("old", "history"), ("recent", "history"), ("recent", "trailing"), ("now", "history"), ("now", "trailing"), ("next", "future"), ("last", "future"),
    }


def test_classification_report(spark):
    found = rows(mt.classification_report(predictions(spark, [1, 1, 0, 0, 1], [0.9, 0.6, 0.5, 0.2, 0.1]), ["m"]))
    third = pytest.approx(2 / 3)
    assert found == [
        ("m", "0", 0.5, 0.5, 0.5, 2),
        ("m", "1", third, third, third, 3),
        ("m", "accuracy", None, None, 0.6, 5),
        ("m", "macro avg", *[pytest.approx(7 / 12)] * 3, 5),
        ("m", "weighted avg", *[pytest.approx(0.6)] * 3, 5),
    ]
    never = rows(mt.classification_report(predictions(spark, [0, 0], [0.1, 0.2]), ["m"]))
    assert never[:2] == [("m", "0", 1.0, 1.0, 1.0, 2), ("m", "1", 0.0, 0.0, 0.0, 0)]


def test_lift_lists_and_calibration(spark):
    lift = rows(mt.lift_by_decile(predictions(spark, [1, 1, 0, 0, 1], [0.9, 0.6, 0.5, 0.2, 0.1]), ["m"]), "decile")
    high = pytest.approx(5 / 3)
    assert lift == [("m", 1, 1, 1, 1.0, high), ("m", 3, 1, 1, 1.0, high), ("m", 5, 1, 0, 0.0, 0.0), ("m", 7, 1, 0, 0.0, 0.0), ("m", 9, 1, 1, 1.0, high)]
    tied = predictions(spark, [1, 0, 1, 1], [0.9, 0.6, 0.6, 0.2])
    assert rows(mt.precision_at_k(tied, ["m"], 2)) == [("m", 2, 3, 2, pytest.approx(2 / 3), pytest.approx(2 / 3))]
    bands = mt.calibration_by_band(predictions(spark, [0, 1, 1], [0.05, 0.95, 1.0]), ["m"]).select("band", "n_rows", "mean_probability", "observed_churn_rate")
    assert rows(bands, "band") == [(0, 1, 0.05, 0.0), (9, 2, pytest.approx(0.975), 1.0)]


def test_risk_lists(spark):
    table = scores(spark, ("d", 0.9), ("a", 0.9), ("e", 0.3), ("c", None), ("b", float("nan")), ("f", 0.8))
    ranked = [("a", 0.9, "critical"), ("d", 0.9, "critical"), ("f", 0.8, "high"), ("e", 0.3, "low")]
    assert rows(risk.top_risk(table, 4)) == ranked and [row[0] for row in rows(risk.top_risk(table))] == list("adfebc")
    assert rows(risk.risk_segments(table)) == ranked[:3]
    assert rows(risk.bucket_counts(table)) == [("low", 1), ("medium", 0), ("high", 1), ("critical", 2), (None, 2)]


def test_runs_of_scores(spark, log):
    before = scores(spark, ("x", 0.2), ("y", 0.6), ("z", float("nan")), ("w", 0.9))
    after = scores(spark, ("x", 0.1), ("x", 0.9), ("y", 0.6), ("z", 0.9), at=T(2025, 2, 1))
    assert rows(risk.bucket_transitions(before, after), "previous_bucket") == [("low", "critical", 1), ("medium", "medium", 1)]
    merged = risk.merge_run(risk.merge_run(None, after), before)
    assert [row[:2] for row in rows(merged, C.KEY)] == [("w", 0.9), ("x", 0.9), ("y", 0.6), ("z", 0.9)]
    revenue = risk.revenue_at_risk(scores(spark, ("a", 0.9), ("b", 0.2), ("c", 0.95)), log)
    assert rows(revenue, C.BUCKET) == [("critical", 2, 1, 10.0, 5.0), ("low", 1, 1, 20.0, 20.0)]


def test_inactivity_return_curve(log):
    """a is active on days 1, 3, 7 and 32, b on 1, 32 and 42, c on 60, the last day."""
    found = rows(pr.inactivity_return_curve(log, T(2025, 3, 1, 12)), "quiet_days")
    assert len(found) == 31 and [row[0] for row in found] == list(range(1, 32))
    # Spells: 2, 4, 25 and 31, 10 ended; 28 and 18 open.
    assert [row[1:3] for row in found if row[2]] == [(7, 1), (6, 1), (5, 1), (3, 1), (1, 1)]
    assert [row[3] for row in found if row[2]] == pytest.approx([6 / 7, 5 / 7, 4 / 7, 8 / 21, 0])
    assert rows(pr.inactivity_return_curve(log.limit(0), S)) == []


def test_email_contacts(spark):
    events = [("u", S, C.HARD_BOUNCE_TYPE, None), ("u", S, C.UNSUBSCRIBE_TYPE, None), ("h", S, C.HARD_BOUNCE_TYPE, 9.0),
              ("r", S, "order", 5.0), ("r", S, "order", 5.0), ("r", T(2025, 3, 1), "order", None), ("low", S, "order", 1.0)]
    current = scores(spark, ("u", 0.9), ("h", 0.85), ("r", 0.8), ("r", 0.71), ("new", 1.0), ("low", 0.7), ("bad", float("nan")), ("over", 1.5))
    assert rows(risk.email_contacts(current, spark.createDataFrame(events, LOG)), C.KEY) == [
        ("h", 0.85, "high", "undeliverable", None, 0.0),
        ("new", 1.0, "critical", "reachable", None, 0.0),
        ("r", 0.8, "high", "reachable", T(2025, 3, 1), 10.0),
        ("u", 0.9, "critical", "unsubscribed", None, 0.0),
    ]


def test_merge_extracts(spark):
    schema = f"{C.KEY} string, {C.TIME} timestamp_ntz, {C.TYPE} string, {C.DIRECTION} string, {C.CHANNEL} string, {C.AMOUNT} double, {C.SHOP} string"
    event = lambda key, amount=None: (key, S, "open", "incoming", None, amount, "sh-01")
    table = lambda *events: spark.createDataFrame(events, schema)
    keys = lambda df: sorted(row[0] or "" for row in df.collect())
    stored = table(event("old"), event("twice"), event("twice"), event("nan", float("nan")), event(None), event("more"))
    extract = table(event("twice"), event("nan", float("nan")), event(None), event("more"), event("more"), event("more", 1.0), event("new"))
    merged = cleaning.merge_extracts(stored, extract)
    assert keys(merged) == ["", "more", "more", "more", "nan", "new", "old", "twice", "twice"]
    assert keys(cleaning.merge_extracts(merged, extract)) == keys(merged)
    assert keys(cleaning.merge_extracts(stored, extract.limit(0))) == keys(stored)


def test_compare_models(spark):
    """Model a ranks all four shared customers rightly, b one pair of four wrongly and one as a tie."""
    labels = {"p": 1, "q": 1, "r": 0, "s": 0}
    given = {"a": {"p": 0.9, "q": 0.8, "r": 0.2, "s": 0.1}, "b": {"p": 0.9, "q": 0.5, "r": 0.6, "s": 0.5}}
    made = [(S, model, key, labels[key], value) for model, values in given.items() for key, value in values.items()]
    made += [(S, "a", "t", 1, 0.5), (S, "b", "t", 0, 0.5), (S, "a", "alone", 1, 0.5), (T(2025, 3, 1), "a", "p", 0, 0.1), (T(2025, 3, 1), "b", "p", 0, 0.1)]
    table = spark.createDataFrame(made, f"{C.SNAPSHOT} timestamp_ntz, model_id string, {C.KEY} string, {C.LABEL} int, {C.PROBABILITY} double")
    first, second = rows(mt.compare_models(table), C.SNAPSHOT)
    # Under b, p has place 1, q 1/4, r 1/2 and s 3/4.
    assert first[:6] == (S, "a", "b", 2, 2, 1) and first[6:8] == (1, 0.625) and first[9] is None
    assert first[8] == pytest.approx(((0.75**2 / 2) / 2 + (0.25**2 / 2) / 2) ** 0.5)
    assert second == (T(2025, 3, 1), "a", "b", 0, 1, 0, None, None, None, None)
