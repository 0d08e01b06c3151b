"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant reads the tables as views under their own names (interactions,
event_sets, churn_scores, holdout_predictions, ...) and returns the same
columns as the job of the same purpose. The tests run both and compare.
"""

from __future__ import annotations

from churnscope import config as C
from churnscope.operators.features import count_column, feature_columns

_CLEAN = r"""
clean AS (
  SELECT regexp_replace(external_customerkey, '^\s+|\s+$', '', 'g') AS k,
         event_time AS t,
         regexp_replace(interaction_type, '^\s+|\s+$', '', 'g') AS ty,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         incoming_outgoing, channel, shop, loaded_at
  FROM interactions
  WHERE external_customerkey IS NOT NULL AND event_time IS NOT NULL AND interaction_type IS NOT NULL
),
strong_types AS (SELECT DISTINCT interaction_type AS ty FROM event_sets WHERE is_active),
strong AS (SELECT * FROM clean WHERE ty IN (SELECT ty FROM strong_types))
"""


def _features_select(windows, types, s: str, label: bool) -> str:
    """Feature (and label) aggregate per key at snapshot expression `s`."""
    lines = [
        "max(CASE WHEN st AND t <= S THEN t END) AS last_strong",
    ]
    for w in windows:
        inw = f"st AND t > S - INTERVAL {w} DAY AND t <= S"
        lines.append(f"count(*) FILTER (WHERE {inw}) AS n_{w}")
        lines.append(f"count(DISTINCT CASE WHEN {inw} THEN t::DATE END) AS d_{w}")
        for e in types:
            lines.append(f"count(*) FILTER (WHERE {inw} AND ty = '{e}') AS \"c_{w}_{e}\"")
    lines.append("count(amount) FILTER (WHERE st AND t <= S AND ty = 'order') AS n_orders")
    lines.append("sum(amount) FILTER (WHERE st AND t <= S AND ty = 'order') AS revenue")
    if label:
        lines.append(f"bool_or(st AND t > S AND t <= S + INTERVAL 30 DAY) AS active")
    agg = ",\n    ".join(lines)
    ws = list(windows)
    cols = [
        "k AS external_customerkey",
        "CAST(coalesce(floor(date_diff('microsecond', last_strong, S) / 86400000000.0), 999) AS BIGINT) AS recency_days",
    ]
    cols += [f"n_{w} AS n_events_last_{w}d" for w in ws]
    cols += [f"d_{w} AS active_days_last_{w}d" for w in ws]
    cols += [f"\"c_{w}_{e}\" AS {count_column(e, w)}" for w in ws for e in types]
    cols += [
        "n_orders",
        "coalesce(revenue, 0.0) AS total_revenue",
        "CASE WHEN n_orders > 0 THEN coalesce(revenue, 0.0) / n_orders ELSE 0.0 END AS avg_order_value",
    ]
    cols += [f"n_{a} / (n_{b} + 1.0) AS freq_trend_{a}_{b}" for a, b in zip(ws, ws[1:])]
    cols += [f"d_{ws[0]} / {float(ws[0])} AS active_ratio_{ws[0]}d"]
    rec = "floor(date_diff('microsecond', last_strong, S) / 86400000000.0)"
    cols += [
        f"CASE WHEN last_strong IS NOT NULL AND {rec} > {n} THEN 1 ELSE 0 END AS inactive_{n}d" for n in (14, 30)
    ]
    cols += ["CASE WHEN last_strong IS NOT NULL THEN 1 ELSE 0 END AS has_any_strong_event_hist"]
    if label:
        cols += ["CASE WHEN active THEN 0 ELSE 1 END AS churn_label"]
    upper = "S + INTERVAL 30 DAY" if label else "S"
    return f"""
per_key AS (
  SELECT k, S,
    {agg}
  FROM (SELECT c.*, c.ty IN (SELECT ty FROM strong_types) AS st, ({s}) AS S FROM clean c)
  WHERE t <= {upper}
  GROUP BY k, S
  HAVING bool_or(t <= S)
)
SELECT {"S AS snapshot_time, " if label else ""}{", ".join(cols)} FROM per_key
"""


_TYPES = C.DEFAULT_FEATURES.count_types
_DEFAULT_S = "(SELECT max(t) FROM clean) - INTERVAL 30 DAY"

CUSTOMER_FEATURES_SNAPSHOT = "WITH " + _CLEAN + "," + _features_select((30, 60, 90), _TYPES, _DEFAULT_S, False)
LABELLED_SNAPSHOT_DATASET = "WITH " + _CLEAN + "," + _features_select((30, 60, 90), _TYPES, _DEFAULT_S, True)

SNAPSHOT_COHORT = "WITH " + _CLEAN + f"""
SELECT DISTINCT {_DEFAULT_S} AS snapshot_time, k AS external_customerkey
FROM clean WHERE t <= {_DEFAULT_S}
"""

INACTIVITY_LABELS = "WITH " + _CLEAN + f""",
lab AS (
  SELECT k, max(CASE WHEN ty IN (SELECT ty FROM strong_types) AND t > S AND t <= S + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS a
  FROM (SELECT *, {_DEFAULT_S} AS S FROM clean)
  GROUP BY k, S HAVING bool_or(t <= S)
)
SELECT {_DEFAULT_S} AS snapshot_time, k AS external_customerkey, a AS active_next_30d, 1 - a AS churn_label FROM lab
"""

_STRONG_S = "(SELECT max(t) FROM strong)"

RECENCY_FEATURE = "WITH " + _CLEAN + f"""
SELECT k AS external_customerkey,
       CAST(floor(date_diff('microsecond', max(t), {_STRONG_S}) / 86400000000.0) AS BIGINT) AS recency_days
FROM strong GROUP BY k
"""

FREQUENCY_FEATURE = "WITH " + _CLEAN + f"""
SELECT k AS external_customerkey, count(*) AS n_events_last_30d
FROM strong WHERE t > {_STRONG_S} - INTERVAL 30 DAY AND t <= {_STRONG_S} GROUP BY k
"""

ACTIVE_DAYS_FEATURE = "WITH " + _CLEAN + f"""
SELECT k AS external_customerkey, count(DISTINCT t::DATE) AS active_days_last_30d
FROM strong WHERE t > {_STRONG_S} - INTERVAL 30 DAY AND t <= {_STRONG_S} GROUP BY k
"""

EVENT_TYPE_COUNT_PIVOT = "WITH " + _CLEAN + f"""
SELECT k AS external_customerkey, {", ".join(f"count(*) FILTER (WHERE ty = '{e}') AS {count_column(e, 30)}" for e in _TYPES)}
FROM strong WHERE t > {_STRONG_S} - INTERVAL 30 DAY AND t <= {_STRONG_S} GROUP BY k
"""

ORDER_VALUE_FEATURES = "WITH " + _CLEAN + """
SELECT k AS external_customerkey, count(amount) AS n_orders, coalesce(sum(amount), 0.0) AS total_revenue,
       CASE WHEN count(amount) > 0 THEN coalesce(sum(amount), 0.0) / count(amount) END AS avg_order_value
FROM strong WHERE ty = 'order' GROUP BY k
"""

SNAPSHOT_ANCHORS = "WITH " + _CLEAN + """
SELECT min(t) AS min_time, max(t) AS max_time, max(t) AS score_snapshot,
       max(t) - INTERVAL 30 DAY AS test_snapshot, max(t) - INTERVAL 60 DAY AS train_snapshot
FROM clean
"""

SNAPSHOT_CALENDAR = "WITH " + _CLEAN + """,
b AS (SELECT min(t) AS lo, max(t) - INTERVAL 30 DAY AS T FROM clean)
SELECT CAST(k AS INTEGER) AS k, T - k * INTERVAL 30 DAY AS snapshot_time
FROM b, range(1, 100000) r(k)
WHERE T - k * INTERVAL 30 DAY >= lo + INTERVAL 90 DAY
"""

STRONG_EVENT_FILTER = "WITH " + _CLEAN + """
SELECT k AS external_customerkey, t AS event_time, ty AS interaction_type, incoming_outgoing, channel, amount, shop,
       loaded_at
FROM strong
"""

EVENT_WINDOW_SLICE = "WITH " + _CLEAN + """
SELECT k AS external_customerkey, t AS event_time, ty AS interaction_type, amount, 'history' AS slice
FROM clean WHERE t <= TIMESTAMP '2025-06-01 00:00:00'
UNION ALL
SELECT k, t, ty, amount, 'trailing' FROM clean
WHERE t > TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 30 DAY AND t <= TIMESTAMP '2025-06-01 00:00:00'
UNION ALL
SELECT k, t, ty, amount, 'future' FROM clean
WHERE t > TIMESTAMP '2025-06-01 00:00:00' AND t <= TIMESTAMP '2025-06-01 00:00:00' + INTERVAL 30 DAY
"""

NORMALIZE_DIMENSIONS = r"""
SELECT external_customerkey, event_time, interaction_type,
       regexp_replace(incoming_outgoing, '^\s+|\s+$', '', 'g') AS incoming_outgoing,
       regexp_replace(channel, '^\s+|\s+$', '', 'g') AS channel, amount,
       regexp_replace(shop, '^\s+|\s+$', '', 'g') AS shop, loaded_at
FROM interactions
"""

EXTRACT_INCOMING_HISTORY = """
SELECT external_customerkey, event_time, interaction_type, incoming_outgoing, channel, amount, shop
FROM interactions
WHERE incoming_outgoing = 'incoming' AND event_time >= TIMESTAMP '2022-07-01 00:00:00'
"""

INTERACTION_LOG_PROFILE = "WITH " + _CLEAN + """
SELECT (SELECT count(*) FROM interactions) AS n_raw_rows, count(*) AS n_rows, count(DISTINCT k) AS n_customers,
       count(DISTINCT ty) AS n_event_types, min(t) AS first_event_time, max(t) AS last_event_time
FROM clean
"""

TOP_EVENT_TYPES = "WITH " + _CLEAN + """
SELECT interaction_type, n_events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT ty AS interaction_type, count(*) AS n_events,
         row_number() OVER (ORDER BY count(*) DESC, ty ASC) AS rank
  FROM clean GROUP BY ty
) WHERE rank <= 15
"""

LABEL_BALANCE = "WITH " + _CLEAN + f""",
lab AS (
  SELECT k, max(CASE WHEN ty IN (SELECT ty FROM strong_types) AND t > S AND t <= S + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS a
  FROM (SELECT *, {_DEFAULT_S} AS S FROM clean) GROUP BY k, S HAVING bool_or(t <= S)
)
SELECT l.churn_label, (SELECT count(*) FROM lab WHERE 1 - a = l.churn_label) AS n_rows,
       (SELECT avg(1 - a) FROM lab) AS churn_rate
FROM (VALUES (0), (1)) l(churn_label)
"""

STRONG_COVERAGE = "WITH " + _CLEAN + """,
pk AS (SELECT k, bool_or(ty IN (SELECT ty FROM strong_types)) AS s FROM clean GROUP BY k)
SELECT count(*) AS n_customers, count(*) FILTER (WHERE s) AS n_with_strong, count(*) FILTER (WHERE NOT s) AS n_without_strong,
       100.0 * count(*) FILTER (WHERE s) / count(*) AS pct_with_strong,
       100.0 * count(*) FILTER (WHERE NOT s) / count(*) AS pct_without_strong
FROM pk
"""

EVENT_REACH = "WITH " + _CLEAN + """
SELECT ty AS interaction_type, count(*) AS total_events, count(DISTINCT k) AS unique_customers,
       count(*) / count(DISTINCT k) AS avg_events_per_customer
FROM clean GROUP BY ty
"""

MEDIAN_GAP_BY_TYPE = "WITH " + _CLEAN + """,
g AS (SELECT ty, date_diff('microsecond', lag(t) OVER (PARTITION BY ty, k ORDER BY t), t) / 86400000000.0 AS gap FROM clean)
SELECT ty AS interaction_type, median(gap) AS median_gap_days FROM g GROUP BY ty
"""

EVENT_DIVERSITY = "WITH " + _CLEAN + """,
dv AS (SELECT k, count(DISTINCT ty) AS d FROM clean GROUP BY k)
SELECT ty AS interaction_type, avg(d) AS avg_customer_event_diversity FROM clean JOIN dv USING (k) GROUP BY ty
"""

ACTIVE_MONTHS = "WITH " + _CLEAN + """
SELECT interaction_type, avg(n) AS avg_active_months FROM (
  SELECT ty AS interaction_type, k, count(DISTINCT date_trunc('month', t)) AS n FROM clean GROUP BY ty, k
) GROUP BY interaction_type
"""

TOP_DECILE_EVENT_SHARE = "WITH " + _CLEAN + """,
pk AS (SELECT ty, k, count(*) AS n FROM clean GROUP BY ty, k),
r AS (SELECT ty, n, row_number() OVER (PARTITION BY ty ORDER BY n DESC) AS rn,
             count(*) OVER (PARTITION BY ty) AS nk, sum(n) OVER (PARTITION BY ty) AS tot FROM pk)
SELECT ty AS interaction_type, sum(n) FILTER (WHERE rn <= greatest(ceil(nk * 0.1), 1)) / max(tot)
       AS top_10pct_customer_event_share
FROM r GROUP BY ty
"""

NEXT_ORDER_ASOF = "WITH " + _CLEAN + """,
ev AS (SELECT k, ty, t FROM clean WHERE ty <> 'order'),
od AS (SELECT k, t AS ot FROM clean WHERE ty = 'order')
SELECT ev.k AS external_customerkey, ev.ty AS interaction_type, ev.t AS event_time,
       (SELECT min(ot) FROM od WHERE od.k = ev.k AND od.ot >= ev.t) AS next_order_time,
       date_diff('microsecond', ev.t, (SELECT min(ot) FROM od WHERE od.k = ev.k AND od.ot >= ev.t)) / 86400000000.0
         AS days_to_next_order
FROM ev
"""

ORDER_FOLLOW_RATE = "WITH " + _CLEAN + """,
ev AS (SELECT k, ty, t FROM clean WHERE ty <> 'order'),
od AS (SELECT k, t AS ot FROM clean WHERE ty = 'order'),
j AS (SELECT ev.ty, date_diff('microsecond', ev.t, (SELECT min(ot) FROM od WHERE od.k = ev.k AND od.ot >= ev.t))
           / 86400000000.0 AS dd FROM ev)
SELECT ty AS interaction_type,
       count(*) FILTER (WHERE dd >= 0 AND dd <= 7) / count(*) AS pct_events_followed_by_order_within_7d
FROM j GROUP BY ty ORDER BY 2 DESC, 1 LIMIT 30
"""

_GAPS = """,
g AS (SELECT k, floor(date_diff('microsecond', lag(t) OVER (PARTITION BY k ORDER BY t), t) / 86400000000.0) AS gap
      FROM strong)
"""

STRONG_EVENT_GAPS = "WITH " + _CLEAN + _GAPS + """
SELECT (SELECT count(*) FROM strong) AS n_strong_rows, count(gap) AS n_gaps, avg(gap) AS mean_gap,
       quantile_cont(gap, 0.5) AS median_gap, quantile_cont(gap, 0.75) AS q75, quantile_cont(gap, 0.9) AS q90,
       quantile_cont(gap, 0.95) AS q95, quantile_cont(gap, 0.99) AS q99
FROM g WHERE gap IS NOT NULL
"""

CUSTOMER_GAP_PROFILE = "WITH " + _CLEAN + _GAPS + """,
m AS (SELECT k, avg(gap) AS g FROM g WHERE gap IS NOT NULL GROUP BY k)
SELECT count(*) AS n_customers, avg(g) AS mean, stddev_samp(g) AS std, min(g) AS min,
       quantile_cont(g, 0.5) AS p50, quantile_cont(g, 0.75) AS p75, quantile_cont(g, 0.9) AS p90,
       quantile_cont(g, 0.95) AS p95, quantile_cont(g, 0.99) AS p99, max(g) AS max
FROM m
"""

COLUMN_MISSINGNESS = """
WITH m AS (
  SELECT * FROM (SELECT
    avg(CASE WHEN external_customerkey IS NULL THEN 1.0 ELSE 0 END) AS external_customerkey,
    avg(CASE WHEN event_time IS NULL THEN 1.0 ELSE 0 END) AS event_time,
    avg(CASE WHEN interaction_type IS NULL THEN 1.0 ELSE 0 END) AS interaction_type,
    avg(CASE WHEN incoming_outgoing IS NULL THEN 1.0 ELSE 0 END) AS incoming_outgoing,
    avg(CASE WHEN channel IS NULL THEN 1.0 ELSE 0 END) AS channel,
    avg(CASE WHEN amount IS NULL OR isnan(amount) THEN 1.0 ELSE 0 END) AS amount,
    avg(CASE WHEN shop IS NULL THEN 1.0 ELSE 0 END) AS shop,
    avg(CASE WHEN loaded_at IS NULL THEN 1.0 ELSE 0 END) AS loaded_at
  FROM interactions) UNPIVOT (missing_fraction FOR column_name IN (*))
)
SELECT column_name, missing_fraction,
       CAST(row_number() OVER (ORDER BY missing_fraction DESC, column_name) AS INTEGER) AS rank
FROM m
"""

# -- held-out predictions ------------------------------------------------------------------

ROC_AUC_BY_SPLIT = """
WITH r AS (
  SELECT model_id, snapshot_time, churn_label,
         rank() OVER (PARTITION BY model_id, snapshot_time ORDER BY churn_probability) AS lo,
         count(*) OVER (PARTITION BY model_id, snapshot_time, churn_probability) AS ties
  FROM holdout_predictions
)
SELECT model_id, snapshot_time, count(*) AS n_rows, sum(churn_label) AS n_positive,
  CASE WHEN sum(churn_label) > 0 AND sum(churn_label) < count(*) THEN
    (sum(CASE WHEN churn_label = 1 THEN lo + (ties - 1) / 2.0 END) - sum(churn_label) * (sum(churn_label) + 1) / 2.0)
    / (sum(churn_label) * (count(*) - sum(churn_label))) END AS roc_auc
FROM r GROUP BY model_id, snapshot_time
"""

AVERAGE_PRECISION_BY_SPLIT = """
WITH s AS (
  SELECT model_id, snapshot_time, churn_probability AS score, sum(churn_label) AS pos, count(*) AS cnt
  FROM holdout_predictions GROUP BY ALL
), c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(cnt) OVER w AS taken,
         sum(pos) OVER (PARTITION BY model_id, snapshot_time) AS all_pos,
         sum(cnt) OVER (PARTITION BY model_id, snapshot_time) AS all_rows
  FROM s WINDOW w AS (PARTITION BY model_id, snapshot_time ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT model_id, snapshot_time, max(all_rows) AS n_rows, max(all_pos) AS n_positive,
       CASE WHEN max(all_pos) > 0 THEN sum(pos / all_pos * tp / taken) END AS pr_auc
FROM c GROUP BY model_id, snapshot_time
"""

CONFUSION_MATRIX_BY_SPLIT = """
SELECT model_id, snapshot_time,
  count(*) FILTER (WHERE churn_label = 0 AND churn_probability < 0.5) AS tn,
  count(*) FILTER (WHERE churn_label = 0 AND churn_probability >= 0.5) AS fp,
  count(*) FILTER (WHERE churn_label = 1 AND churn_probability < 0.5) AS fn,
  count(*) FILTER (WHERE churn_label = 1 AND churn_probability >= 0.5) AS tp
FROM holdout_predictions GROUP BY model_id, snapshot_time
"""

LIFT_BY_SCORE_DECILE = """
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY model_id, snapshot_time ORDER BY churn_probability DESC) AS rk,
         count(*) OVER (PARTITION BY model_id, snapshot_time) AS n,
         avg(churn_label) OVER (PARTITION BY model_id, snapshot_time) AS base
  FROM holdout_predictions
)
SELECT model_id, snapshot_time, CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile, count(*) AS n_rows,
       sum(churn_label) AS n_positive, avg(churn_label) AS churn_rate,
       CASE WHEN max(base) > 0 THEN avg(churn_label) / max(base) END AS lift
FROM r GROUP BY ALL
"""

PRECISION_AT_CONTACT_LIST = """
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY model_id, snapshot_time ORDER BY churn_probability DESC) AS rk,
         sum(churn_label) OVER (PARTITION BY model_id, snapshot_time) AS P
  FROM holdout_predictions
)
SELECT model_id, snapshot_time, 5000 AS k, count(*) FILTER (WHERE rk <= 5000) AS n_contacted,
       sum(churn_label) FILTER (WHERE rk <= 5000) AS n_positive,
       sum(churn_label) FILTER (WHERE rk <= 5000) / count(*) FILTER (WHERE rk <= 5000) AS precision,
       CASE WHEN max(P) > 0 THEN sum(churn_label) FILTER (WHERE rk <= 5000) / max(P) END AS recall
FROM r GROUP BY model_id, snapshot_time
"""

# -- score files ------------------------------------------------------------------------------

_BUCKET = """CASE WHEN churn_probability IS NULL OR isnan(churn_probability) OR churn_probability < 0
     OR churn_probability > 1 THEN NULL
   WHEN churn_probability <= 0.5 THEN 'low' WHEN churn_probability <= 0.7 THEN 'medium'
   WHEN churn_probability <= 0.85 THEN 'high' ELSE 'critical' END"""

RISK_BUCKET_ASSIGNMENT = f"SELECT *, {_BUCKET} AS risk_bucket FROM churn_scores"

_CURRENT = "current AS (SELECT * FROM churn_scores WHERE scored_at = (SELECT max(scored_at) FROM churn_scores))"

BUCKET_COUNTS = f"""
WITH {_CURRENT}, b AS (SELECT {_BUCKET} AS risk_bucket FROM current)
SELECT l.risk_bucket, count(b.risk_bucket) AS n_rows
FROM (VALUES ('low'), ('medium'), ('high'), ('critical')) l(risk_bucket) LEFT JOIN b USING (risk_bucket)
GROUP BY l.risk_bucket
UNION ALL
SELECT NULL, count(*) FROM b WHERE risk_bucket IS NULL HAVING count(*) > 0
"""

RISK_SEGMENT_LISTS = f"""
WITH {_CURRENT}
SELECT external_customerkey, churn_probability, {_BUCKET} AS risk_bucket FROM current
WHERE ({_BUCKET}) IN ('critical', 'high')
"""

SCORE_FINITENESS_CHECK = """
SELECT scored_at, count(*) AS n_rows, count(*) FILTER (WHERE churn_probability IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(churn_probability)) AS n_nan,
       count(*) FILTER (WHERE isinf(churn_probability)) AS n_infinite,
       count(*) FILTER (WHERE churn_probability IS NULL OR isnan(churn_probability) OR isinf(churn_probability)) = 0
         AS passed
FROM churn_scores GROUP BY scored_at
"""

_VALID = "churn_probability IS NOT NULL AND NOT isnan(churn_probability) AND churn_probability BETWEEN 0 AND 1"

CURRENT_SCORE_UPSERT = f"""
WITH best AS (SELECT external_customerkey, scored_at, max(churn_probability) AS churn_probability
              FROM churn_scores WHERE {_VALID} GROUP BY ALL),
latest AS (SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY external_customerkey ORDER BY scored_at DESC) = 1)
SELECT external_customerkey, churn_probability, scored_at, {_BUCKET} AS risk_bucket FROM latest
"""

BUCKET_TRANSITIONS = f"""
WITH runs AS (SELECT DISTINCT scored_at FROM churn_scores ORDER BY scored_at DESC LIMIT 2),
best AS (SELECT external_customerkey, scored_at, max(churn_probability) AS churn_probability
         FROM churn_scores WHERE {_VALID} AND scored_at IN (SELECT scored_at FROM runs) GROUP BY ALL),
b AS (SELECT external_customerkey, scored_at, {_BUCKET} AS bucket FROM best)
SELECT p.bucket AS previous_bucket, c.bucket AS current_bucket, count(*) AS n_customers
FROM b p JOIN b c ON p.external_customerkey = c.external_customerkey
WHERE p.scored_at = (SELECT min(scored_at) FROM runs) AND c.scored_at = (SELECT max(scored_at) FROM runs)
GROUP BY ALL
"""

REVENUE_AT_RISK = "WITH " + _CLEAN + f""", {_CURRENT},
best AS (SELECT external_customerkey, max(churn_probability) AS churn_probability FROM current WHERE {_VALID} GROUP BY ALL),
rev AS (SELECT k, sum(amount) AS rev FROM clean WHERE ty = 'order' AND amount IS NOT NULL GROUP BY k)
SELECT {_BUCKET} AS risk_bucket, count(*) AS n_customers, count(rev) AS n_with_orders,
       coalesce(sum(rev), 0.0) AS total_revenue, coalesce(sum(rev), 0.0) / count(*) AS avg_revenue
FROM best LEFT JOIN rev ON best.external_customerkey = rev.k GROUP BY 1
"""

FEATURE_COLUMNS = feature_columns(C.DEFAULT_FEATURES)

CALIBRATION_BY_PROBABILITY_BAND = """
SELECT model_id, snapshot_time, band, band / 10.0 AS band_lower, (band + 1) / 10.0 AS band_upper, count(*) AS n_rows,
       avg(churn_probability) AS mean_probability, avg(churn_label) AS observed_churn_rate,
       avg(churn_label) - avg(churn_probability) AS calibration_gap
FROM (SELECT *, CAST(least(floor(churn_probability * 10), 9) AS INTEGER) AS band FROM holdout_predictions)
GROUP BY model_id, snapshot_time, band
"""

EMAIL_CONTACT_LIST = "WITH " + _CLEAN + f""", {_CURRENT},
best AS (SELECT external_customerkey AS k, max(churn_probability) AS v FROM current WHERE {_VALID} GROUP BY ALL HAVING v > 0.7)
SELECT k AS external_customerkey, v AS churn_probability, CASE WHEN v <= 0.85 THEN 'high' ELSE 'critical' END AS risk_bucket,
       CASE WHEN k IN (SELECT k FROM clean WHERE ty = 'emarsys_unsub') THEN 'unsubscribed'
            WHEN k IN (SELECT k FROM clean WHERE ty = 'emarsys_hard_bounce') THEN 'undeliverable' ELSE 'reachable' END AS email_status,
       (SELECT max(t) FROM clean WHERE clean.k = best.k AND ty = 'order') AS last_order_time,
       coalesce((SELECT sum(amount) FROM clean WHERE clean.k = best.k AND ty = 'order'), 0.0) AS total_revenue
FROM best
"""

INACTIVITY_RETURN_CURVE = "WITH " + _CLEAN + """,
dates AS (SELECT DISTINCT k, t::DATE AS day FROM strong),
spells AS (SELECT lead(day) OVER (PARTITION BY k ORDER BY day) AS next, coalesce(next, (SELECT max(t)::DATE FROM clean)) - day AS length FROM dates),
days AS (SELECT unnest(range(1, (SELECT max(length) FROM spells) + 1)) AS d),
counts AS (SELECT d, count(*) AS at_risk, count(*) FILTER (WHERE length = d AND next IS NOT NULL) AS returned
           FROM days JOIN spells ON length >= d GROUP BY d)
SELECT CAST(d AS INTEGER) AS quiet_days, at_risk AS n_at_risk, returned AS n_returned,
       product(1 - returned / at_risk) OVER (ORDER BY d) AS share_still_quiet
FROM counts
"""

PAIRED_MODEL_COMPARISON = """
WITH shared AS (
  SELECT snapshot_time AS s, a.model_id AS ma, b.model_id AS mb, a.churn_label AS y, b.churn_label AS yb,
         a.churn_probability AS pa, b.churn_probability AS pb
  FROM holdout_predictions a JOIN holdout_predictions b USING (snapshot_time, external_customerkey) WHERE a.model_id < b.model_id
),
ranked AS (
  SELECT *, sum(y) OVER w AS p, sum(1 - y) OVER w AS n,
         (sum(1 - y) OVER up_a + n - sum(1 - y) OVER down_a) / 2 AS below_a, (sum(y) OVER down_a + p - sum(y) OVER up_a) / 2 AS above_a,
         (sum(1 - y) OVER up_b + n - sum(1 - y) OVER down_b) / 2 AS below_b, (sum(y) OVER down_b + p - sum(y) OVER up_b) / 2 AS above_b
  FROM shared WHERE y = yb
  WINDOW w AS (PARTITION BY s, ma, mb), up_a AS (PARTITION BY s, ma, mb ORDER BY pa), down_a AS (PARTITION BY s, ma, mb ORDER BY pa DESC),
         up_b AS (PARTITION BY s, ma, mb ORDER BY pb), down_b AS (PARTITION BY s, ma, mb ORDER BY pb DESC)
),
placed AS (
  SELECT *, CASE WHEN p > 0 AND n > 0 THEN CASE WHEN y = 1 THEN below_a / n ELSE above_a / p END END AS a,
         CASE WHEN p > 0 AND n > 0 THEN CASE WHEN y = 1 THEN below_b / n ELSE above_b / p END END AS b
  FROM ranked
),
tested AS (
  SELECT s, ma, mb, sum(y) AS p, sum(1 - y) AS n, avg(a) FILTER (WHERE y = 1) AS auc_a, avg(b) FILTER (WHERE y = 1) AS auc_b,
         CASE WHEN sum(y) > 1 AND sum(1 - y) > 1
              THEN sqrt(var_samp(a - b) FILTER (WHERE y = 1) / sum(y) + var_samp(a - b) FILTER (WHERE y = 0) / sum(1 - y)) END AS error
  FROM placed GROUP BY s, ma, mb
)
SELECT s AS snapshot_time, ma AS model_a, mb AS model_b, CAST(coalesce(any_value(p), 0) AS BIGINT) AS n_churned,
       CAST(coalesce(any_value(n), 0) AS BIGINT) AS n_retained, count(*) FILTER (WHERE y <> yb) AS n_conflicting,
       any_value(auc_a) AS auc_a, any_value(auc_b) AS auc_b, any_value(error) AS standard_error,
       any_value(CASE WHEN abs(auc_a - auc_b) > 1.96 * error THEN CASE WHEN auc_a > auc_b THEN ma ELSE mb END END) AS better_model
FROM shared LEFT JOIN tested USING (s, ma, mb) GROUP BY s, ma, mb
"""
