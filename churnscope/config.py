"""Column names, event sets and the defaults every job shares."""

from __future__ import annotations

from dataclasses import dataclass, replace

KEY = "external_customerkey"
TIME = "event_time"
TYPE = "interaction_type"
DIRECTION = "incoming_outgoing"
CHANNEL = "channel"
AMOUNT = "amount"
SHOP = "shop"
LOADED_AT = "loaded_at"
SNAPSHOT = "snapshot_time"
LABEL = "churn_label"
PROBABILITY = "churn_probability"
BUCKET = "risk_bucket"
SCORED_AT = "scored_at"

LOG_COLUMNS = (KEY, TIME, TYPE, DIRECTION, CHANNEL, AMOUNT, SHOP)
REQUIRED_COLUMNS = (KEY, TIME, TYPE)
DIMENSION_COLUMNS = (DIRECTION, CHANNEL, SHOP)
ORDER_TYPE = "order"
UNSUBSCRIBE_TYPE, HARD_BOUNCE_TYPE = "emarsys_unsub", "emarsys_hard_bounce"

# The default event set, of vendor-prefixed names: the types whose occurrence counts as activity.
TOP_10_CHURN_SIGNAL_FEATURES = (
    "emarsys_cancel",
    "emarsys_open",
    "emarsys_block_bounce",
    "emarsys_click",
    "emarsys_sessions_content_category",
    "emarsys_sessions_content_url",
    "emarsys_sessions_content_tag",
    "emarsys_sessions_view",
    "emarsys_webchannel_click",
    "emarsys_sessions_purchase",
    "order",
)
# Risk-bucket edges, right-closed: (0, .5] low (0 included), (.5, .7] medium,
# (.7, .85] high, (.85, 1] critical.
BUCKET_EDGES = (0.0, 0.5, 0.7, 0.85, 1.0)
BUCKET_LABELS = ("low", "medium", "high", "critical")

# Features never shown to the model, and the recency value for "never active".
WITHHELD_FEATURES = ("total_revenue", "avg_order_value")
RECENCY_FILL = 999
RECENCY_CAP = 365


@dataclass(frozen=True)
class FeatureConfig:
    """Windows and horizons of the point-in-time feature and label job.

    All durations are in days of exactly 24 hours.
    """

    event_types: tuple[str, ...] = TOP_10_CHURN_SIGNAL_FEATURES
    windows: tuple[int, ...] = (30, 60, 90)
    horizon: int = 30
    inactivity_thresholds: tuple[int, ...] = (14, 30)
    recency_fill: int = RECENCY_FILL
    order_type: str = ORDER_TYPE
    # Types that get a cnt_ column; empty means the strong types themselves.
    count_type_names: tuple[str, ...] = ()

    def with_types(self, types) -> "FeatureConfig":
        return replace(self, event_types=tuple(types))

    @property
    def count_types(self) -> tuple[str, ...]:
        """Types with a cnt_ column, in alphabetical (binary) order."""
        return tuple(sorted(set(self.count_type_names or self.event_types)))


@dataclass(frozen=True)
class CalendarConfig:
    """How the training-snapshot calendar steps back from the test snapshot."""

    step: int = 30
    warmup: int = 90
    max_snapshots: int = 0


DEFAULT_FEATURES = FeatureConfig()
DAY_SCALE_FEATURES = FeatureConfig(windows=(1, 2, 3), horizon=1)
# Keep the cnt_ columns of the default set whatever the strong set, so that
# tables built on other logs line up with the standard feature table.
FIXED_COUNT_COLUMNS = FeatureConfig(count_type_names=TOP_10_CHURN_SIGNAL_FEATURES)
DAY_SCALE_FIXED_COUNT_COLUMNS = FeatureConfig(
    windows=(1, 2, 3), horizon=1, count_type_names=TOP_10_CHURN_SIGNAL_FEATURES
)
DEFAULT_CALENDAR = CalendarConfig()
DAY_SCALE_CALENDAR = CalendarConfig(step=1, warmup=3)


@dataclass(frozen=True)
class ModelConfig:
    """Classifier presets: the shipped model and the backtest model."""

    reg_param: float = 1e-4
    elastic_net: float = 0.0
    balanced: bool = True
    center: bool = True
    folds: int = 3
    calibrate: bool = True
    seed: int = 42
    transform: bool = True
    threshold: float = 0.5


PRODUCTION_MODEL = ModelConfig()
BACKTEST_MODEL = ModelConfig(elastic_net=0.15, balanced=False, center=False)
