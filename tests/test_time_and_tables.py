"""Results do not depend on the machine's time zone, and gates raise after they have written."""

import datetime as dt
import os
import time

import pytest

from churnscope.functions.expressions import moment
from churnscope.plans import evaluation, risk_lists


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_moment_ignores_machine_time_zone(spark, new_york):
    row = spark.range(1).select(moment(dt.datetime(2025, 6, 1, 0, 0, 1)).cast("string"), moment("2025-06-01").cast("string"), moment(None)).first()
    assert tuple(row) == ("2025-06-01 00:00:01", "2025-06-01 00:00:00", None)


def test_latest_run_in_another_time_zone(spark, sf001, new_york):
    assert sum(row[1] for row in risk_lists.bucket_counts(spark, sf001).collect()) > 0


def test_gates_signal_failure(spark, sf001):
    with pytest.raises(Exception, match="gate"):
        evaluation.prediction_quality_gate(spark, sf001, min_roc=1.1)
    with pytest.raises(Exception, match="finiteness"):
        risk_lists.score_finiteness_check(spark, sf001)
