"""Feature rows of all snapshots of some customers, added up from their cells with numpy.

A cell holds the rows of one customer and type that lie d whole days before an anchor instant A; see
`features.feature_panel`. Snapshot k lies k * step days before A, so the snapshots whose window
holds a cell are a range of k. Each cell is entered where its range begins and taken off where it
ends; running sums over k then give the value of every snapshot at once, however long the log is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from churnscope import config as C
from churnscope.config import FeatureConfig

#: Snapshots of customers, with and without a row, whose values are worked out together.
PLACES_AT_ONCE = 1 << 16
NEVER = np.iinfo("int64").max


def panel_schema(features: Iterable[str], label: bool) -> StructType:
    """Snapshot, key, the given features and, if asked, the label."""
    def kind(name: str):
        if name in C.WITHHELD_FEATURES or name.startswith(("freq_trend_", "active_ratio_")):
            return DoubleType()
        return IntegerType() if name.startswith(("inactive_", "has_any_")) else LongType()

    fields = [StructField(C.SNAPSHOT, TimestampNTZType()), StructField(C.KEY, StringType()), *(StructField(f, kind(f)) for f in features)]
    return StructType(fields + [StructField(C.LABEL, IntegerType())] * label)


def panel_batches(batches: Iterable[pa.RecordBatch], names: list[str], cfg: FeatureConfig, anchor: dt.datetime,
                  step: int, k_first: int, k_last: int, label: bool) -> Iterator[pa.RecordBatch]:
    """The panel rows of the customers whose cells are in `batches`, all of which are read first."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    column = lambda name, missing=0: pc.fill_null(table[name].chunk(0), missing).to_numpy(zero_copy_only=False)
    keys = table[C.KEY].chunk(0).dictionary_encode()
    order = np.argsort(keys.indices.to_numpy(), kind="stable")
    typ = table["_type"].chunk(0)
    slot = pc.fill_null(pc.index_in(typ, pa.array(cfg.count_types, typ.type)), len(cfg.count_types)).to_numpy(zero_copy_only=False)
    cells = {"owner": keys.indices.to_numpy(), "d": column("_d"), "n": column("_n"), "slot": slot, "strong": typ.is_valid().to_numpy(zero_copy_only=False),
             "on": column("_on", False), "before": column("_before", False), "orders": column("_amt_n"), "revenue": column("_amt_sum", 0.0)}
    cells = {name: values[order] for name, values in cells.items()}
    at_once = max(1, PLACES_AT_ONCE // (k_last - k_first + 1))
    for first in range(0, len(keys.dictionary), at_once):
        count = min(at_once, len(keys.dictionary) - first)
        begin, end = np.searchsorted(cells["owner"], [first, first + count])
        some = {name: values[begin:end] for name, values in cells.items()}
        some["owner"] = some["owner"] - first
        owner, k, values = _panel_values(some, count, cfg, step, k_first, k_last, label)
        at = np.datetime64(anchor, "us") - k * np.timedelta64(step, "D")
        yield pa.RecordBatch.from_arrays([pa.array(at), keys.dictionary.take(pa.array(owner + first)), *map(pa.array, values)], names)


def _panel_values(cells: dict[str, np.ndarray], count: int, cfg: FeatureConfig, step: int, k_first: int, k_last: int,
                  label: bool) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Customer, k and feature columns of every snapshot that knows one of `count` customers."""
    size, ws = k_last - k_first + 1, cfg.windows
    enter = np.minimum(cells["d"] // step, k_last)  # the oldest snapshot that knows a cell
    oldest = np.full(count, k_first - 1)
    np.maximum.at(oldest, cells["owner"], enter)
    owner, k = np.nonzero(np.arange(k_first, k_last + 1) <= oldest[:, None])
    rows = owner * size + k
    k += k_first

    def held(place: np.ndarray, low: np.ndarray, high: np.ndarray, amount: np.ndarray | None = None, layers: int = 1) -> np.ndarray:
        """Per layer and row, the total of what is there from snapshot `low` to `high`."""
        low, high = np.maximum(low, k_first), np.minimum(high, k_last)
        kept = low <= high
        start, amount = place[kept] * (size + 1) - k_first, None if amount is None else amount[kept]
        length = layers * count * (size + 1)
        change = np.bincount(start + low[kept], amount, length) - np.bincount(start + high[kept] + 1, amount, length)
        totals = change.reshape(layers, count, size + 1).cumsum(axis=2)[:, :, :size]
        return totals.reshape(layers, -1)[:, rows].astype("int64")

    def lifetime(name: str) -> np.ndarray:
        """Per row, the total over all cells that its snapshot knows, added up from the oldest on."""
        entered = np.bincount(cells["owner"][known] * size + enter[known] - k_first, cells[name][known], count * size)
        return entered.reshape(count, size)[:, ::-1].cumsum(axis=1)[:, ::-1].ravel()[rows]

    known = enter >= k_first
    n_orders, revenue = lifetime("orders").astype("int64"), lifetime("revenue")
    strong = {name: values[cells["strong"]] for name, values in cells.items()}
    d, enter = strong["d"], enter[cells["strong"]]

    last = np.full((count, size), NEVER)
    np.minimum.at(last, (strong["owner"][enter >= k_first], enter[enter >= k_first] - k_first), d[enter >= k_first])
    last = np.minimum.accumulate(last[:, ::-1], axis=1)[:, ::-1].ravel()[rows]
    active = last < NEVER
    recency = np.where(active, last - k * step, cfg.recency_fill)

    slots = len(cfg.count_types) + 1
    by_type = [held(strong["slot"] * count + strong["owner"], (d - w) // step + 1, enter, strong["n"], slots) for w in ws]
    n = [one.sum(axis=0) for one in by_type]
    # A date's rows lie in at most two cells of a type, of neighbouring d, so the windows that hold one of them are a range too.
    days = np.concatenate([d[strong["on"]], d[strong["before"]]])
    dates = np.concatenate([d[strong["on"]], d[strong["before"]] + 1])
    owners = np.concatenate([strong["owner"][strong["on"]], strong["owner"][strong["before"]]])
    by_date = np.lexsort((days, dates, owners))
    days, dates, owners = days[by_date], dates[by_date], owners[by_date]
    new = np.ones(len(days) + 1, bool)
    new[1:-1] = (dates[1:] != dates[:-1]) | (owners[1:] != owners[:-1])
    least, most, owners = days[new[:-1]], days[new[1:]], owners[new[:-1]]
    active_days = [held(owners, (least - w) // step + 1, most // step)[0] for w in ws]

    values = [recency, *n, *active_days, *(one[slot] for one in by_type for slot in range(slots - 1)), n_orders, revenue]
    values.append(np.divide(revenue, n_orders, out=np.zeros(len(rows)), where=n_orders > 0))
    values += [a / (b + 1) for a, b in zip(n, n[1:])]
    values.append(active_days[0] / float(ws[0]))
    values += [(active & (recency > limit)).astype("int32") for limit in cfg.inactivity_thresholds]
    values.append(active.astype("int32"))
    if label:
        values.append((held(strong["owner"], d // step + 1, (d + cfg.horizon) // step)[0] == 0).astype("int32"))
    return owner, k, values
