"""Count-or-time batching on a stream, with a counter per window.

For each window (and keys) the state holds how many rows were already emitted
and the rows of the unfinished batch (always fewer than ``n``). Full batches
are emitted as soon as they fill; the remainder is emitted once the watermark
has passed the window end, and the window is forgotten. Rows whose window was
already flushed are emitted as late and not batched.

A topic read from its start has hundreds of thousands of windows, most with a
few rows, and a call of the Python step costs far more than such a window. So
windows are dealt out to ``GROUPS`` groups, and a call handles all of a group.

Timers run on the processing clock and look at the watermark: with an
event-time timeout Spark would drop late rows before this step sees them.
Such a query runs a micro-batch at every trigger, with or without new data,
so a bounded run is ended by ``finish_batches`` and not by ``availableNow``.

A window is never split, so pass narrow columns: positions, not payloads.
Only the stateful step runs in Python, on Arrow batches.
"""

from __future__ import annotations

import math
import pickle
import sys
import time
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The stateful step runs in Python workers; ship this module's code with it so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 100
WINDOW_SECONDS = 10
WATERMARK = "1 minute"
POLL_MS = 1_000  # how often an idle group looks at the watermark
GROUPS = 256
ORDER = ("_ms", "part_no", "msg_offset", "topic")

_STATE = T.StructType(
    [T.StructField("windows", T.BinaryType()), T.StructField("pending", T.BinaryType())]
)


def batch_stream(
    df: DataFrame,
    n: int = BATCH_ROWS,
    window_seconds: int = WINDOW_SECONDS,
    watermark: str | None = WATERMARK,
    keys: Sequence[str] = (),
    counted: str | None = None,
    time_col: str = "msg_time",
    flush_after_ms: int | None = None,
) -> DataFrame:
    """Cut a stream into batches of at most ``n`` rows per window (and keys).

    Adds ``window_start`` (TIMESTAMP), ``batch_no`` and ``seq_in_window``
    (null for rows not batched) and ``kind``: 'batched', 'late', or 'passed'
    for rows where the boolean column ``counted`` is false (they go straight
    through without being counted). Rows without a time belong to no window
    and are left out, as in a table's windows. Output mode is append. Pass
    ``watermark=None`` when the input already carries a watermark on
    ``time_col``.

    With ``flush_after_ms`` the remainder is also flushed on a wall-clock
    timer: once no row has reached a window for that long, its partial
    batch is emitted; the window's counter is kept until the watermark
    passes its end, so later rows continue the numbering.
    """
    width_ms = window_seconds * 1000
    ms = F.unix_millis(F.col(time_col))
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    staged = df.where(F.col(time_col).isNotNull()).withColumn("_ms", ms).withColumn(
        "_window_ms", ms - F.pmod(ms, F.lit(width_ms))
    )
    if counted is None:
        staged = staged.withColumn("_counted", F.lit(True))
    else:
        staged = staged.withColumn("_counted", F.coalesce(F.col(counted), F.lit(False)))
    staged = staged.withColumn("_group", F.pmod(F.col("_window_ms") / width_ms, F.lit(GROUPS)).cast("int"))
    payload = [f for f in staged.schema.fields]
    out_schema = T.StructType(
        payload
        + [
            T.StructField("batch_no", T.IntegerType()),
            T.StructField("seq_in_window", T.IntegerType()),
            T.StructField("kind", T.StringType()),
        ]
    )
    names = [f.name for f in payload]
    order = [c for c in ORDER if c in names]
    timer_ms = flush_after_ms or POLL_MS

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # By window: how many rows were emitted, and when the last one came.
        windows, todo = pd.DataFrame({"emitted": [], "touched": []}, dtype="int64"), None
        if state.exists:
            windows, todo = map(pickle.loads, state.get)
        now = state.getCurrentProcessingTimeMs()
        # Windows that start up to here are closed; the watermark is 0 until the first rows have set it.
        closed = state.getCurrentWatermarkMs() - width_ms if state.getCurrentWatermarkMs() > 0 else -math.inf
        if not state.hasTimedOut:
            rows = pd.concat(list(frames), ignore_index=True)
            counted_rows = rows["_counted"].astype(bool)
            if not counted_rows.all():
                yield _mark(rows[~counted_rows], "passed")
            rows = rows[counted_rows]
            late = rows["_window_ms"] <= closed
            if late.any():
                yield _mark(rows[late], "late")
                rows = rows[~late]
            reached = rows["_window_ms"].unique()
            windows = windows.reindex(windows.index.union(reached), fill_value=0)
            windows.loc[reached, "touched"] = now
            todo = rows if todo is None or todo.empty else pd.concat([todo, rows], ignore_index=True)
        if len(todo):
            todo = todo.sort_values(["_window_ms", *order], kind="stable").reset_index(drop=True)
            at = todo["_window_ms"]
            sizes = at.value_counts().reindex(windows.index, fill_value=0)
            due = windows.index <= closed
            if flush_after_ms is not None:
                due |= windows["touched"] <= now - flush_after_ms
            ready = sizes.where(due, sizes - sizes % n)
            place = todo.groupby("_window_ms").cumcount()
            full = place < at.map(ready)
            if full.any():
                yield _emit(todo[full], (at.map(windows["emitted"]) + place)[full], n)
            windows["emitted"] += ready
            todo = todo[~full].reset_index(drop=True)
        windows = windows[windows.index > closed]
        if len(windows):
            state.update((pickle.dumps(windows), pickle.dumps(todo)))
            state.setTimeoutDuration(timer_ms)
        elif state.exists:
            state.remove()

    out = staged.groupBy(*keys, "_group").applyInPandasWithState(
        step, out_schema, _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    return out.withColumn("window_start", F.timestamp_millis(F.col("_window_ms"))).drop(
        "_ms", "_window_ms", "_counted", "_group"
    )


def finish_batches(query: StreamingQuery) -> None:
    """Wait until a batching query has read its input and holds no open window, then stop it.

    Windows close as the watermark passes them, so the last rows of the input
    must lie beyond the windows of interest.
    """
    try:
        while query.isActive:
            seen = query.lastProgress
            if seen is not None and seen["numInputRows"] == 0:
                steps = [o for o in seen["stateOperators"] if o["operatorName"] == "applyInPandasWithState"]
                if steps and all(o["numRowsTotal"] == 0 for o in steps):
                    break
            time.sleep(0.5)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def _emit(rows: pd.DataFrame, seq: pd.Series, n: int) -> pd.DataFrame:
    out = rows.copy()
    out["batch_no"] = (seq // n).astype("int32")
    out["seq_in_window"] = seq.astype("int32")
    out["kind"] = "batched"
    return out


def _mark(rows: pd.DataFrame, kind: str) -> pd.DataFrame:
    out = rows.copy()
    out["batch_no"] = pd.array([None] * len(out), dtype="Int32")
    out["seq_in_window"] = pd.array([None] * len(out), dtype="Int32")
    out["kind"] = kind
    return out
