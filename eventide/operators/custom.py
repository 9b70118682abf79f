"""Hooks for user logic where no built-in expression fits.

* ``flat_map``: a function over Arrow batches of each task, with per-task setup and teardown
  (for example a client to an external service), returning any number of rows.
* ``window_apply``: a function over all rows of one key and tumbling window, with its bounds.
* ``window_reduce``: a mergeable user aggregate per key and window. Each task first reduces its
  own rows to one partial state per group, so only partial states cross the shuffle, and the
  partials are then merged per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.watermark import window_end_ms


def flat_map(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame | None],
    schema: str,
    *,
    setup: Callable[[], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``fn(batch, context)`` to every Arrow batch; ``context`` comes from ``setup``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup else None
        try:
            for pdf in batches:
                out = fn(pdf, context)
                if out is not None:
                    yield out
        finally:
            if teardown:
                teardown(context)

    return df.mapInPandas(run, schema)


def _with_window(df: DataFrame, ts_ms: str, size_ms: int) -> DataFrame:
    end = window_end_ms(ts_ms, size_ms)
    return df.withColumn("window_end_ms", end).withColumn("window_start_ms", end - F.lit(size_ms))


def window_apply(
    df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Call ``fn`` once per key and tumbling window with all its rows (``window_start_ms`` and
    ``window_end_ms`` columns give the bounds); ``schema`` describes what it returns."""
    rows = _with_window(df, ts_ms, size_ms)
    return rows.groupBy(*keys, "window_start_ms", "window_end_ms").applyInPandas(fn, schema)


def window_reduce(
    df: DataFrame,
    keys: list[str],
    ts_ms: str,
    size_ms: int,
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: str,
    schema: str,
) -> DataFrame:
    """A user aggregate in two phases: ``partial`` reduces one group's rows within a task to
    state rows (``partial_schema``, keys and window columns included), ``merge`` combines the
    states of a group into result rows (``schema``)."""
    rows = _with_window(df, ts_ms, size_ms)
    group_cols = [*keys, "window_start_ms", "window_end_ms"]

    def reduce_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for _, group in pdf.groupby(group_cols, dropna=False, sort=False):
            yield partial(group)

    partials = rows.mapInPandas(reduce_task, partial_schema)
    return partials.groupBy(*group_cols).applyInPandas(merge, schema)
