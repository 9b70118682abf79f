"""Lookup, as-of and interval joins.

Spark has no as-of or interval join, so they are written as a tagged union of the two inputs
followed by an ordered running aggregate (``eventide.operators.scan.running``): each data row
picks up the latest control value that arrived before it. That is exact, needs no broadcast of
a growing control stream, and splits hot keys like any other running aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running

UNKNOWN_ROOM = "UNKNOWN ROOM"


def room_of(df: DataFrame, rooms: DataFrame, *, default: str = UNKNOWN_ROOM) -> DataFrame:
    """Add ``room`` from the keyed lookup table (``sensor_id`` unique), or ``default``.

    The planner broadcasts the lookup table when its measured size is under the broadcast
    threshold and falls back to a shuffle join (with skew splitting) above it.
    """
    lookup = rooms.select(F.col("sensor_id").alias("_room_key"), F.col("room").alias("_room"))
    joined = df.join(lookup, df["sensor_id"] == lookup["_room_key"], "left")
    return joined.withColumn("room", F.coalesce(F.col("_room"), F.lit(default))).drop(
        "_room_key", "_room"
    )


def asof_latest(
    data: DataFrame,
    control: DataFrame,
    keys: list[str],
    order: str,
    values: dict[str, Column],
    *,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Attach to each ``data`` row the latest non-NULL control values that arrived before it.

    ``data`` and ``control`` share ``keys`` and the ``order`` column (no ties across them);
    ``values`` maps output names to expressions over ``control``. Rows repeating an order value
    are copies and kept once. Returns the data rows only, with the value columns added.
    """
    control_cols = dict(values)
    data_cols = data.columns
    tagged_data = data.select(
        *data_cols,
        *[F.lit(None).cast(control.select(e).schema[0].dataType).alias(f"_ctl_{n}") for n, e in control_cols.items()],
        F.lit(True).alias("_is_data"),
    )
    tagged_ctl = control.select(
        *[F.col(c) if c in control.columns else F.lit(None).alias(c) for c in data_cols],
        *[e.alias(f"_ctl_{n}") for n, e in control_cols.items()],
        F.lit(False).alias("_is_data"),
    )
    tagged_ctl = tagged_ctl.select(
        *[F.col(c).cast(data.schema[c].dataType).alias(c) for c in data_cols],
        *[f"_ctl_{n}" for n in control_cols],
        "_is_data",
    )
    both = tagged_data.unionByName(tagged_ctl)
    out = running(
        both,
        keys,
        order,
        [Running(n, "last", F.col(f"_ctl_{n}")) for n in control_cols],
        dedup_on_order=True,
        rows_per_block=rows_per_block,
    )
    return out.where(F.col("_is_data")).drop("_is_data", *[f"_ctl_{n}" for n in control_cols])
