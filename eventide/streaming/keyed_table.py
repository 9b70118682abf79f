"""A keyed table that streams keep current by appending: the newest row of each key wins.

Every micro-batch writes only its own rows, as one run of Parquet files in the order of the key.
Whenever eight runs of a kind have come together they are merged into one, then eight of those,
and so on, so a row is rewritten as often as the number of batches has digits, and a read opens
few runs. A run is named by the batches it holds; a merged run takes the place of its parts the
moment it is complete, wherever a writer stops.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming import sinks

#: Runs that are merged into one.
FAN_IN = 8


class KeyedTable:
    """The table at ``root``: rows of ``schema``, one per ``key``, that with the largest ``order``.

    Rows that tie in ``order`` are compared by their other columns. One query writes a table.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: str, schema: str):
        self.spark, self.root, self.key, self.schema = spark, root, key, schema
        self.columns = spark.createDataFrame([], schema).columns
        self.newest = F.max(F.struct(order, *[c for c in self.columns if c not in (key, order)])).alias("_newest")
        #: Runs of this writer that a merged run has replaced; readers may still be at them.
        self.replaced: list[tuple[int, int]] = []
        self.written: set[tuple[int, int]] = set()

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table; a batch that comes again changes nothing."""
        self._remove_replaced()
        runs = self.runs()
        if not any(last >= batch_id for _, last in runs):
            self._write(batch.select(*self.columns), (batch_id, batch_id))
            runs.append((batch_id, batch_id))
        span = 1
        while (batch_id + 1) % (span * FAN_IN) == 0:
            span *= FAN_IN
        merged = (batch_id + 1 - span, batch_id)
        parts = [run for run in runs if merged[0] <= run[0] and run[1] <= batch_id]
        if span > 1 and merged not in parts:
            self._write(self._read(parts), merged)
            self.replaced = [run for run in parts if run in self.written]

    def current(self, keys: list[Any] | None = None) -> DataFrame:
        """The newest row of every key, or of the given ones, whose files and row groups alone are read."""
        rows = self._read(self.runs())
        return self._newest(rows if keys is None else rows.where(F.col(self.key).isin(keys)))

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of the complete runs that no other run holds."""
        names = [name.split("-") for name in sinks.names_in(self.spark, self.root)]
        found = [(int(first), int(last)) for first, last in names]
        kept: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda run: (run[0], -run[1])):
            if not (kept and last <= kept[-1][1]) and sinks.exists(self.spark, f"{self._folder((first, last))}/_SUCCESS"):
                kept.append((first, last))
        return kept

    def _folder(self, run: tuple[int, int]) -> str:
        return f"{self.root}/{run[0]}-{run[1]}"

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(self.newest).select(self.key, "_newest.*").select(*self.columns)

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._folder(run) for run in runs])

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        in_order = self._newest(rows).repartitionByRange(self.key).sortWithinPartitions(self.key)
        in_order.write.mode("overwrite").parquet(self._folder(run))
        self.written.add(run)

    def _remove_replaced(self) -> None:
        for run in self.replaced:
            sinks.remove(self.spark, self._folder(run))
        self.replaced = []
