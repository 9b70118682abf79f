"""The appending keyed table: newest rows win, batches may come again, and runs are merged."""

from __future__ import annotations

import random

from eventide.streaming import keyed_table, sinks
from eventide.streaming.keyed_table import KeyedTable

SCHEMA = "k string, o long, v string"


def test_newest_row_wins_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), "k", "o", SCHEMA)
    assert table.current().count() == 0
    second = spark.createDataFrame([("a", 2, "z"), ("c", 2, "w"), ("c", 1, "old")], SCHEMA)
    table.upsert(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), (None, 1, None)], SCHEMA), 0)
    table.upsert(second, 1)
    # The same batch delivered again after a failure.
    table.upsert(second, 1)
    table.upsert(spark.createDataFrame([("b", 0, "stale")], SCHEMA), 2)
    got = {r.k: r.v for r in table.current().collect()}
    assert got == {"a": "z", "b": "y", "c": "w", None: None}
    assert [(r.k, r.v) for r in table.current(["b", "x"]).collect()] == [("b", "y")]


def test_runs_merge_in_levels_and_old_ones_go(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    root = str(tmp_path / "keyed")
    rng = random.Random(4)
    table, want = KeyedTable(spark, root, "k", "o", SCHEMA), {}
    for i in range(9):
        rows = [(f"k{rng.randrange(12)}", rng.randrange(100), f"{i}") for _ in range(5)]
        for k, o, v in rows:
            want[k] = max(want.get(k, (-1, "")), (o, v))
        if i == 6:
            # A writer that starts again goes on with the runs that it finds.
            table = KeyedTable(spark, root, "k", "o", SCHEMA)
        table.upsert(spark.createDataFrame(rows, SCHEMA), i)
        assert {r.k: (r.o, r.v) for r in table.current().collect()} == want
    assert table.runs() == [(0, 7), (8, 8)]
    # Only runs of the first writer are left beside the current ones.
    assert not {"6-6", "7-7", "6-7"} & set(sinks.names_in(spark, root))


def test_an_unfinished_merge_is_ignored_and_done_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    root = str(tmp_path / "keyed")
    table = KeyedTable(spark, root, "k", "o", SCHEMA)
    table.upsert(spark.createDataFrame([("a", 1, "x")], SCHEMA), 0)
    batch = spark.createDataFrame([("b", 1, "y")], SCHEMA)
    table.upsert(batch, 1)
    (tmp_path / "keyed" / "0-1" / "_SUCCESS").unlink()
    assert table.runs() == [(0, 0), (1, 1)]
    KeyedTable(spark, root, "k", "o", SCHEMA).upsert(batch, 1)
    assert table.runs() == [(0, 1)] and table.current().count() == 2
