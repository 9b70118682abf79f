"""Concurrent point requests: order, the limit on requests in flight, deadlines and errors."""

from __future__ import annotations

import threading
import time

import pytest

from eventide.streaming import lookups
from eventide.streaming.lookups import answers_in_order, lookup_concurrent
from test_plans import plan_text


def test_answers_keep_the_order_and_the_limit():
    lock, running, most = threading.Lock(), 0, 0

    def fetch(key):
        nonlocal running, most
        with lock:
            running += 1
            most = max(most, running)
        time.sleep(0.02 if key % 3 else 0.06)
        with lock:
            running -= 1
        return key * 2

    assert list(answers_in_order(range(40), fetch, 7, 5.0)) == [(k, 2 * k) for k in range(40)]
    assert 1 < most <= 7


def test_waiting_for_a_turn_does_not_count_as_time_taken():
    got = answers_in_order(range(12), lambda key: time.sleep(0.1), 2, 0.4)
    assert len(list(got)) == 12


def test_a_stuck_request_fails_on_time():
    stuck = threading.Event()
    began = time.monotonic()
    with pytest.raises(TimeoutError, match="no answer for 3"):
        list(answers_in_order(range(9), lambda key: stuck.wait(20) if key == 3 else key, 4, 0.3))
    assert time.monotonic() - began < 3
    stuck.set()


def test_rows_get_the_answer_of_any_store(spark):
    def connect():
        return lambda key: {"a": "hall", "b": ""}.get(key)

    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "a"), (5, "a")], "n int, id string")
    got = lookup_concurrent(rows, "id", connect, out="room", default="?")
    assert sorted((r.n, r.room) for r in got.collect()) == [(1, "hall"), (2, ""), (3, "?"), (4, "?"), (5, "hall"), (5, "hall")]
    assert lookup_concurrent(rows.where("n > 9"), "id", connect, out="room").count() == 0


@pytest.mark.parametrize("most_sent", [0, 100])
def test_each_key_is_asked_for_once_before_rows_are_joined(spark, tmp_path, monkeypatch, most_sent):
    monkeypatch.setattr(lookups, "BROADCAST_ANSWERS", most_sent)
    asked = str(tmp_path / "asked")

    def connect():
        def fetch(key):
            with open(asked, "a") as log:
                log.write(f"{key}\n")
            return f"room {key}" if key % 2 else None

        return fetch

    rows = spark.range(60).selectExpr("id", "nullif(id % 6, 0) AS sensor")
    got = lookup_concurrent(rows, "sensor", connect, out="room", default="none")
    assert "MapInPandas" not in plan_text(got)
    for _ in range(2):
        assert {(r.sensor, r.room) for r in got.collect()} == {(None, "none"), (1, "room 1"), (2, "none"), (3, "room 3"), (4, "none"), (5, "room 5")}
    with open(asked) as log:
        assert sorted(log.read().split()) == ["1", "2", "3", "4", "5"]


@pytest.mark.parametrize("fault, message", [("stuck", "no answer for 'b'"), ("error", "store is down")])
def test_a_stuck_or_failed_request_fails_the_job(spark, fault, message):
    def connect():
        def fetch(key):
            if key == "b" and fault == "error":
                raise OSError("store is down")
            time.sleep(40 if key == "b" else 0)
            return key

        return fetch

    rows = spark.createDataFrame([("a",), ("b",)], "id string")
    began = time.monotonic()
    with pytest.raises(Exception, match=message):
        lookup_concurrent(rows, "id", connect, out="room", timeout_s=0.5).collect()
    assert time.monotonic() - began < 30
