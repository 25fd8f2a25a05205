"""Funnels, last entries, sessions, daily totals, range stores and JSON properties.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators.daily_totals import cube, store_days
from tessera.operators.properties import members, typed_properties
from tessera.operators.timeline import funnel, last_entry
from tessera.plans.activity import FUNNEL, TWO_DAYS
from tessera.sources.range_store import write_range_store
from tessera.streaming.sessions import closed_sessions, finish, late_events, sessions_stream
from tests.conftest import assert_same_rows

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def replayed(events: list[tuple]) -> dict:
    """The longest and the fastest run of each user, by trying every signup and then the earliest next step."""
    out: dict = {}
    for user in {u for u, t, _ in events if u is not None and t is not None}:
        own = sorted(((t, k) for u, t, k in events if u == user and t is not None), key=lambda e: e[0])
        steps, fastest = 0, None
        for began in [t for t, k in own if k == FUNNEL[0]]:
            at, reached = began, 1
            for kind in FUNNEL[1:]:
                at = next((t for t, k in own if k == kind and t > at), None)
                if at is None or (at - began) > dt.timedelta(days=2):
                    break
                reached += 1
            steps = max(steps, reached)
            if reached == 4:
                took = (at - began).total_seconds()
                fastest = took if fastest is None else min(fastest, took)
        out[user] = steps, fastest
    return out


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    pick = random.Random(1)
    kinds = [*FUNNEL, "View", " click", None, "error"]
    # User 1 has a third of all events; many share a moment.
    users = [1] * 500 + [pick.randint(2, 60) for _ in range(1000)] + [None] * 20
    rows = [(u, START + pick.randint(0, 400) * HOUR, pick.choice(kinds)) for u in users]
    return rows + rows[:50] + [(5, None, "signup"), (99, None, "signup")]


@pytest.mark.parametrize("ranges", [1, 13])
def test_funnel_equals_a_replay(spark, events, ranges):
    table = spark.createDataFrame(events, "user_id long, ts timestamp_ntz, event_type string")
    found = funnel(table, "user_id", "ts", "event_type", FUNNEL, TWO_DAYS, ranges)
    assert {r.user_id: (r.steps, r.fastest_seconds) for r in found.collect()} == replayed(events)


@pytest.mark.parametrize("ranges", [1, 13])
def test_last_entry_equals_a_search(spark, events, ranges):
    pick = random.Random(2)
    orders = [(pick.choice([1, 1, 2, 3, 4, None]), START + pick.randint(0, 400) * HOUR, n, n / 4) for n in range(400)] + [(2, None, 900, 1.0)]
    rows = spark.createDataFrame([(u, t, n) for n, (u, t, _) in enumerate(events)], "user long, at timestamp_ntz, n long")
    entries = spark.createDataFrame(orders, "user long, at timestamp_ntz, number long, price double")
    expected = []
    for n, (u, t, _) in enumerate(events):
        before = [(a, k, p) for v, a, k, p in orders if v == u and None not in (u, t, a) and a <= t]
        expected.append((u, t, n, *(max(before)[1:] if before else (None, None))))
    assert_same_rows(last_entry(rows, entries, "user", "at", ["number", "price"], ranges).collect(), expected)


def test_sessions_survive_a_restart_and_late_events_are_reported(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pick = random.Random(3)
    rows = []
    for n in range(600):
        happened = START + dt.timedelta(minutes=pick.randint(0, 60 * 24 * 20))
        rows.append((n, happened, pick.choice([1, 1, 2, 3, 4, None]), happened + dt.timedelta(minutes=pick.choice([0, 5, 90, 91, 200]))))
    # Exactly six hours apart is still one session, a microsecond more is not.
    rows += [(900 + i, START + t, 77, START + t) for i, t in enumerate([0 * HOUR, 6 * HOUR, 12 * HOUR + dt.timedelta(microseconds=1)])]
    rows.sort(key=lambda r: r[3])
    expected, late = [], [r for r in rows if r[2] is not None and r[3] - r[1] > dt.timedelta(minutes=90)]
    for user in (1, 2, 3, 4, 77):
        own = sorted(r[1] for r in rows if r[2] == user and r not in late)
        starts = [i for i in range(len(own)) if not i or own[i] - own[i - 1] > 6 * HOUR]
        expected += [(user, own[a], own[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(own)])]
    run = lambda: sessions_stream(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint")
    given_out = []
    for part in range(3):
        some = rows[part * 201 : (part + 1) * 201]
        spark.createDataFrame(some, "event_id long, ts timestamp_ntz, user_id long, arrived_at timestamp_ntz").write.parquet(f"{root}/landing/{part}")
        run()
        given_out.append(closed_sessions(spark, f"{root}/out").count())
    finish(spark, max(r[1] for r in rows), f"{root}/landing/end")
    run()
    assert 0 < given_out[0] < given_out[1] < given_out[2] < len(expected)
    assert sorted(map(tuple, closed_sessions(spark, f"{root}/out").collect())) == sorted(expected)
    assert sorted(map(tuple, late_events(spark, f"{root}/out").collect())) == sorted(late)


def test_daily_totals_add_up_and_days_can_be_replaced(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "days")
    pick = random.Random(4)
    rows = [(dt.date(2024, 1, pick.randint(1, 9)), pick.choice(["a", "b", None]), pick.randint(1, 3000), pick.choice([1.0, 2.5, None, math.nan])) for _ in range(6000)]
    schema = "d date, kind string, who long, amount double"
    write = lambda some: store_days(spark.createDataFrame(some, schema), store, F.col("d"), ["kind"], F.col("amount"), "who")
    write([(d, "old", 1, 1.0) for d, *_ in rows if d.day < 6])
    write(rows)
    write([(dt.date(2024, 2, 1), "late", 5, 2.0)])
    rows.append((dt.date(2024, 2, 1), "late", 5, 2.0))
    found = {(r.split_by, r.month, r.kind): r for r in cube(spark, store, {"month": F.month(F.col("day").cast("date")), "kind": F.col("kind")}).collect()}
    groups: dict = {}
    for d, kind, who, amount in rows:
        for key in (("", None, None), ("month", d.month, None), ("kind", None, kind), ("month,kind", d.month, kind)):
            groups.setdefault(key, []).append((who, 0.0 if amount is None or math.isnan(amount) else amount))
    assert found.keys() == groups.keys()
    for key, held in groups.items():
        different = len({w for w, _ in held})
        assert found[key].n_rows == len(held) and found[key].amount == pytest.approx(sum(a for _, a in held))
        assert abs(found[key].n_different - different) <= max(1, 0.05 * different)


def test_range_store_reads_few_files_and_keeps_all_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    pick = random.Random(5)
    rows = [(n % 700, START + pick.randint(0, 9000) * HOUR, pick.choice([pick.random() * 100, 50.0])) for n in range(4000)]
    rows += rows[:9] + [(1, None, 5.0), (2, START, None), (3, START, math.nan)]
    table = spark.createDataFrame(rows, "n long, day timestamp_ntz, price double")
    write_range_store(table.limit(100), path, "day", "price")
    store = write_range_store(table, path, "day", "price")
    assert_same_rows(store.read().select("n", "day", "price").collect(), rows)
    days, prices = (START + 1000 * HOUR, START + 2000 * HOUR), (20.0, 50.0)
    expected = [r for r in rows if r[1] and r[2] is not None and days[0] <= r[1] < days[1] and prices[0] <= r[2] < prices[1]]
    found = store.find(days, prices)
    assert_same_rows(found.select("n", "day", "price").collect(), expected)
    assert len(found.inputFiles()) == len(store.files_for(days, prices)) <= len(store.files) / 4 and len(store.files) >= 40
    assert store.find((START - 9 * HOUR, START - HOUR), prices) is None


TEXTS = [
    '{"a": 1, "b": "x", "A": true, "n": null}', '{"a": 2.50, "b": "1", "deep": {"a": 1, "a": 2}}', '{"a": 99999999999999999999, "mixed": [1]}',
    ' { "mixed" : "t" , "id" : 7, "sp ace.d": 1e2 } ', "{}", '{"a": 1, "a": 2}', "[1]", '{"a": 1', '{"a": 01}', '{"a": NaN}', "", "null", '{"a":1} x', '{"n": null,}', None,
]


def test_properties_become_typed_columns(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "id int, props string")
    found = typed_properties(table, "props")
    kinds = {(r.property, r.kind): (r.n_rows, r.column_type) for r in found.kinds.collect()}
    assert kinds == {
        ("a", "whole"): (1, "double"), ("a", "number"): (2, "double"), ("b", "text"): (2, "string"), ("A", "boolean"): (1, "boolean"), ("n", "null"): (1, "variant"),
        ("deep", "object"): (1, "variant"), ("mixed", "list"): (1, "variant"), ("mixed", "text"): (1, "variant"), ("id", "whole"): (1, "bigint"), ("sp ace.d", "number"): (1, "double"),
    }
    assert sorted(r.id for r in found.quarantine.collect()) == [5, 6, 7, 8, 9, 10, 11, 12, 13]
    columns = {f.metadata.get("property"): f.name for f in found.typed.schema if f.metadata}
    assert len({c.lower() for c in found.typed.columns}) == len(found.typed.columns) and columns["id"] == "id_2"
    rows = {r.id: r for r in found.typed.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert [rows[i][columns["a"]] for i in range(4)] == [1.0, 2.5, 1e20, None] and [rows[i][columns["b"]] for i in range(2)] == ["x", "1"]
    assert rows[2].kept_text["a"] == "99999999999999999999" and "a" not in rows[1].kept_text and rows[1].kept_text["deep"] == '{"a": 1, "a": 2}'


def test_members_keep_the_original_text():
    value = {"x": [1, {"y": "é\n"}], "ü": -0.5, "": False}
    text = json.dumps(value, indent=1)
    assert {k: json.loads(v) for k, v in members(text)} == value
