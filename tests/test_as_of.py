"""The as-of join against a plain search, by broadcast intervals and by sorted merge."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topuplens.operators.as_of import value_as_of

START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def made_up(rng, rows, changes):
    """Few keys and whole minutes, so that times tie; one key has most of the rows."""
    at = lambda: START + dt.timedelta(minutes=rng.randrange(600))
    asked = [(i, rng.choice(["hot"] * 6 + ["a", "b", "none", None]), at() if rng.random() < 0.95 else None, "old") for i in range(rows)]
    dated = [(rng.choice(["hot", "a", "b", "unused", None]), at(), turn, rng.choice(["x", "y", "z", None])) for turn in range(changes)]
    return asked + asked[:20], dated


def plain(asked, dated):
    found = Counter()
    for i, key, at, _ in asked:
        held = [(since, turn, value) for k, since, turn, value in dated if key is not None and at is not None and k == key and since <= at]
        found[i, max(held)[2] if held else None] += 1
    return found


@pytest.mark.parametrize("max_broadcast", [1000, 0])
@pytest.mark.parametrize("changes", [0, 1, 80])
def test_values_equal_a_plain_search(spark, max_broadcast, changes):
    asked, dated = made_up(random.Random(changes), 500, changes)
    rows = spark.createDataFrame(asked, "id int, code string, at timestamp, name string")
    history = spark.createDataFrame(dated, "code string, since timestamp, turn int, name string")
    made = value_as_of(rows, history, "code", "at", "since", "name", turn=F.col("turn"), max_broadcast=max_broadcast, block_seconds=3600)
    assert made.columns == ["id", "code", "at", "name"]
    assert Counter((r["id"], r["name"]) for r in made.collect()) == plain(asked, dated)


def test_a_short_history_moves_no_rows(spark):
    asked, dated = made_up(random.Random(1), 50, 20)
    rows = spark.createDataFrame(asked, "id int, code string, at timestamp, name string")
    history = spark.createDataFrame(dated, "code string, since timestamp, turn int, name string")
    plan = value_as_of(rows, history, "code", "at", "since", "name")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
