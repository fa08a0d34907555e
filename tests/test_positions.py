"""Restart positions and lag on made-up commit histories."""

from __future__ import annotations

import datetime as dt

from topuplens.operators import positions as pos


def _ts(minute):
    return dt.datetime(2026, 4, 21, 12, minute, tzinfo=dt.timezone.utc)


def test_latest_commit_wins_with_ties_by_offset(spark):
    # Made-up commit history: a tie on time, a repeated row, another group.
    commits = spark.createDataFrame(
        [
            ("topup-reports", 0, 100, _ts(1)),
            ("topup-reports", 0, 250, _ts(5)),
            ("topup-reports", 0, 240, _ts(5)),
            ("topup-reports", 0, 250, _ts(5)),
            ("topup-reports", 1, 90, _ts(2)),
            ("topup-audit", 1, 999, _ts(9)),
            ("topup-audit", 2, 50, _ts(9)),
        ],
        "consumer_group string, partition_no int, next_offset bigint, committed_at timestamp",
    )
    got = {(r.partition_no, r.next_offset) for r in pos.committed_positions(commits).collect()}
    assert got == {(0, 250), (1, 90)}

    topic = spark.createDataFrame(
        [(p, o) for p, n in [(0, 300), (1, 90), (2, 10)] for o in range(n)],
        "partition_no int, msg_offset bigint",
    )
    lag = {tuple(r) for r in pos.consumer_lag(topic, commits).collect()}
    assert lag == {(0, 300, 250, 50), (1, 90, 90, 0), (2, 10, 0, 10)}
    pending = pos.unprocessed_messages(topic, commits)
    counts = {(r["partition_no"], r["count"]) for r in pending.groupBy("partition_no").count().collect()}
    assert counts == {(0, 50), (2, 10)}
