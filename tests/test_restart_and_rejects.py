"""Restart positions against SQL, and reject rates against the reject counts."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from topuplens.plans import reference_sql, tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_restart_positions(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for name in ("retained_topic", "saved_positions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    expected = con.execute(reference_sql.RESTART_POSITIONS_SQL).fetchall()
    assert sorted(map(tuple, tables.restart_positions(spark, folder).collect())) == sorted(expected)


def test_reject_rates_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rates = tables.hourly_reject_rates(spark, folder).persist()
    counts = {r["reason"]: r["records"] for r in tables.reject_reason_counts(spark, folder).collect()}
    assert {r["reason"]: r["n"] for r in rates.groupBy("reason").agg(F.sum("rejected").alias("n")).collect()} == counts
    assert rates.where("reject_rate <= 0 or reject_rate > 1 or reject_rate != rejected / messages").count() == 0
    hours = tables.read_table(spark, folder, "topup_topic").groupBy(F.floor(F.unix_seconds("broker_ts") / 3600).alias("h")).count()
    seen = {r["arrival_hour"]: r["messages"] for r in rates.collect()}
    import datetime as dt

    all_hours = {dt.datetime.fromtimestamp(r["h"] * 3600, dt.timezone.utc).strftime("%Y%m%d%H"): r["count"] for r in hours.collect()}
    assert seen == {h: all_hours[h] for h in seen}
    rates.unpersist()
