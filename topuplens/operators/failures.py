"""Where and when top-ups fail: outages, shifts of the failure rate, and an audit of the stored failure table.

Notifications are first counted for each province and minute or hour. The windows run over these counts, whose number
depends on the time covered and not on the traffic, so a busy province costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_LOST_ORDERS = 3


def failure_outages(facts: DataFrame, least_lost: int = LEAST_LOST_ORDERS) -> DataFrame:
    """Stretches of time in which every top-up of a province failed, with start, end and the orders lost.

    A minute is down when the province has notifications in it and none succeeded. An outage runs over down minutes
    without a success between them; minutes without notifications interrupt nothing. ``back_minute`` is the minute of
    the next success, null when there was none. Outages that lost fewer than ``least_lost`` orders are left out.
    """
    # An id begins with its minute, so the orders of a stretch are the sum of its minutes' orders.
    orders = facts.groupBy("province", "minute", "request_id").agg(F.max("is_success").alias("up"))
    minutes = orders.groupBy("province", "minute").agg(F.count("*").alias("orders"), F.max("up").alias("up"))
    before = Window.partitionBy("province").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    stretches = minutes.withColumn("stretch", F.coalesce(F.sum(F.col("up").cast("int")).over(before), F.lit(0)))
    down, up = F.when(~F.col("up"), F.col("minute")), F.when(F.col("up"), F.col("minute"))
    # Each stretch ends with the success that begins the next one.
    return (
        stretches.groupBy("province", "stretch")
        .agg(
            F.min(down).alias("start_minute"),
            F.max(down).alias("end_minute"),
            F.coalesce(F.sum(F.when(~F.col("up"), F.col("orders"))), F.lit(0)).cast("bigint").alias("lost_orders"),
            F.min(up).alias("back_minute"),
        )
        .where(F.col("start_minute").isNotNull() & (F.col("lost_orders") >= least_lost))
        .drop("stretch")
    )


def failure_rate_shifts(facts: DataFrame) -> DataFrame:
    """For each province: the hour from which its failure rate lay at another level, and how clear the change is.

    Up to each hour, the failures are set against those that the province's overall rate would give. The shift comes
    after the hour where the two are farthest apart, the earliest of equal ones. ``strength`` is that distance in units
    of its standard deviation under a steady rate. Provinces that never deviate give no row.
    """
    hours = facts.groupBy("province", "hour").agg(F.count("*").alias("n"), F.count_if(~F.col("is_success")).alias("f"))
    province = Window.partitionBy("province")
    so_far = province.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = hours.select(
        "province",
        F.lead("hour").over(province.orderBy("hour")).alias("shift_hour"),
        "hour",
        F.sum("n").over(so_far).alias("n1"),
        F.sum("f").over(so_far).alias("f1"),
        F.sum("n").over(province).alias("n"),
        F.sum("f").over(province).alias("f"),
    )
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    excess = F.abs(whole("f1") * whole("n") - whole("f") * whole("n1"))  # the distance times n, exactly
    best = Window.partitionBy("province").orderBy(F.desc("excess"), "hour")
    found = counts.withColumn("excess", excess).withColumn("place", F.row_number().over(best)).where("place = 1 and excess > 0")
    p = F.col("f") / F.col("n")
    return found.select(
        "province",
        "shift_hour",
        (F.col("f1") / F.col("n1") * 100).alias("rate_before"),
        ((F.col("f") - F.col("f1")) / (F.col("n") - F.col("n1")) * 100).alias("rate_after"),
        (F.col("excess").cast("double") / F.col("n") / F.sqrt(F.col("n") * p * (1 - p))).alias("strength"),
    )


def failure_table_audit(stored: DataFrame, ranking: DataFrame) -> DataFrame:
    """Days and provinces whose rows in the stored failure table are missing, repeated or differ from the log.

    ``stored`` has ``time``, ``city``, ``failnumber`` and ``failrate``; ``ranking`` is the log's failure ranking of
    every day. ``wrong_rows`` counts the stored rows that do not agree; ``failures`` and ``failure_rate`` are the log's
    values, null where it has none.
    """
    rows = stored.select(F.col("time").alias("day"), F.col("city").alias("province"), "failnumber", "failrate", F.lit(True).alias("is_stored"))
    both = rows.join(ranking.select("day", "province", "failures", "failure_rate"), ["day", "province"], "full")
    agrees = F.coalesce((F.col("failnumber") == F.col("failures")) & (F.col("failrate") == F.col("failure_rate")), F.lit(False))
    found = both.groupBy("day", "province").agg(
        F.count("is_stored").alias("stored_rows"),
        F.count_if(F.col("is_stored") & ~agrees).alias("wrong_rows"),
        F.max("failures").alias("failures"),
        F.max("failure_rate").alias("failure_rate"),
    )
    return found.where("stored_rows <> 1 or wrong_rows > 0")
