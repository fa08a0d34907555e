"""The top-up reports, as aggregations over fact rows.

Every report is a single ``groupBy`` whose partial aggregation runs before
the shuffle, so a hot key (one province or day holding a large share of the
rows) costs one partial row per task, not a skewed partition. Rankings are
windows over the aggregated rows: one row per province (per day), bounded
by the province dimension, never by the number of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topuplens.functions.numbers import MONEY_TYPE, percent, round_half_up
from topuplens.functions.timekeys import HOUR_DIGITS, INSTANT_DIGITS, instant_from_prefix, latency_ms
from topuplens.operators.decode import REQUEST, valid_records
from topuplens.operators.facts import ARRIVAL_DIGITS, place_number

SUCCESS_RATE_DIGITS = 1
FAILURE_RATE_DIGITS = 2


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _money_sum(col: str = "fee") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_TYPE)


def daily_overview(facts: DataFrame) -> DataFrame:
    """Per request day: orders, money from successes, successes, summed success latency."""
    return facts.groupBy("day").agg(
        _count().alias("total"),
        _money_sum().alias("money"),
        _count_if(F.col("is_success")).alias("success"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    )


def daily_success_rate(facts: DataFrame) -> DataFrame:
    """Per request day: orders, successes and the success percentage (1 decimal)."""
    agg = facts.groupBy("day").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
    )
    return agg.select(
        "day",
        "total",
        "success",
        round_half_up(percent("success", "total"), SUCCESS_RATE_DIGITS).alias("success_rate"),
    )


def hourly_province_failures(facts: DataFrame) -> DataFrame:
    """Per request hour and province name: failed notifications; zero-failure groups kept."""
    return facts.groupBy("hour", "province").agg(
        _count_if(~F.col("is_success")).alias("failures")
    )


def hourly_province_totals(facts: DataFrame) -> DataFrame:
    """Per request hour and province: the measures that day and hour counters add up."""
    return facts.groupBy("hour", "province").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
        _money_sum().alias("money"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    )


def hourly_province_overview(facts: DataFrame) -> DataFrame:
    """Per request hour and province: orders, successes, failures, paid orders and money."""
    agg = facts.groupBy("hour", "province").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
        _count_if(F.col("is_paid")).alias("paid_count"),
        _money_sum().alias("money"),
    )
    return agg.select(
        "hour",
        "province",
        "total",
        "success",
        (F.col("total") - F.col("success")).alias("failures"),
        "paid_count",
        "money",
    )


def daily_province_overview(facts: DataFrame) -> DataFrame:
    """Per request day and province: orders, successes, failures, paid orders, money, latency."""
    agg = facts.groupBy("day", "province").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
        _count_if(F.col("is_paid")).alias("paid_count"),
        _money_sum().alias("money"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    )
    return agg.select(
        "day",
        "province",
        "total",
        "success",
        (F.col("total") - F.col("success")).alias("failures"),
        "paid_count",
        "money",
        "latency_ms",
    )


# The groups of the subtotals report, by the name of their level.
SUBTOTAL_LEVELS = {
    "hour, province": ["hour", "province"],
    "hour": ["hour"],
    "day, province": ["day", "province"],
    "day": ["day"],
    "province": ["province"],
    "all": [],
}


def report_subtotals(facts: DataFrame) -> DataFrame:
    """The notification measures at every level from an hour in a province up to the grand total, from one pass.

    ``level`` names the columns that a row is about; the others are null. Facts are added up per hour and province
    first, so only those few rows are repeated for the higher levels.
    """
    finest = facts.groupBy("day", "hour", "province").agg(
        _count().alias("total"), _count_if(F.col("is_success")).alias("success"), _money_sum().alias("money"), F.sum("latency_ms").alias("latency_ms")
    )
    keys = ["day", "hour", "province"]
    totals = finest.groupingSets([[F.col(k) for k in group] for group in SUBTOTAL_LEVELS.values()], *keys).agg(
        F.grouping_id(*keys).alias("_level"),
        F.sum("total").cast("bigint").alias("total"),
        F.sum("success").cast("bigint").alias("success"),
        (F.sum("total") - F.sum("success")).cast("bigint").alias("failures"),
        _money_sum("money").alias("money"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    )
    # Spark numbers a group by the keys it leaves out, the last one counting 1.
    number = lambda group: sum(1 << i for i, key in enumerate(reversed(keys)) if key not in group)
    names = F.create_map(*[F.lit(x) for name, group in SUBTOTAL_LEVELS.items() for x in (number(group), name)])
    return totals.select(names[F.col("_level").cast("int")].alias("level"), *keys, "total", "success", "failures", "money", "latency_ms")


def _success_ranking(facts: DataFrame, by: list[str]) -> DataFrame:
    agg = facts.groupBy(*by, "province").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
    )
    order = Window.orderBy(F.desc("total"), F.asc("province"))
    if by:
        order = Window.partitionBy(*by).orderBy(F.desc("total"), F.asc("province"))
    return agg.select(
        *by,
        F.row_number().over(order).cast("int").alias("rank"),
        "province",
        "total",
        round_half_up(percent("success", "total"), SUCCESS_RATE_DIGITS).alias("success_rate"),
    )


def province_success_ranking(facts: DataFrame, top_n: int | None = None) -> DataFrame:
    """Provinces by number of notifications (descending, then name), with the success percentage.

    Ranked by volume, not by rate. ``top_n`` keeps the first n ranks.
    """
    ranked = _success_ranking(facts, [])
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked


def daily_province_success_ranking(facts: DataFrame) -> DataFrame:
    """The success ranking computed separately for each request day."""
    return _success_ranking(facts, ["day"]).select(
        "day", "rank", "province", "total", "success_rate"
    )


def hourly_revenue(facts: DataFrame) -> DataFrame:
    """Per request hour: paid orders and money. An hour with only failures gives zeros."""
    return facts.groupBy("hour").agg(
        _count_if(F.col("is_paid")).alias("paid_count"),
        _money_sum().alias("money"),
    )


def minute_totals(facts: DataFrame) -> DataFrame:
    """Per request minute: all five notification measures."""
    return facts.groupBy("minute").agg(
        _count().alias("total"),
        _money_sum().alias("money"),
        _count_if(F.col("is_success")).alias("success"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
        _count_if(F.col("is_paid")).alias("paid_count"),
    )


def minute_to_hour_rollup(minutes: DataFrame) -> DataFrame:
    """Roll minute money and paid counts up to the hour of their own day."""
    return minutes.groupBy(F.substring("minute", 1, 10).alias("hour")).agg(
        F.sum("paid_count").cast("bigint").alias("paid_count"),
        _money_sum("money").alias("money"),
    )


def province_latency_totals(facts: DataFrame) -> DataFrame:
    """Per province: successful notifications, their summed latency and how many were negative."""
    return (
        facts.where(F.col("is_success"))
        .groupBy("province")
        .agg(
            _count().alias("success"),
            F.sum("latency_ms").cast("bigint").alias("latency_ms"),
            _count_if(F.col("latency_ms") < 0).alias("negative"),
        )
    )


def daily_province_requests(requests: DataFrame) -> DataFrame:
    """Per request day and province: requests, successes and failures."""
    agg = requests.groupBy("day", "province").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
    )
    return agg.select(
        "day",
        "province",
        "total",
        "success",
        (F.col("total") - F.col("success")).alias("failures"),
    )


def _failure_ranking(requests: DataFrame) -> DataFrame:
    agg = requests.groupBy("day", "province").agg(
        _count().alias("total"),
        _count_if(F.col("is_success")).alias("success"),
    )
    order = Window.partitionBy("day").orderBy(F.desc("failures"), F.asc("province"))
    with_failures = agg.withColumn("failures", F.col("total") - F.col("success"))
    return with_failures.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "day",
        "province",
        F.col("failures").cast("bigint").alias("failures"),
        round_half_up(percent("failures", "total"), FAILURE_RATE_DIGITS).alias("failure_rate"),
    )


def daily_failure_ranking(requests: DataFrame, day: str, top_n: int | None = None) -> DataFrame:
    """For one ``yyyyMMdd`` day: provinces by failed requests, with the failure percentage.

    The day filter sits on a grouping key, so Catalyst applies it before the
    aggregation (and at the scan when facts are stored partitioned by day).
    Zero-failure provinces are kept; ``top_n`` keeps the first n ranks.
    """
    ranked = _failure_ranking(requests.where(F.col("day") == F.lit(day)))
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= top_n)
    return ranked


def daily_failure_ranking_all_days(requests: DataFrame) -> DataFrame:
    """The failure ranking of every day at once; the rank restarts within each day."""
    return _failure_ranking(requests)


def repeated_notifications(facts: DataFrame) -> DataFrame:
    """Request ids carried by two or more notifications, with the number of copies."""
    return (
        facts.groupBy("request_id")
        .agg(_count().alias("copies"))
        .where(F.col("copies") >= 2)
    )


def clock_skew_notifications(latency: DataFrame, keys: list[str]) -> DataFrame:
    """Successful notifications whose notify time precedes the request time."""
    return latency.where(F.col("latency_ms") < 0).select(*keys, "request_id", "latency_ms")


def daily_settlement(facts: DataFrame) -> DataFrame:
    """Per request day: successful orders and their money, each order counted once, and the money counted again.

    An order is one request id; its fee is that of its first successful notification to arrive. ``facts`` carry
    ``broker_ts`` and their topic position.
    """
    first_fee = F.min_by("fee", place_number(ARRIVAL_DIGITS))
    orders = facts.where("is_success").groupBy("request_id", "day").agg(first_fee.alias("fee"), _money_sum().alias("_all"))
    return orders.groupBy("day").agg(
        _count().alias("orders"),
        _money_sum().alias("money"),
        F.sum(F.col("_all") - F.col("fee")).cast(MONEY_TYPE).alias("repeated_money"),
    )


# Shares of a day's orders, in thousandths, whose greatest delay is reported.
LAG_SHARES = {"lag_50_ms": 500, "lag_99_ms": 990, "lag_999_ms": 999}


def order_settlement_lag(facts: DataFrame) -> DataFrame:
    """Per request day: how long after the request its orders' money was settled, as exact shares of the orders.

    An order is settled by its first successful notification to arrive (``broker_ts``). ``lag_99_ms`` is the least lag
    that at least 99 percent of the day's orders do not exceed, and so on.

    Lags are counted by minute first. Only the minutes that hold one of the wanted ranks are then looked into by
    millisecond, so no task sorts a whole day of orders.
    """
    first = facts.where("is_success").groupBy("day", "request_id").agg(F.min("broker_ts").alias("_settled"))
    lag = latency_ms(instant_from_prefix("request_id", INSTANT_DIGITS), "_settled")
    lags = first.groupBy("day", lag.alias("_lag")).agg(_count().alias("_n")).withColumn("_minute", F.floor(F.col("_lag") / 60_000))
    minutes = lags.groupBy("day", "_minute").agg(F.sum("_n").alias("_n"), F.max("_lag").alias("_max"))
    day = Window.partitionBy("day")
    upto = lambda window: F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = minutes.select(
        "day", "_minute", (upto(day.orderBy("_minute")) - F.col("_n")).alias("_before"), F.col("_n").alias("_within"),
        F.sum("_n").over(day).alias("orders"), F.max("_max").over(day).alias("lag_max_ms"),
    )
    ranks = {name: F.ceil(F.col("orders") * F.lit(share) / 1000) for name, share in LAG_SHARES.items()}
    wanted = [(r > F.col("_before")) & (r <= F.col("_before") + F.col("_within")) for r in ranks.values()]
    held = lags.join(placed.where(wanted[0] | wanted[1] | wanted[2]), ["day", "_minute"])
    reached = held.withColumn("_rank", F.col("_before") + upto(Window.partitionBy("day", "_minute").orderBy("_lag")))
    return reached.groupBy("day", "orders", "lag_max_ms").agg(
        *[F.min(F.when(F.col("_rank") >= r, F.col("_lag"))).alias(name) for name, r in ranks.items()]
    ).select("day", "orders", *LAG_SHARES, "lag_max_ms")


def province_failure_trend(facts: DataFrame, hours: int = 24) -> DataFrame:
    """Per request hour and province: the failure rate beside that of the province's ``hours`` clock hours before.

    The window runs over one row per hour and province. Hours without notifications add nothing but take up
    their place; ``prior_rate`` is null when all of them were empty.
    """
    counts = facts.groupBy("hour", "province").agg(_count().alias("total"), _count_if(~F.col("is_success")).alias("failures"))
    clock = F.floor(F.unix_seconds(instant_from_prefix("hour", HOUR_DIGITS)) / 3600)
    before = Window.partitionBy("province").orderBy("_clock").rangeBetween(-hours, -1)
    prior = counts.withColumn("_clock", clock).select(
        "*",
        F.coalesce(F.sum("total").over(before), F.lit(0)).cast("bigint").alias("prior_total"),
        F.coalesce(F.sum("failures").over(before), F.lit(0)).cast("bigint").alias("prior_failures"),
    )
    return prior.select(
        "hour",
        "province",
        "total",
        "failures",
        round_half_up(percent("failures", "total"), FAILURE_RATE_DIGITS).alias("failure_rate"),
        "prior_total",
        "prior_failures",
        round_half_up(percent("prior_failures", "prior_total"), FAILURE_RATE_DIGITS).alias("prior_rate"),
    )


def request_outcomes(decoded: DataFrame) -> DataFrame:
    """Per request id: whether it was accepted, its notifications, and what became of it.

    ``outcome`` is ``succeeded`` with any successful notification, ``failed`` with only others and ``open`` with
    none. Requests and notifications meet in one grouping, so neither side is joined to the other.
    """
    is_request = F.col("kind") == REQUEST
    found = valid_records(decoded).groupBy("request_id").agg(
        _count_if(is_request).alias("_requests"),
        _count_if(is_request & F.col("is_success")).alias("_accepted"),
        _count_if(~is_request).alias("notifications"),
        _count_if(~is_request & F.col("is_success")).alias("_succeeded"),
    )
    outcome = F.when(F.col("_succeeded") > 0, "succeeded").when(F.col("notifications") > 0, "failed").otherwise("open")
    return found.where("_requests > 0").select(
        "request_id", (F.col("_accepted") > 0).alias("accepted"), "notifications", outcome.alias("outcome")
    )
