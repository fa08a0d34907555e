"""Report rows shaped as key-value hash fields, and merging with existing counters.

Day hashes (``hash_key`` = ``yyyyMMdd``) hold ``total``, ``money``,
``success`` and ``time`` (summed latency in ms). Hour hashes (``hash_key`` =
``yyyyMMddHH``) hold one field per province name with its failure count.
Values are text: integers without decimals or grouping, money with exactly
two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.operators.reports import hourly_province_totals

# Field names of a day hash, in the order the store lists them.
DAY_FIELDS = ["total", "money", "success", "time"]
MONEY_FIELD = "money"
DAY_KEY_LENGTH = 8

_WIDE = "decimal(38,10)"


def money_text(amount) -> F.Column:
    """Money with exactly two decimals, half-up (``-50.00``, ``3049.99``)."""
    return F.round(amount.cast(_WIDE), 2).cast("decimal(38,2)").cast("string")


def daily_counter_rows(overview: DataFrame) -> DataFrame:
    """``daily_overview`` rows as ``(hash_key, field, value)``, four per day."""
    fields = F.array(
        F.struct(F.lit("total").alias("field"), F.col("total").cast("string").alias("value")),
        F.struct(F.lit("money").alias("field"), money_text(F.col("money")).alias("value")),
        F.struct(F.lit("success").alias("field"), F.col("success").cast("string").alias("value")),
        F.struct(F.lit("time").alias("field"), F.col("latency_ms").cast("string").alias("value")),
    )
    return overview.select(F.col("day").alias("hash_key"), F.inline(fields))


def hourly_failure_rows(failures: DataFrame) -> DataFrame:
    """``hourly_province_failures`` rows as ``(hour, province, failures)`` hash fields."""
    return failures.select(
        F.col("hour").alias("hash_key"),
        F.col("province").alias("field"),
        F.col("failures").cast("string").alias("value"),
    )


def counter_rows(named_facts: DataFrame) -> DataFrame:
    """Day and hour-province counters of named facts as hash fields, from one pass over the facts.

    Facts are first added up per hour and province; day fields are sums of those.
    """
    groups = hourly_province_totals(named_facts)
    fields = {"total": "total", MONEY_FIELD: "money", "success": "success", "time": "latency_ms"}
    day = F.substring("hour", 1, DAY_KEY_LENGTH)
    entries = [(day, F.lit(field), F.col(column)) for field, column in fields.items()]
    entries.append((F.col("hour"), F.col("province"), F.col("total") - F.col("success")))
    amounts = groups.select(F.inline(F.array(*[
        F.struct(key.alias("hash_key"), field.alias("field"), amount.cast("decimal(28,2)").alias("amount"))
        for key, field, amount in entries
    ])))
    return _summed(amounts)


def running_counters(named_facts: DataFrame) -> DataFrame:
    """Measures per day (``province`` is null) and per hour and province, in one aggregation that a stream can keep."""
    keys = F.array(
        F.struct(F.col("day").alias("hash_key"), F.lit(None).cast("string").alias("province")),
        F.struct(F.col("hour").alias("hash_key"), F.col("province").alias("province")),
    )
    measures = named_facts.select(F.inline(keys), "is_success", "fee", "latency_ms")
    return measures.groupBy("hash_key", "province").agg(
        F.count("*").alias("total"), F.count_if("is_success").alias("success"), F.sum("fee").alias("money"), F.sum("latency_ms").alias("latency_ms")
    )


def running_counter_rows(totals: DataFrame) -> DataFrame:
    """Rows of ``running_counters`` as hash fields: four for a day, the failures for an hour and province."""
    days = totals.where("province is null").withColumnRenamed("hash_key", "day")
    hours = totals.where("province is not null").select(F.col("hash_key").alias("hour"), "province", (F.col("total") - F.col("success")).alias("failures"))
    return daily_counter_rows(days).unionByName(hourly_failure_rows(hours))


def _is_money() -> Column:
    return (F.col("field") == F.lit(MONEY_FIELD)) & (F.length("hash_key") == DAY_KEY_LENGTH)


def _summed(amounts: DataFrame, keep: Column | None = None) -> DataFrame:
    """Amounts added up per field, as text; ``keep`` is an aggregate that chooses fields."""
    summed = amounts.groupBy("hash_key", "field").agg(
        F.sum("amount").alias("amount"), (F.lit(True) if keep is None else keep).alias("_keep")
    ).where("_keep")
    whole = F.col("amount").cast("decimal(38,0)").cast("bigint").cast("string")
    money = F.col("amount").cast("decimal(38,2)").cast("string")
    return summed.select("hash_key", "field", F.when(_is_money(), money).otherwise(whole).alias("value"))


def merge_counters(existing: DataFrame, new: DataFrame, changed_only: bool = False) -> DataFrame:
    """Add new counter values to existing ones, as the store's increments would.

    Keys and fields match exactly as text. Money is an exact decimal sum,
    each side rounded half-up to two decimals first; every other field is an
    integer. A side without the field counts as 0, so existing fields with no
    new value keep their value (reformatted); ``changed_only`` leaves them out.
    """
    is_money = _is_money()

    def amounts(df: DataFrame) -> DataFrame:
        # Half-up rounding to two decimals depends on the third one only; casting longer fractions would round twice.
        plain = F.when(is_money, F.regexp_replace("value", r"(\.[0-9]{3})[0-9]+\z", "$1")).otherwise(F.col("value"))
        value = plain.try_cast(_WIDE)
        return df.select(
            "hash_key",
            "field",
            F.when(is_money, F.round(value, 2)).otherwise(value).alias("amount"),
        )

    both = amounts(existing).withColumn("_new", F.lit(False)).unionByName(amounts(new).withColumn("_new", F.lit(True)))
    return _summed(both, F.max("_new") if changed_only else None)
