"""The province dimension and the lookup that names each fact's province.

The dimension file has one ``<code> <name>`` per line. A line is split at
every single ASCII space; the first piece is the code, the second the name,
and further pieces are ignored. Lines without a non-empty second piece are
skipped (blank lines, a code alone, a tab instead of a space). When a code
is on several kept lines, the line with the greatest line number wins.
Codes and names are kept exactly as written.

The lookup is an exact text match on the code. Reports group by the name,
so codes that share a name merge. Unknown, empty and absent codes get a
default name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.timekeys import MINUTE_DIGITS, instant_from_prefix
from topuplens.operators.as_of import value_as_of

# Name given to facts whose code is unknown, empty or absent ("unknown").
UNKNOWN_PROVINCE = "未知"

# The dimension is broadcast to every task when it has at most this many
# codes; beyond that the lookup becomes a shuffle join, with AQE splitting
# skewed codes.
MAX_BROADCAST_CODES = 100_000


def kept_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """The usable lines of the province file: number, code and name."""
    pieces = F.split(F.col(line_col), " ", -1)
    return (
        lines.select(
            F.col(line_no_col).alias("line_no"),
            F.get(pieces, 0).alias("province_code"),
            F.get(pieces, 1).alias("province"),
        )
        .where(F.col("province").isNotNull() & (F.col("province") != ""))
    )


def province_dimension(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """One ``(province_code, province)`` per code; the last kept line wins."""
    return kept_lines(lines, line_col, line_no_col).groupBy("province_code").agg(
        F.max_by("province", "line_no").alias("province")
    )


def province_code_conflicts(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Codes defined on two or more kept lines, with the number of lines and the winning name."""
    return (
        kept_lines(lines, line_col, line_no_col)
        .groupBy("province_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max_by("province", "line_no").alias("province"),
        )
        .where(F.col("lines") >= 2)
    )


def sized_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast when it provably has at most ``max_rows`` rows.

    The row count is checked with a job on the (small) input; above the
    bound the frame is returned unmarked and Spark plans a shuffle join.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def attach_province(
    facts: DataFrame,
    dimension: DataFrame,
    code_col: str = "province_code",
    default: str = UNKNOWN_PROVINCE,
    max_broadcast_codes: int = MAX_BROADCAST_CODES,
) -> DataFrame:
    """Add ``province``: the dimension name of the fact's code, else ``default``.

    A left join on exact code text, so every fact is kept exactly once (the
    dimension has one row per code). Empty codes never match.
    """
    dim = sized_broadcast(
        dimension.select(
            F.col("province_code").alias("_dim_code"),
            F.col("province").alias("_dim_province"),
        ),
        max_broadcast_codes,
    )
    code = F.col(code_col)
    joined = facts.join(
        dim,
        (code == F.col("_dim_code")) & (code != F.lit("")),
        "left",
    )
    return joined.withColumn(
        "province", F.coalesce(F.col("_dim_province"), F.lit(default))
    ).drop("_dim_code", "_dim_province")


def attach_province_at_request(facts: DataFrame, history: DataFrame, default: str = UNKNOWN_PROVINCE) -> DataFrame:
    """Add ``province``: the name that the fact's code had in the minute of its request, else ``default``.

    ``history`` holds the dated changes ``(province_code, since, province, turn)``; of changes at one instant, the one
    with the greatest ``turn`` holds.
    """
    timed = facts.withColumn("_requested", instant_from_prefix("request_id", MINUTE_DIGITS))
    named = value_as_of(timed, history, key="province_code", at="_requested", since="since", value="province", turn=F.col("turn"))
    return named.withColumn("province", F.coalesce("province", F.lit(default))).drop("_requested")


def unknown_province_codes(facts: DataFrame, dimension: DataFrame, code_col: str = "province_code") -> DataFrame:
    """Codes of facts that match no dimension code, with the number of facts for each.

    Null counts as one code. Pre-aggregating per code first keeps the join
    input to one row per distinct code.
    """
    per_code = facts.groupBy(F.col(code_col).alias("province_code")).agg(
        F.count(F.lit(1)).alias("records")
    )
    dim = sized_broadcast(dimension.select(F.col("province_code").alias("_dim_code")), MAX_BROADCAST_CODES)
    return per_code.join(dim, F.col("province_code") == F.col("_dim_code"), "left_anti")
