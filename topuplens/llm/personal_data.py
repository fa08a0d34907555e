"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is a built-in column expression. The pieces between matches give
each match's position, so no text leaves the scan: only matches are exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Kinds in output order, each with its pattern. Possessive repeats and look-behinds keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))[A-Z]{2}[0-9]{2}",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Kinds whose pattern looks ahead: it takes this many characters and proposes its group, so a proposal hides none that starts within it.
TAKEN = {"iban": 4}
#: Characters of an account number by country, as registered under ISO 13616. Others may have any length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
LONGEST_IBAN = 34
#: Quick tests that every text with a match passes.
HINTS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
#: Words near a span that make its kind likelier, and words that make any kind less likely.
CONTEXT = {
    "email": "e-?mail|mail|contact|write",
    "ip": r"ip|address|host|server|login",
    "card": "card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|bank|account|konto|compte|cuenta",
    "national_id": r"ssn|social\s+security|tax\s+id|national\s+id",
}
AGAINST = r"version|order\s+no|part\s+no|isbn|example|invoice"
START = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
NEAR = 40
LEAST_SCORE = 0.5
#: Kinds that stay whatever their score is.
ALWAYS = ("email", "ip", "card", "phone")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the ISO 7064 check (remainder 1 modulo 97)."""
    bare = F.regexp_replace(account, " ", "")
    moved = F.split(F.concat(F.substring(bare, 5, 64), F.substring(bare, 1, 4)), "")
    step = lambda a, c: F.when(c == "", a).when(c <= "9", (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(moved, F.lit(0), step) == 1


def account_number(span: Column) -> Column:
    """The account number at the start of a span that may run on into the next words; null if there is none."""
    words = F.split(span, " ")
    starts = F.transform(words, lambda _, i: F.array_join(F.slice(words, 1, i + 1), " "))
    size = lambda s: F.length(F.regexp_replace(s, " ", ""))
    due = F.lit(None).cast("int")
    for length, countries in IBAN_LENGTHS.items():
        due = F.when(F.substring(span, 1, 2).isin(countries.split()), length).otherwise(due)
    fitting = F.filter(starts, lambda s: (size(s) == F.coalesce(due, size(s))) & (size(s) >= 15) & mod97(s))
    return F.get(F.reverse(fitting), F.lit(0))


def _pieces(text: Column, kind: int, name: str) -> Column:
    """Gap before each match, the match, and the text around the gap; a last piece has no match."""
    pattern, ahead = PATTERNS[name], name in TAKEN
    cut = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(int(ahead))).alias("hit"))
    made = F.transform(cut, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("no"), F.length(x["gap"]).alias("gap"), x["hit"].alias("hit"),
        F.substring(x["gap"], -NEAR, NEAR).alias("before"), F.substring(x["gap"], 1, NEAR + 2 * LONGEST_IBAN * ahead).alias("head"),
    ))
    found = text.rlike(pattern)
    if name in HINTS:
        found = text.contains(HINTS[name]) & found
    return F.when(found, made).otherwise(F.array().cast("array<struct<kind:int,no:int,gap:int,hit:string,before:string,head:string>>"))


def _confirmed() -> Column:
    """Whether a proposed span passes the checks of its kind."""
    hit, digits = F.col("hit"), F.regexp_replace("hit", "[^0-9]", "")
    count = F.length(digits)
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    checks = {
        "email": F.lit(True),
        "ip": hit.rlike(rf"^{small}(?:\.{small}){{3}}$"),
        "card": F.when(count.between(13, 19), luhn(digits)).otherwise(False),
        "phone": count.between(9, 15),
        "iban": F.lit(True),
        "national_id": ~hit.rlike("^(?:000|666|9)") & ~hit.rlike("-00-|-0000$"),
    }
    out = F.lit(False)
    for kind, name in enumerate(PATTERNS):
        out = F.when(F.col("kind") == kind, checks[name]).otherwise(out)
    return hit.isNotNull() & out


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key and ``spans``, an array of kind, start, end (code points, end exclusive), text and score.

    Spans are ordered by kind, as listed in ``PATTERNS``, then start. Null and empty texts have none. Matches of one
    kind do not overlap; those of different kinds may.
    """
    body = F.col(f"`{text}`")
    pieces = F.concat(*[_pieces(body, i, name) for i, name in enumerate(PATTERNS)])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("id"), body)
    parts = rows.select("row", "id", F.explode_outer(pieces).alias("p")).select("row", "id", "p.*").repartition("row")
    order = W.partitionBy("row", "kind").orderBy("no")
    taken = F.length("hit")
    for kind, name in enumerate(PATTERNS):
        if name in TAKEN:
            taken = F.when(F.col("kind") == kind, TAKEN[name]).otherwise(taken)
    past = F.sum(F.col("gap") + F.coalesce(taken, F.lit(0))).over(order.rowsBetween(W.unboundedPreceding, 0))
    hit = F.when(F.col("kind") == list(PATTERNS).index("iban"), account_number(F.col("hit"))).otherwise(F.col("hit"))
    parts = parts.withColumns({"start": (past - taken).cast("long"), "taken": taken, "next": F.lead("head").over(order), "hit": hit})
    parts = parts.withColumns({"end": F.col("start") + F.length("hit"), "after": F.substring("next", F.length("hit") - F.col("taken") + 1, F.lit(NEAR)), "sound": _confirmed()})
    before = F.max(F.when(F.col("sound"), F.col("end"))).over(order.rowsBetween(W.unboundedPreceding, -1))
    parts = parts.withColumn("apart", F.coalesce(before <= F.col("start"), F.lit(True)))
    score, near = F.lit(0.0), F.lower(F.concat_ws(" ", "before", "after"))
    for kind, name in enumerate(PATTERNS):
        likelier = F.when(near.rlike(rf"\b(?:{CONTEXT[name]})\b"), 0.3).otherwise(0.0)
        score = F.when(F.col("kind") == kind, START[name] + likelier).otherwise(score)
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), score - F.when(near.rlike(rf"\b(?:{AGAINST})\b"), 0.3).otherwise(0.0)))
    names = F.array(*map(F.lit, PATTERNS))
    sure = F.col("kind").isin([i for i, name in enumerate(PATTERNS) if name in ALWAYS]) | (score >= LEAST_SCORE)
    span = F.struct(F.col("kind").alias("no"), F.col("start"), F.col("end"), names[F.col("kind")].alias("kind"), F.col("hit").alias("text"), score.alias("score"))
    found = F.sort_array(F.collect_list(F.when(F.col("sound") & F.col("apart") & sure, span)))
    spans = F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"), s["score"].alias("score")))
    return parts.groupBy("row", "id").agg(spans.alias("spans")).select(F.col("id").alias(key), "spans")
