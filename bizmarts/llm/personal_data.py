"""Personal data in texts: pattern, checksum and context, all in Spark's own functions.

Patterns propose spans.  Checks confirm them: Luhn for card numbers, mod-97 for
bank account numbers, value ranges for addresses, digit counts for phones.  A
confirmed span has a score, which context words nearby raise, and counts from
0.5 on: a social security number needs such words, the other kinds do not.

Patterns never try a position inside a run they have already read, so their time
stays in proportion to the text even for a run of many thousand characters.

Edge cases: a null text counts as empty; it has no spans and stays null when masked.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters on either side of a span in which context words count, and the score from which a span counts.
REACH, LEAST_SCORE = 40, 0.5


class Kind(NamedTuple):
    name: str
    pattern: str
    possible: str  # only texts with a match of this are searched
    check: Callable[[Column], Column]
    score: float = 0.9
    context: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _remainder_97(match: Column) -> Column:
    """An account number's check: country and check digits last, letters as 10 to 35, modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    value = lambda r, c: F.when(c == "", r).when(c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(turned, ""), F.lit(0), value)


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:[.]|$)){4}$"),
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]", lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(10, 15)),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", "[A-Z]{2}[0-9]{2}", lambda m: _remainder_97(m) == 1, 0.6, "(?i)iban|account|bank"),
    Kind("secret", r"(?i)\b(?:password|passwd|token|secret|api_key) ?[=:] ?[\"']?[^\s\"',;|]{8,}+", "[=:]", lambda m: F.lit(True), 0.7),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "-[0-9]{2}-", lambda m: ~m.rlike("^(?:000|666|9)"), 0.3, "(?i)ssn|social security"),
]
#: The kinds whose spans stand by themselves, whatever is found besides.
BASE_KINDS = [k.name for k in KINDS[:4]]
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _found(text: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind.  Gaps and matches alternate, so their running lengths give positions."""
    gaps = F.split(text, kind.pattern)
    matches = F.concat(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.array(F.lit("")))

    def step(state: Column, both: Column) -> Column:
        start = state["at"] + F.length(both["gap"])
        end = start + F.length(both["match"])
        score = F.lit(kind.score)
        if kind.context:
            near = F.substring(text, F.greatest(start - REACH, F.lit(0)) + 1, end - start + 2 * REACH)
            score = score + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), score.alias("score"))
        good = (both["match"] != "") & kind.check(both["match"]) & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).cast(SPAN).alias("found"))

    none = F.array().cast(SPAN)
    pairs = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(kind.possible), found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: start, end (exclusive, in characters), kind and score, in order of start.

    A column of that name is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return docs.withColumn("spans", F.array_sort(F.concat(*[_found(whole, i, k) for i, k in enumerate(KINDS)])))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[email]``."""
    # The input's columns stand aside in one struct, whatever their names are.
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("body")), "body")
    body = F.col("body")

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(body, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        new = F.concat(state["out"], gap, F.lit("["), x["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(x["end"] > state["at"], new).otherwise(state["out"]).alias("out"))

    done = lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body)))
    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, done)
    new = F.when(F.size("spans") > 0, masked).otherwise(body)
    return found.select(*[(new if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many mail and network addresses, card and phone numbers it holds, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    count = lambda i: F.size(F.filter("spans", lambda x: x["rank"] == i)).cast("bigint")
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_KINDS))
    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
