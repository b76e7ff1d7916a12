"""Benchmark passages in documents, also with other numbers, names or units.

Words become templates: numbers, units after a number and names are replaced by
typed placeholders.  Windows of five template words of every document are
joined with those of the benchmark's items by their hash.  Matching windows
that lie on one alignment of item and document must use each of the item's
numbers, names and units in one way: the same value in the item is the same
value in the document.  Windows whose values are all the item's own always count.
If a value is used in several ways, its other windows don't; if the item's own
isn't among those ways, it is another text, and no changed window counts.  An item counts as leaked if at least half of its
different windows are found that way.

A name is a capitalised word after a lower-case one, which also holds for German
nouns; both sides are read alike, so they still match.

Edge cases: a null or empty text matches nothing.  An item with fewer than five
words has its whole sequence as its only window, which only a document that
consists of the same words can match.  Rows with the same id count as one document; a row with a null id is
compared too, and reported under a null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW, COVERAGE = 5, 0.5
#: Units of measure and money, as they follow a number.
UNITS = (
    "percent|dollars?|euros?|cents?|pounds?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
    "mm|cm|km|meters?|metres?|miles?|feet|inch(?:es)?|mg|kg|grams?|ml|liters?|litres?|mph|kmh|degrees?"
)
#: Characters that stand before a value and give its type; texts hold them only as separators.
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"


#: What separates words: ASCII and Latin-1 signs, and general punctuation.
BREAKS = r"[\x00\x04-/:-@\[-`{-\xbf\u2000-\u206f]+"


def template_text(text: Column) -> Column:
    """A text in lower case; a number, name or unit has its type's character in front."""
    plain = F.regexp_replace(text, "[\x01-\x03]", " ")
    named = F.regexp_replace(plain, r" (?<=[\p{Ll},;] )(?=\p{Lu})", " " + NAME)
    measured = F.regexp_replace(named, rf"(?i)([0-9] ?)(?=(?:{UNITS})\b)", "$1" + UNIT)
    return F.lower(F.regexp_replace(measured, "[0-9]+", NUMBER + "$0"))


def _windows(rows: DataFrame, text: str, id_name: str, place: str, slots: str) -> DataFrame:
    """Every window of a text: its hash, place and the values (type and value) it holds."""
    typed = lambda w: w < " "
    told = rows.select(F.col(id_name), template_text(F.col(text)).alias("told"))
    words = told.select(id_name, F.array_remove(F.split("told", BREAKS), "").alias("words"), F.col("told").rlike("[\x01-\x03]").alias("filled"))
    shape = F.when(F.col("filled"), F.transform("words", lambda w: F.when(typed(w), F.substring(w, 1, 1)).otherwise(w))).otherwise(F.col("words"))
    words = words.select(id_name, "words", shape.alias("shape"), "filled")
    last = F.greatest(F.size("words") - WINDOW + 1, F.lit(1))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), last))
    values = lambda i: F.when(F.col("filled"), F.filter(F.slice("words", i, WINDOW), typed))
    window = F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice("shape", i, WINDOW)).alias("hash"), i.alias(place), values(i).alias(slots)))
    # explode() would make Spark compute all windows twice, to filter out texts that have none.
    return words.select(id_name, F.explode_outer(window).alias("w")).select(id_name, "w.*").where("hash is not null")


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` for every benchmark item that a document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    """
    items = _windows(benchmark, "text", "item_id", "item_at", "item_values")
    sizes = items.groupBy("item_id").agg(F.count_distinct("hash").alias("windows"))
    met = _windows(docs.select("doc_id", "text"), "text", "doc_id", "doc_at", "doc_values").join(items, "hash")
    none = F.array().cast("array<string>")
    pairs = F.zip_with(F.coalesce("item_values", none), F.coalesce("doc_values", none), lambda i, d: F.struct(i.alias("item"), d.alias("doc")))
    aligned = met.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("hash", pairs.alias("values"))).alias("found")
    )
    used = aligned.withColumn("pairs", F.array_distinct(F.flatten("found.values"))).withColumn("used", F.col("pairs.item"))
    several = F.filter("used", lambda v: F.size(F.filter("used", lambda w: w == v)) > 1)
    same = lambda w: F.forall(w["values"], lambda v: v["item"] == v["doc"])
    one_way = lambda w: ~F.col("other") & ~F.exists(w["values"], lambda v: F.array_contains("several", v["item"]))
    other = F.exists("several", lambda v: ~F.array_contains("pairs", F.struct(v.alias("item"), v.alias("doc"))))
    fitting = F.transform(F.filter("found", lambda w: same(w) | one_way(w)), lambda w: w["hash"])
    counted = used.withColumn("several", several).withColumn("other", other).select("doc_id", "item_id", fitting.alias("fitting")).where(F.size("fitting") > 0)
    whole = counted.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_set("fitting")))).alias("n"))
    share = F.col("n") / F.col("windows")
    return whole.join(sizes, "item_id").where(share >= coverage).select("doc_id", "item_id", share.alias("coverage"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
