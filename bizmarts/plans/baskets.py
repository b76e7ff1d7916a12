"""Reports on what customers buy together and one after the other."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.operators.joins import hashed, tasks_for
from bizmarts.plans.orders import ORDER_COLUMNS, current_orders_model
from bizmarts.sources import load_table
from bizmarts.sources.storage import checkpoint_root

#: Products of one basket that are paired in one place; larger baskets are cut into parts.
BASKET_PART = 500


def products_bought_together(items: DataFrame, min_orders: int = 5, part_size: int = BASKET_PART) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with confidence and lift.

    ``confidence`` is the share of the product's orders that also hold the other
    one, and ``lift`` how many times that is above the other's share of all orders.

    Products in fewer than ``min_orders`` orders cannot be in such a pair, so they
    are dropped before anything is paired.  Each pair is counted once, and only the
    result holds it in both directions.  A basket of more
    than ``part_size`` products is cut into parts, and every two parts meet in
    a place of their own, so that one huge order does not hold up a task.

    Baskets and pairs are dealt out to as many tasks as the number of lines asks for
    before they are grouped, so no task keeps ever more of them as the table grows.
    Joins by product only let the rows pass, however many orders hold the same one.
    """
    tasks = tasks_for(items)
    lines = items.where((F.col("quantity") > 0) & F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "product_id")
    baskets = lines.repartition(tasks, "order_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets")).where(F.col("_baskets") >= min_orders)
    frequent = baskets.join(hashed(sold.select("product_id")), "product_id", "left_semi").repartition(tasks, "order_id")
    parts = frequent.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("_parts"), F.count(F.lit(1)).alias("_size"))
    dealt = frequent.join(parts.where("_size > 1"), "order_id").select(
        "order_id", "product_id", "_parts", F.pmod(F.xxhash64("product_id"), "_parts").cast("int").alias("_part")
    )
    every = F.sequence(F.lit(0), F.col("_parts") - 1)
    place = ["order_id", "_left", "_right"]
    left = dealt.select("order_id", "product_id", F.col("_part").alias("_left"), F.explode(every).alias("_right"))
    right = dealt.select("order_id", F.col("product_id").alias("other_product_id"), F.col("_part").alias("_right"), F.explode(every).alias("_left"))
    together = (
        left.repartition(tasks, *place)
        .join(right.repartition(tasks, *place), place)
        .where(F.col("product_id") < F.col("other_product_id"))
        .select("product_id", "other_product_id")
        .repartition(tasks, "product_id", "other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    turned = F.explode(F.array(F.struct("product_id", "other_product_id"), F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"))))
    both = together.select(turned.alias("_pair"), "orders_together").select("_pair.*", "orders_together")
    others = sold.select(F.col("product_id").alias("other_product_id"), F.col("_baskets").alias("_other_baskets"))
    baskets_in_all = baskets.agg(F.count_distinct("order_id").alias("_all"))
    joined = both.join(hashed(sold), "product_id").join(hashed(others), "other_product_id").crossJoin(F.broadcast(baskets_in_all))
    return joined.select(
        "product_id",
        "other_product_id",
        "orders_together",
        (F.col("orders_together") / F.col("_baskets")).alias("confidence"),
        (F.col("orders_together").cast("double") * F.col("_all") / (F.col("_baskets").cast("double") * F.col("_other_baskets"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE quantity > 0 AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS other_product_id, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT t.product_id, t.other_product_id, t.orders_together, t.orders_together / n.baskets AS confidence,
       CAST(t.orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(n.baskets AS DOUBLE) * m.baskets) AS lift
FROM t JOIN n ON n.product_id = t.product_id JOIN n m ON m.product_id = t.other_product_id
"""


def purchase_sequences(orders: DataFrame, items: DataFrame, products: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Sequences of two or more product categories that at least ``min_share`` of the buying customers follow.

    A customer follows a sequence who bought its categories in this order, each on
    a later day than the one before; other purchases may lie between.  A customer's
    history is reduced to the categories of each day before it is put together, so
    it stays within the calendar however much was ordered.  Spark's ``PrefixSpan``
    finds the sequences.  It also looks at categories bought on one day, which are
    left out here.
    """
    dated = current_orders_model(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    bought = (
        items.where(F.col("quantity") > 0)
        .select("order_id", "product_id")
        .join(hashed(products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")), "product_id")
        .join(dated.select("order_id", "customer_id", "order_date"), "order_id")
    )
    days = bought.groupBy("customer_id", "order_date").agg(F.collect_set("category_id").alias("_categories"))
    checkpoint_root(orders.sparkSession)
    history = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("order_date", "_categories"))).alias("_days")).select("_days._categories").checkpoint()
    customers = history.count()
    needed = math.ceil(Fraction(str(min_share)) * customers)
    if not customers:
        return orders.sparkSession.createDataFrame([], "category_path string, steps int, customers bigint, share double")
    # Half a customer less than needed, so that rounding of the share cannot lose a sequence.
    miner = PrefixSpan(minSupport=max(needed - 0.5, 0.5) / customers, maxPatternLength=2**31 - 1, sequenceCol="_categories")
    found = miner.findFrequentSequentialPatterns(history)
    return found.where((F.size("sequence") >= 2) & F.forall("sequence", lambda step: F.size(step) == 1) & (F.col("freq") >= needed)).select(
        F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("category_path"),
        F.size("sequence").alias("steps"),
        F.col("freq").alias("customers"),
        (F.col("freq") / customers).alias("share"),
    )


def products_bought_together_job(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    return products_bought_together(load_table(spark, tables_dir, "order_items", ["order_id", "product_id", "quantity"]), min_orders)


def purchase_sequences_job(spark: SparkSession, tables_dir: str, min_share: float = 0.25) -> DataFrame:
    return purchase_sequences(
        load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS),
        load_table(spark, tables_dir, "order_items", ["order_id", "product_id", "quantity"]),
        load_table(spark, tables_dir, "products", ["product_id", "category_id"]),
        min_share,
    )
