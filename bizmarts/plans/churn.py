"""Every customer's risk of placing no order for a while, learned from how customers ordered before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions.dates import AsOf, as_of_column, utc_midnight
from bizmarts.plans.orders import ORDER_COLUMNS
from bizmarts.sources import load_table
from bizmarts.sources.storage import checkpoint_root

FEATURES = ["orders_log", "silence_log", "rate_log", "recent_log", "last_year_log"]


def ordering_history(orders: DataFrame, as_of: AsOf, horizon_days: int, past: int) -> DataFrame:
    """How each customer had ordered at ``as_of`` and at ``past`` earlier dates, each ``horizon_days`` before the next.

    At each date only order versions recorded before it count, so an earlier date
    knows no more than was known then.  Each version counts from when it was recorded until the
    next one of its order was, so an order is one narrow row for most of the work.  ``lapsed`` is 1 where no order is dated in the
    ``horizon_days`` from an earlier date on, and NULL at ``as_of`` itself.
    """
    today = as_of_column(as_of)
    dates = [F.date_sub(today, horizon_days * back) for back in range(past + 1)]
    known = orders.where(F.col("updated_at") < utc_midnight(today))
    in_turn = Window.partitionBy("order_id").orderBy("updated_at", "status", "region_id", "customer_id", "order_date")
    versions = known.select("customer_id", "order_date", "updated_at", F.lead("updated_at").over(in_turn).alias("_replaced_at"))

    def counts_at(date: Column) -> Column:
        return (F.col("updated_at") < utc_midnight(date)) & (F.col("_replaced_at").isNull() | (F.col("_replaced_at") >= utc_midnight(date)))

    at_dates = F.array_compact(F.array(*[F.when(counts_at(d), F.struct(F.lit(back).alias("back"), d.alias("date"))) for back, d in enumerate(dates)]))
    placed = versions.select("customer_id", "order_date", F.explode(at_dates).alias("s")).select("s.back", "s.date", "customer_id", "order_date")
    before = placed.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.col("date")))
    age = F.datediff("date", "order_date")
    figures = before.groupBy("back", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(age).alias("days_since_last_order"),
        F.max(age).alias("_first"),
        F.count_if(age <= horizon_days).alias("_recent"),
        F.count_if(age <= 365).alias("_year"),
    )
    # What came after an earlier date is judged by what is known today.
    now = versions.where(F.col("_replaced_at").isNull()).select("customer_id", F.floor(F.datediff(F.date_sub(today, 1), "order_date") / horizon_days).alias("back"))
    came = now.where(F.col("back").between(0, past - 1)).select((F.col("back") + 1).cast("int").alias("back"), "customer_id", F.lit(0.0).alias("_came")).distinct()
    return figures.join(came, ["back", "customer_id"], "left").select(
        "back",
        "customer_id",
        "orders",
        "days_since_last_order",
        F.log1p("orders").alias("orders_log"),
        F.log1p("days_since_last_order").alias("silence_log"),
        F.log(F.col("orders") / (F.col("_first") + horizon_days)).alias("rate_log"),
        F.log1p("_recent").alias("recent_log"),
        F.log1p("_year").alias("last_year_log"),
        F.when(F.col("back") > 0, F.coalesce("_came", F.lit(1.0))).alias("lapsed"),
    )


def customer_churn_risk(orders: DataFrame, as_of: AsOf = None, horizon_days: int = 90, past: int = 4) -> DataFrame:
    """Per customer the chance, ``churn_risk``, that no order is dated in the ``horizon_days`` from ``as_of`` on.

    A logistic regression learns it from the customers at ``past`` earlier dates,
    whose following ``horizon_days`` are over.  While all of them came back, or
    none did, there is nothing to learn, and the risk only grows with the days since the last order.
    """
    checkpoint_root(orders.sparkSession)
    history = ordering_history(orders, as_of, horizon_days, past).checkpoint()
    seen, today = history.where("back > 0"), history.where("back = 0")
    if seen.select("lapsed").distinct().count() < 2:
        days = F.col("days_since_last_order")
        return today.select("customer_id", "orders", "days_since_last_order", (days / (days + horizon_days)).alias("churn_risk"))
    learner = LogisticRegression(featuresCol="_features", labelCol="lapsed", probabilityCol="_p", maxIter=50, regParam=0.001)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"), learner]).fit(seen)
    return model.transform(today).select("customer_id", "orders", "days_since_last_order", vector_to_array("_p")[1].alias("churn_risk"))


def customer_churn_risk_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None, horizon_days: int = 90) -> DataFrame:
    return customer_churn_risk(load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS), as_of, horizon_days)
