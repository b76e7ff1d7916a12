"""bizmarts: workforce, sales, customer, inventory and project-budget reports on Spark.

Every report is a function from DataFrames to a DataFrame, built from Spark's
built-in expressions so Catalyst can push filters to the scan, prune columns and
plan joins and aggregations for the cluster.  Thin ``*_job(spark, tables_dir)``
wrappers read the raw Parquet tables and run one report each.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
