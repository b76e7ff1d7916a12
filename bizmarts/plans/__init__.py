"""Report plans: each is a function from DataFrames to a DataFrame, plus a
``*_job(spark, tables_dir, ...)`` wrapper that reads the raw tables."""
