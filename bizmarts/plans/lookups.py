"""Views of ``lookup_codes`` by kind: regions, categories and departments.

``lookup_codes`` is a fixed list of codes (under a hundred rows, independent of
data volume), so joins against these views are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kind(codes: DataFrame, kind: str) -> DataFrame:
    return codes.where(F.col("code_kind") == F.lit(kind))


def regions(codes: DataFrame) -> DataFrame:
    return F.broadcast(
        _kind(codes, "region").select(F.col("code_id").alias("region_id"), F.col("code_name").alias("region_name"))
    )


def categories(codes: DataFrame) -> DataFrame:
    return F.broadcast(
        _kind(codes, "category").select(F.col("code_id").alias("category_id"), F.col("code_name").alias("category_name"))
    )


def departments(codes: DataFrame) -> DataFrame:
    return F.broadcast(
        _kind(codes, "department").select(
            F.col("code_id").alias("department_id"),
            F.col("code_name").alias("department_name"),
            F.col("location"),
        )
    )
