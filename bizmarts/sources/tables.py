"""Table reads: explicit schemas, column checks before any data is read.

``load_table`` reads only the Parquet footer to check the declared columns, then
builds a scan with the declared schema and only the requested columns, so the
scan's ``ReadSchema`` holds just those columns and filters reach Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bizmarts.sources.schemas import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A required column is missing from a table or has another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(
    table: str,
    actual: T.StructType,
    required: Iterable[str],
    declared: T.StructType | None = None,
) -> None:
    """Fail naming the table and column when a required column is absent or mistyped."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields} if declared is not None else {}
    for column in required:
        if column.lower() not in have:
            raise SchemaMismatchError(f"table {table}: required column {column} is missing")
        expected = want.get(column)
        if expected is not None and have[column.lower()] != expected:
            raise SchemaMismatchError(
                f"table {table}: column {column} has type "
                f"{have[column.lower()].simpleString()}, expected {expected.simpleString()}"
            )


def require_columns(df: DataFrame, table: str, required: Iterable[str]) -> DataFrame:
    """Check a DataFrame's schema (no data is read) and return it unchanged."""
    check_columns(table, df.schema, required)
    return df


def load_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one raw table by its declared schema, keeping ``columns`` (default all).

    The file's own schema (footer only) is checked first, so a missing or
    mistyped column fails before any row is read.
    """
    declared = TABLE_SCHEMAS[name]
    wanted = list(columns) if columns is not None else declared.fieldNames()
    path = table_path(tables_dir, name)
    file_schema = spark.read.parquet(path).schema
    check_columns(name, file_schema, wanted, declared)
    return spark.read.schema(declared).parquet(path).select(*wanted)


def load_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in names}
