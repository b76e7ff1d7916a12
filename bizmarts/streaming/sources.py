"""Reading a raw table as a file stream with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizmarts.sources.schemas import TABLE_SCHEMAS
from bizmarts.sources.storage import path_is_file, state_location
from bizmarts.sources.tables import check_columns, table_path


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over table ``name``: new files are picked up as they land.

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as one file is streamed from its parent folder filtered to
    that file name.
    """
    declared = TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    check_columns(name, spark.read.parquet(path).schema, columns or declared.fieldNames(), declared)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_file(spark, path):
        folder, _, file_name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
        df = reader.parquet(folder)
    else:
        df = reader.parquet(path)
    return df.select(*(columns or declared.fieldNames()))


def progress_dir(spark: SparkSession, name: str) -> str:
    return state_location(spark, name)
