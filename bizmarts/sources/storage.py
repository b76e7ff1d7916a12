"""Shared storage locations for reliable checkpoints and streaming progress.

Lineage checkpoints go to the directory the cluster names in
``spark.checkpoint.dir``.  When that is unset, a ``_checkpoints`` folder under
the session's warehouse directory is used, since tables already live there and
every executor can reach it.  Nothing is ever written to an executor's local
disk.
"""

from __future__ import annotations

import gc
import hashlib
import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared directory for checkpoints, set on the SparkContext if it was not yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def free_finished_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished passes.

    It deletes them once the driver's memory is collected, which a driver with
    much memory seldom does by itself, while every pass leaves more files.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def state_location(spark: SparkSession, name: str) -> str:
    """The progress log (offsets and commits) of the streaming query ``name``.

    It sits in the warehouse beside the tables the query writes, so the log and
    the tables it describes are always found together: a restart resumes
    exactly where the written tables stand.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/_stream_progress/{name}"


def run_name(job: str, tables_dir: str) -> str:
    """A stable table and state name for one job over one input folder.

    Rerunning a job over the same input resumes its own state and tables;
    another input folder gets its own, so results never mix.
    """
    where = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(where.encode()).hexdigest()[:10]
    return f"{job}_{digest}"


def path_is_file(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a single file, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path) and fs.getFileStatus(path).isFile())
