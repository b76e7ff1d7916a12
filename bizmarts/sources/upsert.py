"""Tables kept current by merging batches of versioned rows, one winning row per key.

Every merge writes its batch into a new folder and changes no existing file.
Spark marks a folder complete in one step, at the end of the write, and readers
use complete folders only.  They keep the winning row per key over all of them,
so a job that stops at any point can simply be run again: rows stored twice
make no difference.  ``compact`` now and then writes the winners into one new
folder, which then stands for all earlier ones.  Those stay on disk until a
retention job removes them.

One writer per table at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.operators.latest import latest_row_per_key

BATCH = "_batch"


@dataclass(frozen=True)
class MergedTable:
    """The table ``name`` in the warehouse.

    The greatest row by ``order_by`` (then by the remaining columns, NULL
    smallest) wins its key.  Without ``order_by`` the newest batch wins.
    """

    name: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...] = ()

    def _folders(self, spark: SparkSession) -> tuple[list[str], int]:
        """The complete folders to read, and the greatest number any folder has."""
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{self.name.lower()}"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(f.getPath().getName() for f in files.listStatus(path(root))) if files.exists(path(root)) else []
        kinds = [(int(number), kind) for kind, _, number in (n.partition("-") for n in names) if number.isdigit()]
        complete = [(n, k) for n, k in sorted(kinds) if files.exists(path(f"{root}/{k}-{n:09d}/_SUCCESS"))]
        start = max((n for n, kind in complete if kind == "merged"), default=-1)
        read = [(n, k) for n, k in complete if n > start or (n == start and k == "merged")]
        return [f"{root}/{k}-{n:09d}" for n, k in read], max((n for n, _ in kinds), default=-1)

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        root = f"{rows.sparkSession.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{self.name.lower()}"
        rows.withColumn(BATCH, F.lit(number).cast("bigint")).write.parquet(f"{root}/{kind}-{number:09d}")

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._folders(spark)[0])

    def merge(self, batch: DataFrame) -> None:
        """Add a batch; applying it twice, or ordered batches in any order, gives the same table."""
        _, last = self._folders(batch.sparkSession)
        self._write(latest_row_per_key(batch, self.keys, self.order_by), "batch", last + 1)

    def versions(self, spark: SparkSession) -> DataFrame:
        """All rows stored since the last ``compact``, winners or not."""
        return spark.read.parquet(*self._folders(spark)[0]).drop(BATCH)

    def read(self, spark: SparkSession) -> DataFrame:
        """The winning row of each key."""
        folders, _ = self._folders(spark)
        rows = spark.read.parquet(*folders)
        if len(folders) == 1:
            return rows.drop(BATCH)
        if self.order_by:
            return latest_row_per_key(rows.drop(BATCH), self.keys, self.order_by)
        return latest_row_per_key(rows, self.keys, [BATCH]).drop(BATCH)

    def compact(self, spark: SparkSession, after: int = 16) -> None:
        """Write the winners into one folder once more than ``after`` folders have to be read."""
        folders, last = self._folders(spark)
        if len(folders) > after:
            self._write(self.read(spark), "merged", last + 1)
