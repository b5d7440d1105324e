"""Shared plumbing of the jobs: run folders, table writes and one-row reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from eventide.operators.common import broadcast_if_small, top_k_per_group
from eventide.session import output_root

__all__ = ["Run", "broadcast_if_small", "committed", "one_row", "subfolders", "top_k_per_group"]


class Run:
    """The output folders of one job run."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = output_root(spark, job, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return it read back.

        Reading back cuts the lineage: later steps and the caller reuse the
        written result instead of recomputing the plan. An existing table is
        never replaced: a run writes only into folders it creates.
        """
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write completed (it has a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sorted names of the folders in ``root`` that start with ``prefix``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def one_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A one-row DataFrame of scalar expressions (typically scalar subqueries)."""
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])
