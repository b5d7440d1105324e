"""Plumbing shared by the streaming jobs: sources, bounded runs and versioned state.

Jobs whose state does not fit Spark's built-in stateful operators (the exact
per-partition event-time clock, per-slot churn state) run their logic in
``foreachBatch`` over static micro-batch DataFrames. Their state lives in
small Parquet tables written once per micro-batch under
``<root>/state/<name>/v=<version>``, where the version is the batch id. A batch
reads the newest version below its own id, so a batch replayed after a failure
recomputes exactly the same outputs and state, and overwriting its own
version and output folders makes the replay idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schemas import RECORD_ID
from eventide.sources.logs import distinct_records, read_log_stream


#: Outputs of micro-batches that are put together in one folder, and again so many of these.
MERGE = 10


def table_stream(spark: SparkSession, folder: str, table: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a log folder, or the table ``<table>.parquet`` in it, from the earliest file.

    A table is one file or a folder of part files; the pattern with one name matches both.
    """
    path = f"{folder.rstrip('/')}/{{{table}}}.parquet" if table else folder
    return read_log_stream(spark, path, max_files_per_trigger)


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Start a query that processes all input available now, then stops.

    Progress is kept in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed micro-batch.
    """
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, folder: str) -> list[float]:
    """Complete versions ``v=<n>`` under ``folder`` (empty when it does not exist).

    Only the newest one can be incomplete: a micro-batch that was stopped is done again before the next.
    """
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    found = sorted(int(name[2:]) / 2 for name in (s.getPath().getName() for s in fs.listStatus(path))
                   if name.startswith("v="))
    if found and not fs.exists(_fs(spark, f"{version_path(folder, found[-1])}/_SUCCESS")[1]):
        found.pop()
    return found


def version_path(folder: str, version: float) -> str:
    """Folder of a version. Versions are counted in halves, which leaves room between batches."""
    return f"{folder}/v={round(2 * version):020d}"


class VersionedTable:
    """A small state table with one immutable version per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def read_before(self, version: float) -> DataFrame:
        """The newest version below ``version``, or an empty table."""
        older = [v for v in versions(self.spark, self.folder) if v < version]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(version_path(self.folder, older[-1]))

    def latest(self) -> DataFrame:
        return self.read_before(float("inf"))

    def write(self, df: DataFrame, version: float) -> DataFrame:
        path = version_path(self.folder, version)
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)


def batch_output(root: str, name: str, version: float) -> str:
    """Folder of one micro-batch's output; rewriting it on replay keeps it exactly-once."""
    return version_path(f"{root}/{name}", version)


def read_outputs(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 before: float = float("inf")) -> DataFrame:
    """Every committed micro-batch output of ``name`` below version ``before``, as one table."""
    paths = output_paths(spark, f"{root}/{name}", before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _merged(folder: str, span: int) -> str:
    return f"{folder}_merged/{span}"


def output_paths(spark: SparkSession, folder: str, before: float = float("inf")) -> list[str]:
    """Folders that hold the outputs below version ``before``, merged ones where there are any."""
    own, merged, span = [v for v in versions(spark, folder) if v < before], {}, MERGE
    while span <= len(own):
        merged[span] = set(versions(spark, _merged(folder, span)))
        span *= MERGE
    paths, done = [], -1.0
    for v in own:
        if v < done:
            continue
        span = max((n for n in merged if v % n == 0 and v + n - 1 < before and v + n - 1 in merged[n]), default=0)
        paths.append(version_path(_merged(folder, span), v + span - 1) if span else version_path(folder, v))
        done = v + span
    return paths


def merge_outputs(spark: SparkSession, root: str, name: str, schema: T.StructType, version: float) -> None:
    """After writing ``version``, put the last 10, 100, 1000 ... outputs together when their number is full.

    So a micro-batch opens a few folders per power of ten, however many came before it. The single
    outputs stay where they are.
    """
    folder, span = f"{root}/{name}", MERGE
    while (version + 1) % span == 0:
        first = version + 1 - span
        known = set(output_paths(spark, folder, first))
        parts = [path for path in output_paths(spark, folder, version + 1) if path not in known]
        spark.read.schema(schema).parquet(*parts).write.mode("overwrite").parquet(
            version_path(_merged(folder, span), version))
        span *= MERGE


class SeenRecords:
    """The record ids that a stream has read: a bitmap per partition and run of 32,768 offsets.

    Each micro-batch adds the bitmaps of its new records. So a landing copy is known however
    late it comes, at a few bits per record and without a state store.
    """

    SCHEMA = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("log_partition", T.IntegerType()),
        T.StructField("run", T.LongType()), T.StructField("bits", T.BinaryType())])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def new_records(self, batch: DataFrame, version: float) -> DataFrame:
        """The micro-batch's records that no earlier one held, each once; remembers them."""
        place = F.bitmap_bit_position("log_offset")
        seen = read_outputs(self.spark, self.root, "state/seen", self.SCHEMA, version).select(
            F.col("topic").alias("_topic"), F.col("log_partition").alias("_partition"), "run", "bits")
        byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        known = ((F.col("topic") == F.col("_topic")) & (F.col("log_partition") == F.col("_partition"))
                 & (F.bitmap_bucket_number("log_offset") == F.col("run"))
                 & (F.getbit(byte.cast("long"), (place % 8).cast("int")) == 1))
        new = distinct_records(batch).join(seen, known, "left_anti")
        bits = batch.groupBy(*RECORD_ID[:2], F.bitmap_bucket_number("log_offset").alias("run")).agg(
            F.bitmap_construct_agg(place).alias("bits"))
        bits.write.mode("overwrite").parquet(batch_output(self.root, "state/seen", version))
        merge_outputs(self.spark, self.root, "state/seen", self.SCHEMA, version)
        return new
