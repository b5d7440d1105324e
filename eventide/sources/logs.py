"""Log tables: batch and streaming readers, de-duplication and writers.

A log table is a folder of Parquet files in the envelope schema of
:data:`eventide.schemas.ENVELOPE`. Landing files can be delivered more than
once, so the same record may appear in several rows; every job that counts
records first collapses those copies with :func:`distinct_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import ENVELOPE, ENVELOPE_COLUMNS, OFFSET_MARKS, RECORD_ID, TOPIC_TABLES


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one log table with the explicit envelope schema (no inference)."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, table))


def read_offset_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured end offsets: one exclusive ``end_offset`` per (topic, log_partition)."""
    return spark.read.schema(OFFSET_MARKS).parquet(table_path(data_dir, "offset_marks"))


def all_logs(spark: SparkSession, data_dir: str, tables=None) -> DataFrame:
    """The log tables of the deployment side by side, as one envelope DataFrame."""
    names = list(tables or TOPIC_TABLES.values())
    frames = [read_log(spark, data_dir, name) for name in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def distinct_records(log: DataFrame, copies_col: str | None = None) -> DataFrame:
    """Collapse re-delivered copies: one row per (topic, log_partition, log_offset).

    Copies of a record are identical rows (the log tables promise it), so the
    distinct rows are the records. Rows are dealt by the record id and then
    compared by hash, without sorting payloads. Producer retries sit at other
    offsets and are kept. All columns of ``log`` are shuffled, so leave out those that aren't needed.
    ``copies_col`` optionally counts the rows behind each record.
    """
    dealt = log.repartition(*RECORD_ID)
    if copies_col:
        return dealt.groupBy(*log.columns).agg(F.count(F.lit(1)).alias(copies_col))
    return dealt.distinct()


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log folder (or a glob of files and folders) as an unbounded stream, earliest file first.

    The envelope schema is explicit, as streaming file sources require. Kafka
    deployments would use ``format("kafka")`` with ``startingOffsets=earliest``
    and rename key/value/partition/offset/timestamp to the envelope columns.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def as_log(records: DataFrame, topic: str | None = None, batch=0) -> DataFrame:
    """Published records in the full envelope, so that any job can read them as a log.

    Records without a position get one: the writing task is the partition and the
    record's number within it the offset (offsets may have gaps). Streams pass their
    ``batch`` so that later micro-batches continue at higher offsets. Records without
    a creation time are stamped when they are published.
    """
    has = records.columns
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    missing = {"topic": F.lit(topic), "log_partition": F.spark_partition_id(),
               "log_offset": F.lit(int(batch) << 33) + number, "record_ts": F.current_timestamp()}
    if topic:
        has = [c for c in has if c != "topic"]
    return records.select(*[
        (F.col(f.name) if f.name in has else missing.get(f.name, F.lit(None)))
        .cast(f.dataType).alias(f.name) for f in ENVELOPE.fields],
        *[c for c in records.columns if c not in ENVELOPE_COLUMNS])


def write_log(records: DataFrame, path: str, mode: str = "append",
              partition_by: list[str] | None = None, topic: str | None = None) -> None:
    """Append records to a log folder another job can read; see :func:`as_log`."""
    extra = [c for c in (partition_by or []) if c not in ENVELOPE_COLUMNS]
    writer = as_log(records, topic).select(*ENVELOPE_COLUMNS, *extra).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
