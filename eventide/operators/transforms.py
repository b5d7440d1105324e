"""Record-level operators of the keyed-stream model, as DataFrame functions.

Each works unchanged on batch and streaming DataFrames (none needs state).
They are the building blocks the jobs compose: re-keying, dropping null
values, threshold filters, dropping the window from a windowed key, taps that
report passing records, and the JSON and count codecs of the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codecs import decode_long, encode_long, to_compact_json
from eventide.functions.text import utf8, utf8_bytes


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replace the record key with an expression over the value (for example the board id)."""
    return df.withColumn(name, key)


def drop_null_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop records whose value is null (readings that produced no event)."""
    return df.where(F.col(value).isNotNull())


def threshold_filter(df: DataFrame, column: str = "count", limit: int = 5) -> DataFrame:
    """Keep records whose ``column`` is at or above ``limit``."""
    return df.where(F.col(column) >= limit)


def unwindow(df: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """Turn a windowed table back into plain (key, value) records; keys recur once per window."""
    return df.select(key, value)


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Report on passing records without changing them.

    Returns the DataFrame to continue with and an ``Observation`` whose
    ``get`` holds the metrics once an action has run (rows by default). For
    per-record audit lines, select a message column and write it instead.
    """
    observation = Observation(name)
    metrics = metrics or (F.count(F.lit(1)).alias("records"),)
    return df.observe(observation, *metrics), observation


def drop_late_records(marked: DataFrame) -> DataFrame:
    """Drop records flagged late by :func:`eventide.operators.windows.mark_late`."""
    return marked.where(~F.col("late"))


def ingest_json(log: DataFrame, schema: T.StructType, value: str = "payload") -> DataFrame:
    """Decode JSON payloads into typed columns with an explicit schema (no inference).

    Malformed payloads give nulls here; jobs that must tell them apart use
    the validating decoder of the slot log
    (:func:`eventide.functions.codecs.reading_problem`).
    """
    parsed = F.from_json(utf8(value), schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return log.withColumn("_json", parsed).select(
        *[c for c in log.columns], *[F.col(f"_json.{f.name}").alias(f.name) for f in schema.fields])


def publish_json(df: DataFrame, fields: Sequence[tuple[str, str]], key: str | None = None) -> DataFrame:
    """Encode columns as compact JSON payloads (JSON name, column) with nulls written as null."""
    payload = utf8_bytes(to_compact_json([(n, F.col(c)) for n, c in fields]))
    cols = [payload.alias("payload")]
    if key:
        cols.insert(0, utf8_bytes(key).alias("record_key"))
    return df.select(*cols)


def publish_counts(df: DataFrame, key: str = "word", value: str = "count",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Encode (key, count) records: key as UTF-8, count as 8 big-endian bytes.

    ``keep`` names envelope columns to carry along (for example ``record_ts``).
    """
    return df.select(*keep, utf8_bytes(key).alias("record_key"), encode_long(value).alias("payload"))


def ingest_counts(log: DataFrame) -> DataFrame:
    """Decode count records into (word, count); payloads that are not 8 bytes give null counts."""
    return log.select("*", utf8("record_key").alias("word"), decode_long("payload").alias("count"))
