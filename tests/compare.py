"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["slot_log", "line_log", "count_log", "offset_marks"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB in this process, with the tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((value - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value).hex())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the differences."""
    if spark_counter == duck_counter:
        return ""
    only_spark = list((spark_counter - duck_counter).elements())
    only_duck = list((duck_counter - spark_counter).elements())
    return (f"spark rows {sum(spark_counter.values())}, sql rows {sum(duck_counter.values())}; "
            f"only in spark ({len(only_spark)}): {only_spark[:limit]}; "
            f"only in sql ({len(only_duck)}): {only_duck[:limit]}")
