"""Readers and writers for log tables in the record envelope."""

from eventide.sources.logs import (
    all_logs, distinct_records, read_log, read_log_stream, read_offset_marks, table_path,
    write_log,
)

__all__ = ["all_logs", "distinct_records", "read_log", "read_log_stream", "read_offset_marks",
           "table_path", "write_log"]
