"""Reference SQL (DuckDB dialect) for the whole-log and count-log jobs, used to test them."""

ALL_RECORDS_CTE = """
all_rows AS (
    SELECT * FROM slot_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM count_log
),
records AS (
    SELECT topic, log_partition, log_offset,
           any_value(record_ts) AS record_ts, any_value(record_key) AS record_key,
           any_value(payload) AS payload, count(*) AS copies
    FROM all_rows GROUP BY topic, log_partition, log_offset
)
"""

LOG_END_OFFSETS_SQL = "WITH " + ALL_RECORDS_CTE + """
SELECT topic, log_partition, max(log_offset) + 1 AS end_offset, count(*) AS records
FROM records GROUP BY topic, log_partition
"""

LOG_SNAPSHOT_SQL = "WITH " + ALL_RECORDS_CTE + """
SELECT r.topic, r.log_partition, log_offset, record_ts, record_key, payload
FROM records r JOIN offset_marks m
  ON r.topic = m.topic AND r.log_partition = m.log_partition AND r.log_offset < m.end_offset
"""

SNAPSHOT_COMPLETENESS_SQL = "WITH " + ALL_RECORDS_CTE + """,
snap AS (
    SELECT r.topic, r.log_partition, count(*) AS records, max(log_offset) + 1 AS position
    FROM records r JOIN offset_marks m
      ON r.topic = m.topic AND r.log_partition = m.log_partition AND r.log_offset < m.end_offset
    GROUP BY r.topic, r.log_partition
)
SELECT m.topic, m.log_partition, m.end_offset, coalesce(records, 0) AS records,
       coalesce(position, 0) AS position, coalesce(position, 0) >= m.end_offset AS complete
FROM offset_marks m LEFT JOIN snap s ON m.topic = s.topic AND m.log_partition = s.log_partition
"""

TOPIC_SNAPSHOT_SQL = "WITH " + ALL_RECORDS_CTE + """
SELECT r.log_partition, log_offset, record_ts, record_key, payload
FROM records r JOIN offset_marks m
  ON r.topic = m.topic AND r.log_partition = m.log_partition AND r.log_offset < m.end_offset
WHERE r.topic = 'slot-data'
"""

DEDUPE_LOG_RECORDS_SQL = "WITH " + ALL_RECORDS_CTE + """
SELECT topic, log_partition, log_offset, record_ts, record_key, payload, copies FROM records
"""

LOG_PARTITION_PROFILE_SQL = "WITH " + ALL_RECORDS_CTE + """
SELECT topic, log_partition, count(*) AS records, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE record_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE payload IS NULL) AS null_values,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS value_bytes,
       min(record_ts) AS min_ts, max(record_ts) AS max_ts,
       sum(copies)::BIGINT - count(*) AS duplicate_rows
FROM records GROUP BY topic, log_partition
"""

OUT_OF_ORDER_RECORDS_SQL = "WITH " + ALL_RECORDS_CTE + """,
clocked AS (
    SELECT *, max(record_ts) OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max
    FROM records
)
SELECT topic, log_partition, log_offset, record_ts,
       epoch_us(running_max) - epoch_us(record_ts) AS behind_us
FROM clocked WHERE record_ts < running_max
"""

PRODUCER_RETRY_RECORDS_SQL = "WITH " + ALL_RECORDS_CTE + """,
prev AS (
    SELECT *, lag(log_offset) OVER w AS prev_offset, lag(record_key) OVER w AS prev_key,
           lag(payload) OVER w AS prev_payload, lag(record_ts) OVER w AS prev_ts
    FROM records WINDOW w AS (PARTITION BY topic, log_partition ORDER BY log_offset)
)
SELECT topic, log_partition, log_offset, prev_offset AS original_offset
FROM prev
WHERE prev_offset IS NOT NULL AND record_key IS NOT DISTINCT FROM prev_key
  AND payload IS NOT DISTINCT FROM prev_payload AND record_ts IS NOT DISTINCT FROM prev_ts
"""

HOT_KEYS_REPORT_SQL = "WITH " + ALL_RECORDS_CTE + """,
per_key AS (SELECT topic, record_key, count(*) AS records FROM records GROUP BY topic, record_key),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, record_key ASC NULLS FIRST)
                  AS rank,
           records::DOUBLE / sum(records) OVER (PARTITION BY topic) AS share
    FROM per_key
)
SELECT topic, record_key, records, share, rank::INTEGER AS rank FROM ranked WHERE rank <= 10
"""

COMPACTED_VIEW_SQL = "WITH " + ALL_RECORDS_CTE + """,
latest AS (
    SELECT topic, record_key,
           arg_max(records, (record_ts, log_partition, log_offset)) AS r
    FROM records WHERE record_key IS NOT NULL GROUP BY topic, record_key
)
SELECT topic, record_key, r.payload, r.record_ts, r.log_partition, r.log_offset
FROM latest WHERE r.payload IS NOT NULL
"""

COUNT_RECORDS_CTE = """
crecords AS (
    SELECT topic, log_partition, log_offset,
           any_value(record_ts) AS record_ts, any_value(record_key) AS record_key,
           any_value(payload) AS payload
    FROM count_log GROUP BY topic, log_partition, log_offset
),
counts AS (
    SELECT log_partition, log_offset, record_ts, decode(record_key) AS word,
           (('0x' || hex(payload))::UBIGINT::HUGEINT
            - CASE WHEN left(hex(payload), 1) >= '8' THEN 18446744073709551616 ELSE 0 END)::BIGINT
               AS count
    FROM crecords WHERE octet_length(payload) = 8
)
"""

INGEST_COUNTS_SQL = "WITH " + COUNT_RECORDS_CTE + "SELECT * FROM counts"

COUNT_VALUE_QUARANTINE_SQL = "WITH " + COUNT_RECORDS_CTE + """
SELECT log_partition, log_offset, record_key, octet_length(payload)::INTEGER AS value_bytes,
       CASE WHEN payload IS NULL THEN 'null' ELSE 'size' END AS reason
FROM crecords WHERE payload IS NULL OR octet_length(payload) <> 8
"""

WORD_COUNT_ALERTS_SQL = "WITH " + COUNT_RECORDS_CTE + """
SELECT log_partition, log_offset, word, count,
       'Alert triggered for board: ' || coalesce(word, 'null') || '; Moved ' || count::VARCHAR
           || 'times' AS message
FROM counts WHERE count >= 5
"""

ALERT_COUNTS_PER_WORD_SQL = "WITH " + COUNT_RECORDS_CTE + """
SELECT word, count(*) AS alerts, max(count) AS max_count, min(record_ts) AS first_ts,
       max(record_ts) AS last_ts
FROM counts WHERE count >= 5 GROUP BY word
"""

LOG_SQL = {
    "log_end_offsets": LOG_END_OFFSETS_SQL,
    "log_snapshot": LOG_SNAPSHOT_SQL,
    "snapshot_completeness": SNAPSHOT_COMPLETENESS_SQL,
    "topic_snapshot": TOPIC_SNAPSHOT_SQL,
    "dedupe_log_records": DEDUPE_LOG_RECORDS_SQL,
    "log_partition_profile": LOG_PARTITION_PROFILE_SQL,
    "out_of_order_records": OUT_OF_ORDER_RECORDS_SQL,
    "producer_retry_records": PRODUCER_RETRY_RECORDS_SQL,
    "hot_keys_report": HOT_KEYS_REPORT_SQL,
    "compacted_view": COMPACTED_VIEW_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
    "count_value_quarantine": COUNT_VALUE_QUARANTINE_SQL,
    "word_count_alerts": WORD_COUNT_ALERTS_SQL,
    "alert_counts_per_word": ALERT_COUNTS_PER_WORD_SQL,
}


def _reconcile_sql() -> str:
    from eventide.plans.text_sql import TEXT_TOKENS_CTE

    return "WITH " + TEXT_TOKENS_CTE + "," + COUNT_RECORDS_CTE + """,
published AS (
    SELECT word, epoch_us(record_ts) - epoch_us(record_ts) % 10000000 AS ws,
           arg_max(count, (record_ts, log_partition, log_offset)) AS published_count
    FROM counts GROUP BY word, ws
)
SELECT coalesce(p.word, f.word) AS word, make_timestamp(coalesce(p.ws, f.ws)) AS window_start,
       published_count, f.count AS computed_count
FROM published p FULL OUTER JOIN final_counts f ON p.word = f.word AND p.ws = f.ws
WHERE p.word IS NULL OR f.word IS NULL OR published_count <> f.count
"""


COUNT_LOG_RECONCILE_SQL = _reconcile_sql()
LOG_SQL["count_log_reconcile"] = COUNT_LOG_RECONCILE_SQL

COUNT_LOG_DRIFT_SQL = "WITH reconcile AS (" + COUNT_LOG_RECONCILE_SQL + """)
SELECT date_trunc('hour', window_start) AS hour,
       count(*) FILTER (WHERE computed_count IS NULL) AS only_published,
       count(*) FILTER (WHERE published_count IS NULL) AS only_computed,
       count(*) FILTER (WHERE published_count IS NOT NULL AND computed_count IS NOT NULL)
           AS different_counts,
       sum(abs(coalesce(published_count, 0) - coalesce(computed_count, 0)))::BIGINT AS count_gap
FROM reconcile GROUP BY ALL
"""
LOG_SQL["count_log_drift"] = COUNT_LOG_DRIFT_SQL
