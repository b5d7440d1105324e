"""Reference SQL (DuckDB dialect) for the text-log jobs, used to test them.

Each constant states one job's result directly over the tables registered as
views (``line_log``, ...), independently of the Spark plan: plain window
functions over whole partitions instead of blocked scans, and DuckDB's own
tokenizing. DuckDB's ``lower`` maps letters one by one, so the SQL first
spells out the two context rules of Unicode lower-casing that matter here:
capital I with dot above becomes ``i`` plus U+0307, and a capital sigma that
ends a word becomes a final sigma.
"""

# Distinct text records, decoded lines and their tokens.
TEXT_TOKENS_CTE = r"""
records AS (
    SELECT topic, log_partition, log_offset,
           any_value(record_ts) AS record_ts, any_value(record_key) AS record_key,
           any_value(payload) AS payload, count(*) AS copies
    FROM line_log GROUP BY topic, log_partition, log_offset
),
lines AS (
    SELECT *, decode(record_key) AS gateway, decode(payload) AS line,
           epoch_us(record_ts) - epoch_us(record_ts) % 10000000 AS ws
    FROM records
),
tokenized AS (
    SELECT *,
           CASE WHEN line IS NULL THEN NULL
                WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(lower(regexp_replace(replace(line, 'İ', 'i̇'),
                                  '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), ' '), ' ')
           END AS toks
    FROM lines
),
marked AS (
    SELECT *,
           max(record_ts) OVER (PARTITION BY topic, log_partition ORDER BY log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM tokenized WHERE len(toks) > 0
),
flagged AS (
    SELECT *, coalesce(ws + 10000000 <= epoch_us(clock), false) AS late FROM marked
),
all_tokens AS (
    SELECT log_partition, log_offset, record_ts, gateway, ws,
           unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS position
    FROM tokenized WHERE len(toks) > 0
),
kept_counts AS (
    SELECT word, ws, count(*) AS count, max(record_ts) AS last_ts
    FROM (SELECT ws, record_ts, unnest(toks) AS word FROM flagged WHERE NOT late)
    GROUP BY word, ws
),
final_counts AS (
    SELECT * FROM kept_counts
    WHERE ws + 10000000 <= (SELECT max(epoch_us(record_ts)) FROM marked)
)
"""

DECODE_TEXT_LINES_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT log_partition, log_offset, record_ts, gateway, line FROM lines
"""

LINE_TOKENS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT log_partition, log_offset, record_ts, position::INTEGER AS position, word FROM all_tokens
"""

TOKEN_TOTALS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT word, count(*) AS tokens, count(DISTINCT (log_partition, log_offset)) AS records
FROM all_tokens GROUP BY word
"""

WINDOW_WORD_COUNTS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS count, max(record_ts) AS last_ts
FROM all_tokens GROUP BY word, ws
"""

WINDOWED_WORD_COUNT_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count, last_ts
FROM final_counts
"""

TEXT_TO_ALERTS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT word, make_timestamp(ws) AS window_start, count,
       'Alert triggered for board: ' || word || '; Moved ' || count::VARCHAR || 'times' AS message
FROM final_counts WHERE count >= 5
"""

PUBLISH_WINDOW_COUNTS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT word, make_timestamp(ws) AS window_start, encode(word) AS record_key,
       unhex(lpad(printf('%X', count), 16, '0')) AS payload, last_ts AS record_ts
FROM final_counts
"""

LATE_LINE_RECORDS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT log_partition, log_offset, record_ts, make_timestamp(ws) AS window_start, clock,
       len(toks)::BIGINT AS tokens
FROM flagged WHERE late
"""

WINDOW_TOP_WORDS_SQL = "WITH " + TEXT_TOKENS_CTE + """,
counts AS (SELECT ws, word, count(*) AS count FROM all_tokens GROUP BY ws, word),
ranked AS (
    SELECT ws, word, count,
           row_number() OVER (PARTITION BY ws ORDER BY count DESC, word ASC) AS rank
    FROM counts
)
SELECT make_timestamp(ws) AS window_start, rank::INTEGER AS rank, word, count
FROM ranked WHERE rank <= 3
"""

WINDOW_TEXT_STATS_SQL = "WITH " + TEXT_TOKENS_CTE + """,
per_window AS (
    SELECT ws, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
           coalesce(sum(octet_length(payload)), 0) AS value_bytes,
           coalesce(sum(len(toks)), 0) AS tokens,
           count(DISTINCT gateway) AS gateways
    FROM tokenized GROUP BY ws
),
words AS (SELECT ws, count(DISTINCT word) AS distinct_words FROM all_tokens GROUP BY ws),
late AS (SELECT ws, count(*) AS late_records FROM flagged WHERE late GROUP BY ws)
SELECT make_timestamp(p.ws) AS window_start, lines, null_lines, value_bytes::BIGINT AS value_bytes,
       tokens::BIGINT AS tokens, coalesce(distinct_words, 0) AS distinct_words, gateways,
       coalesce(late_records, 0) AS late_records
FROM per_window p LEFT JOIN words w ON p.ws = w.ws LEFT JOIN late l ON p.ws = l.ws
"""

HEAVY_HITTER_WORDS_SQL = "WITH " + TEXT_TOKENS_CTE + """,
counts AS (SELECT word, count(*) AS est_count FROM all_tokens GROUP BY word)
SELECT word, est_count FROM counts
WHERE est_count >= 0.001 * (SELECT count(*) FROM all_tokens)
"""

WORD_FIRST_LAST_SEEN_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT word, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS tokens,
       count(DISTINCT gateway) AS gateways
FROM all_tokens GROUP BY word
"""

GATEWAY_PROFILE_SQL = "WITH " + TEXT_TOKENS_CTE + """,
late AS (SELECT gateway, count(*) AS late_records FROM flagged WHERE late GROUP BY gateway)
SELECT t.gateway, count(*) AS lines, coalesce(sum(octet_length(payload)), 0)::BIGINT AS value_bytes,
       coalesce(sum(len(toks)), 0)::BIGINT AS tokens,
       coalesce(any_value(l.late_records), 0) AS late_records,
       count(*) FILTER (WHERE coalesce(len(toks), 0) = 0) AS tokenless_lines,
       count(*)::DOUBLE / (SELECT count(*) FROM records) AS share
FROM tokenized t LEFT JOIN late l ON t.gateway IS NOT DISTINCT FROM l.gateway
GROUP BY t.gateway
"""

WORD_COUNT_RUN_METRICS_SQL = "WITH " + TEXT_TOKENS_CTE + """
SELECT
    (SELECT count(*) FROM records) AS records,
    (SELECT count(*) FROM line_log) - (SELECT count(*) FROM records) AS landing_copies,
    (SELECT count(*) FROM lines WHERE line IS NULL) AS null_lines,
    (SELECT count(*) FROM tokenized WHERE line IS NOT NULL AND len(toks) = 0) AS tokenless_lines,
    (SELECT count(*) FROM all_tokens) AS tokens,
    (SELECT count(*) FROM flagged WHERE late) AS late_records,
    (SELECT coalesce(sum(len(toks)), 0) FROM flagged WHERE late)::BIGINT AS late_tokens,
    (SELECT count(*) FROM final_counts) AS emitted_windows,
    (SELECT coalesce(sum(count), 0) FROM final_counts)::BIGINT AS emitted_tokens,
    ((SELECT coalesce(sum(count), 0) FROM kept_counts)
     - (SELECT coalesce(sum(count), 0) FROM final_counts))::BIGINT AS open_tokens
"""

WORD_ALERT_EPISODES_SQL = "WITH " + TEXT_TOKENS_CTE + """,
runs AS (
    SELECT *, ws - 10000000 * row_number() OVER (PARTITION BY word ORDER BY ws) AS run
    FROM final_counts WHERE count >= 5
)
SELECT word, make_timestamp(min(ws)) AS start_ts, make_timestamp(max(ws) + 10000000) AS end_ts,
       count(*) AS windows, sum(count)::BIGINT AS tokens, max(count) AS peak_count
FROM runs GROUP BY word, run
"""

LATE_COUNT_CORRECTIONS_SQL = "WITH " + TEXT_TOKENS_CTE + """,
dropped AS (
    SELECT word, ws, count(*) AS late_tokens, max(record_ts) AS last_ts
    FROM (SELECT ws, record_ts, unnest(toks) AS word FROM flagged WHERE late) GROUP BY word, ws
)
SELECT d.word, make_timestamp(d.ws) AS window_start, coalesce(f.count, 0) AS emitted_count,
       late_tokens, coalesce(f.count, 0) + late_tokens AS corrected_count,
       greatest(d.last_ts, f.last_ts) AS last_ts,
       coalesce(f.count, 0) < 5 AND coalesce(f.count, 0) + late_tokens >= 5 AS missed_alert
FROM dropped d LEFT JOIN final_counts f ON d.word = f.word AND d.ws = f.ws
"""

WORD_SPIKE_ALERTS_SQL = "WITH " + TEXT_TOKENS_CTE + """,
earlier AS (
    SELECT *, count(*) OVER w AS earlier_windows, coalesce(sum(count) OVER w, 0)::BIGINT AS earlier_count
    FROM final_counts
    WINDOW w AS (PARTITION BY word ORDER BY ws ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT word, make_timestamp(ws) AS window_start, count, earlier_windows, earlier_count,
       'Alert triggered for board: ' || word || '; Moved ' || count::VARCHAR || 'times' AS message
FROM earlier WHERE count >= 5 AND count * earlier_windows >= 3 * earlier_count
"""

WORD_COUNT_SCHEDULED_RUNS_SQL = "WITH " + TEXT_TOKENS_CTE + """,
partition_clocks AS (
    SELECT m.log_partition, max(record_ts) AS second,
           max(record_ts) FILTER (WHERE m.log_offset < o.end_offset) AS first
    FROM marked m LEFT JOIN offset_marks o ON o.topic = m.topic AND o.log_partition = m.log_partition
    GROUP BY m.log_partition
),
clocks AS (
    SELECT epoch_us(min(second)) AS second,
           CASE WHEN count(first) = count(*) THEN epoch_us(min(first)) END AS first
    FROM partition_clocks
)
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, count, last_ts,
       CASE WHEN ws + 10000000 <= first THEN 1 ELSE 2 END::INTEGER AS run
FROM kept_counts, clocks WHERE ws + 10000000 <= second
"""

TEXT_SQL = {
    "word_spike_alerts": WORD_SPIKE_ALERTS_SQL,
    "word_count_scheduled_runs": WORD_COUNT_SCHEDULED_RUNS_SQL,
    "word_alert_episodes": WORD_ALERT_EPISODES_SQL,
    "late_count_corrections": LATE_COUNT_CORRECTIONS_SQL,
    "decode_text_lines": DECODE_TEXT_LINES_SQL,
    "line_tokens": LINE_TOKENS_SQL,
    "token_totals": TOKEN_TOTALS_SQL,
    "window_word_counts": WINDOW_WORD_COUNTS_SQL,
    "windowed_word_count": WINDOWED_WORD_COUNT_SQL,
    "text_to_alerts": TEXT_TO_ALERTS_SQL,
    "publish_window_counts": PUBLISH_WINDOW_COUNTS_SQL,
    "late_line_records": LATE_LINE_RECORDS_SQL,
    "window_top_words": WINDOW_TOP_WORDS_SQL,
    "window_text_stats": WINDOW_TEXT_STATS_SQL,
    "heavy_hitter_words": HEAVY_HITTER_WORDS_SQL,
    "word_first_last_seen": WORD_FIRST_LAST_SEEN_SQL,
    "gateway_profile": GATEWAY_PROFILE_SQL,
    "word_count_run_metrics": WORD_COUNT_RUN_METRICS_SQL,
}
