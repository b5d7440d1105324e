"""Reference SQL (DuckDB dialect) for the slot-log jobs, used to test them.

The state machine is stated with whole-slot window functions: an event
happens where the occupied flag differs from the previous reading's, and a
REMOVE names the board of the event before it.
"""

# Distinct slot records, payload checks, typed readings and churn events.
SLOT_EVENTS_CTE = r"""
records AS (
    SELECT topic, log_partition, log_offset,
           any_value(record_ts) AS record_ts, any_value(record_key) AS record_key,
           any_value(payload) AS payload
    FROM slot_log GROUP BY topic, log_partition, log_offset
),
texts AS (SELECT *, TRY(decode(payload)) AS txt FROM records),
checked AS (
    SELECT *,
        CASE WHEN payload IS NULL THEN 'null'
             WHEN octet_length(payload) = 0 THEN 'empty'
             WHEN txt IS NULL OR NOT json_valid(txt) THEN 'malformed'
             WHEN json_type(txt::JSON) = 'NULL' THEN 'null'
             WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'malformed'
             WHEN len(list_filter(json_keys(txt),
                      lambda k: k NOT IN ('tester', 'slotId', 'boardId', 'loadDate'))) > 0
                  THEN 'unknown_field'
             WHEN coalesce(json_type(txt, '$.tester') IN ('OBJECT', 'ARRAY'), false)
               OR coalesce(json_type(txt, '$.slotId') IN ('OBJECT', 'ARRAY'), false)
               OR coalesce(json_type(txt, '$.boardId') IN ('OBJECT', 'ARRAY'), false)
               OR coalesce(json_type(txt, '$.loadDate') IN ('OBJECT', 'ARRAY'), false)
                  THEN 'bad_type'
             WHEN coalesce(json_type(txt, '$.slotId'), 'NULL') = 'NULL' THEN 'no_slot'
        END AS reason
    FROM texts
),
readings AS (
    SELECT log_partition, log_offset, record_ts,
           json_extract_string(txt, '$.tester') AS tester,
           json_extract_string(txt, '$.slotId') AS slot_id,
           json_extract_string(txt, '$.boardId') AS board_id,
           json_extract_string(txt, '$.loadDate') AS load_date
    FROM checked WHERE reason IS NULL
),
flags AS (
    SELECT *, board_id IS DISTINCT FROM '' AS occ,
           coalesce(lag(board_id IS DISTINCT FROM '') OVER (PARTITION BY slot_id
                    ORDER BY record_ts, log_partition, log_offset), false) AS prev_occ
    FROM readings
),
changes AS (SELECT * FROM flags WHERE occ <> prev_occ),
events AS (
    SELECT slot_id,
           CASE WHEN NOT occ THEN lag(board_id) OVER w ELSE board_id END AS board_id,
           load_date AS date,
           CASE WHEN NOT occ THEN 'REMOVE' WHEN row_number() OVER w = 1 THEN 'INIT' ELSE 'ADD' END
               AS type,
           log_partition, log_offset, record_ts, tester, board_id AS reading_board, load_date
    FROM changes
    WINDOW w AS (PARTITION BY slot_id ORDER BY record_ts, log_partition, log_offset)
),
stays AS (
    SELECT log_partition, log_offset, slot_id, board_id, date AS start_date, record_ts AS start_ts,
           lead(date) OVER w AS end_date, lead(record_ts) OVER w AS end_ts,
           epoch_us(lead(record_ts) OVER w) - epoch_us(record_ts) AS dwell_us, type
    FROM events
    WINDOW w AS (PARTITION BY slot_id ORDER BY record_ts, log_partition, log_offset)
)
"""

INGEST_SLOT_READINGS_SQL = "WITH " + SLOT_EVENTS_CTE + "SELECT * FROM readings"

SLOT_PAYLOAD_QUARANTINE_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT log_partition, log_offset, payload, reason FROM checked WHERE reason IS NOT NULL
"""

SLOT_READING_AUDIT_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT c.log_partition, c.log_offset,
       CASE WHEN c.reason IS NULL THEN
                ' val: SlotData(tester=' || coalesce(r.tester, 'null') || ', slotId='
                || coalesce(r.slot_id, 'null') || ', boardId=' || coalesce(r.board_id, 'null')
                || ', loadDate=' || coalesce(r.load_date, 'null') || ')'
            WHEN c.reason = 'null' THEN ' val: null'
       END AS line
FROM checked c LEFT JOIN readings r
  ON c.log_partition = r.log_partition AND c.log_offset = r.log_offset
"""

REPUBLISH_SLOT_READINGS_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT log_partition, log_offset, encode(slot_id) AS record_key,
       encode(json_object('tester', tester, 'slotId', slot_id, 'boardId', board_id,
                          'loadDate', load_date)::VARCHAR) AS payload
FROM readings
"""

SLOT_TRANSITIONS_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT slot_id, board_id, date, type, log_partition, log_offset, record_ts FROM events
"""

BOARD_CHURN_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT board_id, date, type, log_partition, log_offset FROM events
"""

BOARD_EVENT_JSON_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT log_partition, log_offset, encode(board_id) AS record_key,
       encode(json_object('boardId', board_id, 'date', date, 'type', type)::VARCHAR) AS payload
FROM events
"""

SLOT_STATE_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT slot_id, s.tester, s.reading_board AS board_id, s.load_date, s.log_partition, s.log_offset
FROM (SELECT slot_id, arg_max(events, (record_ts, log_partition, log_offset)) AS s
      FROM events GROUP BY slot_id)
"""

SLOT_STATE_AT_TIME_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT slot_id, CASE WHEN s.type = 'REMOVE' THEN '' ELSE s.board_id END AS board_id,
       CASE WHEN s.type = 'REMOVE' THEN false ELSE s.board_id IS DISTINCT FROM '' END AS occupied,
       s.date AS since_date, s.record_ts AS since_ts
FROM (SELECT slot_id, arg_max(events, (record_ts, log_partition, log_offset)) AS s
      FROM events WHERE record_ts <= TIMESTAMPTZ '2026-03-03 00:00:00+00' GROUP BY slot_id)
"""

BOARD_DWELL_TIMES_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT log_partition, log_offset, slot_id, board_id, start_date, start_ts, end_date, end_ts,
       dwell_us
FROM stays WHERE type <> 'REMOVE'
"""

SLOT_OCCUPANCY_SQL = "WITH " + SLOT_EVENTS_CTE + """,
per_slot AS (SELECT slot_id, count(*) AS readings, max(record_ts) AS last_ts
             FROM readings GROUP BY slot_id),
ev AS (SELECT slot_id, count(*) FILTER (WHERE type <> 'REMOVE') AS insertions,
              count(*) FILTER (WHERE type = 'REMOVE') AS removals
       FROM events GROUP BY slot_id),
occ AS (SELECT s.slot_id,
               sum(coalesce(s.dwell_us, epoch_us(p.last_ts) - epoch_us(s.start_ts))) AS occupied_us
        FROM stays s JOIN per_slot p ON s.slot_id = p.slot_id
        WHERE s.type <> 'REMOVE' GROUP BY s.slot_id)
SELECT p.slot_id, readings, coalesce(insertions, 0) AS insertions,
       coalesce(removals, 0) AS removals, coalesce(occupied_us, 0)::BIGINT AS occupied_us, last_ts
FROM per_slot p LEFT JOIN ev ON p.slot_id = ev.slot_id LEFT JOIN occ ON p.slot_id = occ.slot_id
"""

BOARD_MOVE_ALERTS_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT board_id, count(*) AS moves, count(DISTINCT slot_id) AS slots,
       'Alert triggered for board: ' || board_id || '; Moved ' || count(*)::VARCHAR || 'times'
           AS message
FROM events WHERE type <> 'REMOVE' AND board_id IS NOT NULL
GROUP BY board_id HAVING count(*) >= 5
"""

BOARD_SLOT_HISTORY_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT board_id, list(slot_id ORDER BY record_ts, log_partition, log_offset) AS slots,
       count(*) AS insertions,
       arg_min(date, (record_ts, log_partition, log_offset)) AS first_date,
       arg_max(date, (record_ts, log_partition, log_offset)) AS last_date
FROM events WHERE type <> 'REMOVE' AND board_id IS NOT NULL
GROUP BY board_id
"""

BUSIEST_SLOTS_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, slot_id))::INTEGER AS rank, slot_id,
           count(*) AS events, count(*) FILTER (WHERE type = 'REMOVE') AS removals
    FROM events GROUP BY slot_id
) WHERE rank <= 10
"""

TESTER_UTILIZATION_SQL = "WITH " + SLOT_EVENTS_CTE + """,
r AS (SELECT tester, count(*) AS readings, count(DISTINCT slot_id) AS slots
      FROM readings GROUP BY tester),
e AS (SELECT tester, count(*) AS events, count(*) FILTER (WHERE type = 'REMOVE') AS removals
      FROM events GROUP BY tester)
SELECT r.tester, readings, slots, coalesce(events, 0) AS events, coalesce(removals, 0) AS removals
FROM r LEFT JOIN e ON r.tester IS NOT DISTINCT FROM e.tester
"""

TESTER_CONFLICTS_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT slot_id, list_sort(list_distinct(list(tester))) AS testers,
       count(*) FILTER (WHERE tester IS NULL) AS null_testers, count(*) AS readings
FROM readings GROUP BY slot_id
HAVING count(DISTINCT tester) + max(CASE WHEN tester IS NULL THEN 1 ELSE 0 END) >= 2
"""

DIRECT_SWAPS_SQL = "WITH " + SLOT_EVENTS_CTE + """,
prev AS (
    SELECT *, lag(board_id) OVER w AS prev_board, row_number() OVER w AS rn
    FROM readings WINDOW w AS (PARTITION BY slot_id ORDER BY record_ts, log_partition, log_offset)
)
SELECT slot_id, log_partition, log_offset, prev_board AS from_board, board_id AS to_board, load_date
FROM prev
WHERE rn > 1 AND prev_board IS DISTINCT FROM '' AND board_id IS DISTINCT FROM ''
  AND prev_board IS DISTINCT FROM board_id
"""

SLOT_READING_CHANGES_SQL = "WITH " + SLOT_EVENTS_CTE + """,
prev AS (
    SELECT *, lag(board_id) OVER w AS prev_board, row_number() OVER w AS rn
    FROM readings WINDOW w AS (PARTITION BY slot_id ORDER BY record_ts, log_partition, log_offset)
)
SELECT slot_id, log_partition, log_offset, record_ts, prev_board AS previous_board, board_id,
       load_date
FROM prev WHERE rn = 1 OR prev_board IS DISTINCT FROM board_id
"""

SLOT_CHURN_HOURLY_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT date_trunc('hour', record_ts) AS hour, type, count(*) AS events,
       count(DISTINCT board_id) AS boards
FROM events GROUP BY ALL
"""

SNAPSHOT_SLOT_READINGS_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT r.log_partition, r.log_offset, tester, slot_id, board_id, load_date
FROM readings r JOIN offset_marks m
  ON m.topic = 'slot-data' AND m.log_partition = r.log_partition AND r.log_offset < m.end_offset
"""

SLOT_STATE_MERGE_SQL = "WITH " + SLOT_EVENTS_CTE + """,
runs AS (
    SELECT r.*, CASE WHEN r.log_offset < m.end_offset THEN 1 ELSE 2 END AS run
    FROM readings r LEFT JOIN offset_marks m
      ON m.topic = 'slot-data' AND m.log_partition = r.log_partition
),
run_flags AS (
    SELECT *, board_id IS DISTINCT FROM '' AS occ,
           coalesce(lag(board_id IS DISTINCT FROM '') OVER (PARTITION BY slot_id
                    ORDER BY run, record_ts, log_partition, log_offset), false) AS prev_occ
    FROM runs
),
run_events AS (
    SELECT * FROM run_flags WHERE occ <> prev_occ
)
SELECT slot_id, s.tester, s.board_id, s.load_date, s.log_partition, s.log_offset
FROM (SELECT slot_id, arg_max(run_events, (run, record_ts, log_partition, log_offset)) AS s
      FROM run_events GROUP BY slot_id)
"""

# Every insertion with its place in the order of all events, and where the slot's next event is.
HELD_CTE = SLOT_EVENTS_CTE + """,
placed AS (
    SELECT *, row(record_ts, log_partition, log_offset) AS position FROM events
),
held AS (
    SELECT *, lead(position) OVER (PARTITION BY slot_id ORDER BY position) AS until FROM placed
)
"""

BOARD_DOUBLE_PLACEMENTS_SQL = "WITH " + HELD_CTE + """
SELECT e.log_partition, e.log_offset, e.board_id, e.slot_id, e.date,
       count(*) AS other_slots, arg_max(o.slot_id, o.position) AS other_slot_id
FROM held e JOIN held o ON e.board_id = o.board_id AND e.type <> 'REMOVE' AND o.type <> 'REMOVE'
                       AND o.position < e.position AND (o.until IS NULL OR o.until > e.position)
GROUP BY ALL
"""

BOARD_LOCATIONS_SQL = "WITH " + HELD_CTE + """
SELECT board_id,
       arg_max(slot_id, position) FILTER (WHERE type <> 'REMOVE' AND until IS NULL) AS slot_id,
       count(*) FILTER (WHERE type <> 'REMOVE' AND until IS NULL) AS holding_slots,
       arg_max(slot_id, position) AS last_slot_id, arg_max(type, position) AS last_type,
       arg_max(struct_pack(d := date), position).d AS last_date
FROM held WHERE board_id IS NOT NULL GROUP BY board_id
"""

BOARD_EVENT_LOG_READBACK_SQL = "WITH " + SLOT_EVENTS_CTE + """
SELECT type, count(*) AS events, count(*) AS read_back, 0::BIGINT AS mismatches
FROM events GROUP BY type
"""

SLOT_LOAD_HOURLY_SQL = "WITH " + SLOT_EVENTS_CTE + """,
ordered AS (
    SELECT *, lead(record_ts) OVER (PARTITION BY slot_id
                                    ORDER BY record_ts, log_partition, log_offset) AS next_ts
    FROM events
),
held AS (
    SELECT epoch_us(o.record_ts) AS s, epoch_us(coalesce(o.next_ts, r.last_ts)) AS e
    FROM ordered o JOIN (SELECT slot_id, max(record_ts) AS last_ts FROM readings GROUP BY slot_id) r
         ON o.slot_id = r.slot_id
    WHERE type <> 'REMOVE' AND coalesce(o.next_ts, r.last_ts) > o.record_ts
),
pieces AS (
    SELECT h, greatest(s, h) AS s, least(e, h + 3600000000) AS e
    FROM (SELECT s, e, unnest(generate_series(s - s % 3600000000, e - 1, 3600000000)) AS h FROM held)
),
levels AS (
    SELECT h, sum(step) OVER (PARTITION BY h ORDER BY moment) AS level
    FROM (SELECT h, moment, sum(step) AS step
          FROM (SELECT h, s AS moment, 1 AS step FROM pieces UNION ALL SELECT h, e, -1 FROM pieces)
          GROUP BY h, moment)
)
SELECT make_timestamp(h) AS hour, occupied_us, peak_slots
FROM (SELECT h, sum(e - s)::BIGINT AS occupied_us FROM pieces GROUP BY h)
JOIN (SELECT h, max(level)::BIGINT AS peak_slots FROM levels GROUP BY h) USING (h)
"""

TESTER_FLOW_SQL = "WITH " + SLOT_EVENTS_CTE + """,
visits AS (
    SELECT s.*, e.tester FROM stays s JOIN events e USING (log_partition, log_offset)
    WHERE s.type <> 'REMOVE' AND s.board_id IS NOT NULL
),
moves AS (
    SELECT board_id, slot_id, tester, end_ts, lead(tester) OVER w AS to_tester, lead(slot_id) OVER w AS to_slot,
           lead(start_ts) OVER w AS to_ts
    FROM visits WINDOW w AS (PARTITION BY board_id ORDER BY start_ts, log_partition, log_offset)
)
SELECT tester AS from_tester, to_tester, count(*) AS moves, count(DISTINCT board_id) AS boards,
       count(*) FILTER (WHERE slot_id = to_slot) AS same_slot,
       count(*) FILTER (WHERE end_ts IS NULL OR end_ts > to_ts) AS overlaps,
       coalesce(sum(epoch_us(to_ts) - epoch_us(end_ts)) FILTER (WHERE end_ts <= to_ts), 0)::BIGINT AS transfer_us
FROM moves WHERE to_ts IS NOT NULL GROUP BY tester, to_tester
"""

SLOT_OUTAGES_SQL = "WITH " + SLOT_EVENTS_CTE + """,
paused AS (
    SELECT slot_id, record_ts, board_id,
           lead(record_ts) OVER (PARTITION BY slot_id ORDER BY record_ts, log_partition, log_offset) AS back_at
    FROM readings
)
SELECT slot_id, record_ts AS silent_from, board_id, back_at FROM paused
WHERE coalesce(back_at, (SELECT max(record_ts) FROM readings)) - record_ts > INTERVAL 1 HOUR
"""

SLOT_SQL = {
    "slot_outages_stream": SLOT_OUTAGES_SQL,
    "tester_flow": TESTER_FLOW_SQL,
    "slot_load_hourly": SLOT_LOAD_HOURLY_SQL,
    "board_double_placements": BOARD_DOUBLE_PLACEMENTS_SQL,
    "board_locations_stream": BOARD_LOCATIONS_SQL,
    "board_event_log_readback": BOARD_EVENT_LOG_READBACK_SQL,
    "ingest_slot_readings": INGEST_SLOT_READINGS_SQL,
    "slot_payload_quarantine": SLOT_PAYLOAD_QUARANTINE_SQL,
    "slot_reading_audit": SLOT_READING_AUDIT_SQL,
    "republish_slot_readings": REPUBLISH_SLOT_READINGS_SQL,
    "slot_transitions": SLOT_TRANSITIONS_SQL,
    "board_churn": BOARD_CHURN_SQL,
    "board_event_json": BOARD_EVENT_JSON_SQL,
    "slot_state": SLOT_STATE_SQL,
    "slot_state_stream": SLOT_STATE_SQL,
    "slot_state_at_time": SLOT_STATE_AT_TIME_SQL,
    "board_dwell_times": BOARD_DWELL_TIMES_SQL,
    "slot_occupancy": SLOT_OCCUPANCY_SQL,
    "board_move_alerts": BOARD_MOVE_ALERTS_SQL,
    "board_slot_history": BOARD_SLOT_HISTORY_SQL,
    "busiest_slots": BUSIEST_SLOTS_SQL,
    "tester_utilization": TESTER_UTILIZATION_SQL,
    "tester_conflicts": TESTER_CONFLICTS_SQL,
    "direct_swaps": DIRECT_SWAPS_SQL,
    "slot_reading_changes": SLOT_READING_CHANGES_SQL,
    "slot_churn_hourly": SLOT_CHURN_HOURLY_SQL,
    "snapshot_slot_readings": SNAPSHOT_SLOT_READINGS_SQL,
    "slot_state_merge": SLOT_STATE_MERGE_SQL,
}
