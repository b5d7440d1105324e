"""Record shapes shared by the jobs."""

from pyspark.sql import types as T

#: One delivered log record. A record is identified by
#: (topic, log_partition, log_offset); several rows may carry the same record.
ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "log_partition", "log_offset"]

#: Captured exclusive end offsets, one row per (topic, log_partition).
OFFSET_MARKS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
])

#: A tester slot reading as it travels in JSON: every field is text.
READING_JSON_FIELDS = ["tester", "slotId", "boardId", "loadDate"]
READING_JSON = T.StructType([T.StructField(n, T.StringType()) for n in READING_JSON_FIELDS])

#: A board churn event as it travels in JSON, in publishing field order.
BOARD_EVENT_JSON_FIELDS = ["boardId", "date", "type"]

#: Event types of the slot state machine.
INIT, ADD, REMOVE = "INIT", "ADD", "REMOVE"

#: Topic names of the deployment.
SLOT_TOPIC = "slot-data"
LINE_TOPIC = "wc-input"
COUNT_TOPIC = "wc-output"
ALERT_TOPIC = "wc-alert"
EVENT_TOPIC = "board-churn-event"
MOVE_ALERT_TOPIC = "board-move-alert"
TOPIC_TABLES = {SLOT_TOPIC: "slot_log", LINE_TOPIC: "line_log", COUNT_TOPIC: "count_log"}
