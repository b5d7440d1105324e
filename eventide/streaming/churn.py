"""Streaming board churn and board-move alerts, exact for readings that arrive late.

Each micro-batch decodes its slot records; non-readings go to a quarantine folder.
A slot whose new readings all come after those seen before continues from its stored
state. A slot with a late reading goes back to that reading: the state before it comes
from the slot's events, and the readings after it are played again together with the
new ones. So the events always equal those of a batch run over everything read so far.

Events are kept as changes. Each micro-batch adds the events that are new or differ, and
withdraws those that no longer hold; the newest row per log position counts. The event
log gets the same changes as JSON keyed by board, a withdrawal as a record without payload.
Board-move alerts follow from the events: a board alerts once, at its fifth insertion.
So does the optional table of board locations: boards with changed events are located again.

A landing copy of a record already processed (same log position) is dropped.
State never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codecs import board_event_json
from eventide.functions.messages import alert_message
from eventide.functions.text import utf8_bytes
from eventide.operators.common import top_k_per_group
from eventide.operators.slots import (
    READING_COLUMNS, READING_ORDER, board_locations, decode_payloads, quarantine, transitions,
)
from eventide.schemas import EVENT_TOPIC, MOVE_ALERT_TOPIC, REMOVE
from eventide.sources.logs import as_log
from eventide.streaming.common import (
    SeenRecords, VersionedTable, batch_output, merge_outputs, read_outputs, run_until_caught_up,
)

POSITION = T.StructType([
    T.StructField("record_ts", T.TimestampType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType())])
#: Per slot: its last reading's position and what its last event stored (null before any event).
SLOT_STATE = T.StructType([
    T.StructField("slot_id", T.StringType()), T.StructField("last", POSITION),
    T.StructField("stored", T.StructType([
        T.StructField("board", T.StringType()), T.StructField("occupied", T.BooleanType())]))])
#: Changes of events; a null ``type`` withdraws the event at this position.
EVENTS = T.StructType([
    T.StructField("board_id", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("slot_id", T.StringType()),
    T.StructField("record_ts", T.TimestampType()), T.StructField("version", T.DoubleType()),
])
EVENT_COLUMNS = [f.name for f in EVENTS if f.name != "version"]
DECODED = T.StructType([*[
    T.StructField(n, T.StringType()) for n in ("tester", "slot_id", "board_id", "load_date", "problem")],
    *POSITION.fields])
#: Changes of alerts; a null ``message`` withdraws the board's alert.
MOVE_ALERTS = T.StructType([
    T.StructField("board_id", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("version", T.DoubleType()),
])

#: Outputs that later micro-batches read again.
READ_AGAIN = {"decoded": DECODED, "events": EVENTS, "move_alerts": MOVE_ALERTS}

LOCATIONS = T.StructType([
    T.StructField("board_id", T.StringType()), T.StructField("slot_id", T.StringType()),
    T.StructField("holding_slots", T.LongType()), T.StructField("last_slot_id", T.StringType()),
    T.StructField("last_type", T.StringType()), T.StructField("last_date", T.StringType()),
])


def _newest(changes: DataFrame, keys: list[str], present: str) -> DataFrame:
    """The newest change per key, without keys whose newest change is a withdrawal."""
    rest = [c for c in changes.columns if c not in (*keys, "version")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), "version").alias("_new"))
    return newest.select(*keys, "_new.*").where(F.col(present).isNotNull())


def _stored() -> Column:
    """What an event leaves in its slot."""
    removed = F.col("type") == REMOVE
    return F.struct(F.when(removed, F.lit("")).otherwise(F.col("board_id")).alias("board"),
                    (~removed).alias("occupied"))


class ChurnStream:
    """State and micro-batch logic of the streaming board churn job."""

    def __init__(self, spark: SparkSession, root: str, move_limit: int = 5, locate: bool = False):
        self.spark = spark
        self.root = root
        self.move_limit = move_limit
        self.locate = locate
        self.state = VersionedTable(spark, f"{root}/state/slots", SLOT_STATE)
        self.seen = SeenRecords(spark, root)
        self.locations = VersionedTable(spark, f"{root}/locations", LOCATIONS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = float(batch_id)
        decoded = self._write(decode_payloads(self.seen.new_records(batch, version)), "decoded", version)
        self._write(quarantine(decoded), "quarantine", version)
        readings = decoded.where(F.col("problem").isNull()).select(*READING_COLUMNS)
        changes = self._write(self._event_changes(readings, version), "events", version)
        payload = F.when(F.col("type").isNotNull(), utf8_bytes(board_event_json("board_id", "date", "type")))
        self._write(as_log(changes.select(
            utf8_bytes("board_id").alias("record_key"), payload.alias("payload"),
            "log_partition", "log_offset", "record_ts"), EVENT_TOPIC), "event_log", version)
        self._move_alerts(changes, version)
        if self.locate:
            self._locate(changes, version)

    def _write(self, df: DataFrame, name: str, version: float) -> DataFrame:
        path = batch_output(self.root, name, version)
        df.write.mode("overwrite").parquet(path)
        if name in READ_AGAIN:
            merge_outputs(self.spark, self.root, name, READ_AGAIN[name], version)
        return self.spark.read.schema(df.schema).parquet(path)

    def _event_changes(self, readings: DataFrame, version: float) -> DataFrame:
        """Events that a micro-batch adds, changes or withdraws; stores the slots' new state."""
        position = F.struct(*READING_ORDER)
        state = self.state.read_before(version)
        touched = self._write(
            readings.groupBy("slot_id").agg(F.min(position).alias("since"), F.max(position).alias("until"))
            .join(state, "slot_id", "left"), "touched", version)
        late = touched.where("since < last").select("slot_id", "since")
        start = touched.where("last IS NULL OR since > last").select("slot_id", "stored")
        replaced = None
        earliest = late.agg(F.min(F.unix_micros("since.record_ts"))).first()[0]
        if earliest is not None:
            known = self.events(version).join(late, "slot_id")
            before = known.where(position < F.col("since")).groupBy("slot_id").agg(
                F.max_by(_stored(), position).alias("stored"))
            start = start.unionByName(late.select("slot_id").join(before, "slot_id", "left"))
            replaced = known.where(position >= F.col("since")).select(*EVENT_COLUMNS)
            again = (read_outputs(self.spark, self.root, "decoded", DECODED, version)
                     .where(F.col("problem").isNull()
                            & (F.col("record_ts") >= F.timestamp_micros(F.lit(earliest))))
                     .join(late, "slot_id").where(position >= F.col("since")))
            readings = readings.unionByName(again.select(*READING_COLUMNS))
        self._write(readings.join(late, "slot_id").where(position == F.col("since")).select(
            "slot_id", *READING_ORDER), "out_of_order", version)

        found = transitions(readings, initial_state=start.where("stored IS NOT NULL").select(
            "slot_id", F.col("stored.board").alias("stored_board"),
            F.col("stored.occupied").alias("stored_occupied")))
        found = self._write(found.select(
            F.col("event_board").alias("board_id"), F.col("load_date").alias("date"), "type",
            "log_partition", "log_offset", "slot_id", "record_ts"), "replayed", version)
        last = found.groupBy("slot_id").agg(F.max_by(_stored(), position).alias("new"))
        now = (touched.select("slot_id", F.greatest("last", "until").alias("last"))
               .join(start, "slot_id", "left").join(last, "slot_id", "left")
               .select("slot_id", "last", F.coalesce("new", "stored").alias("stored")))
        self.state.write(state.join(touched, "slot_id", "left_anti").unionByName(now), version)
        if replaced is not None:
            gone = replaced.join(found, ["log_partition", "log_offset"], "left_anti")
            found = found.subtract(replaced).unionByName(
                gone.withColumn("type", F.lit(None).cast("string")))
        return found.withColumn("version", F.lit(version))

    def _move_alerts(self, changes: DataFrame, version: float) -> None:
        """Find the fifth insertion of every board that this micro-batch inserted or withdrew."""
        boards = changes.where((F.col("type").isNull() | (F.col("type") != REMOVE))
                               & F.col("board_id").isNotNull()).select("board_id").distinct()
        inserts = self.events(version + 0.5).where(F.col("type") != REMOVE).join(boards, "board_id", "left_semi")
        reached = top_k_per_group(inserts, ["board_id"], [F.col(c) for c in READING_ORDER], self.move_limit,
                                  spread=F.struct("log_partition", "log_offset"))
        reached = reached.where(F.col("rank") == self.move_limit).select(
            "board_id", "date", alert_message("board_id", F.lit(self.move_limit)).alias("message"))
        told = read_outputs(self.spark, self.root, "move_alerts", MOVE_ALERTS, version)
        told = told.groupBy("board_id").agg(
            F.max_by(F.struct("date", "message"), "version").alias("told")).join(boards, "board_id", "left_semi")
        alerts = self._write(
            reached.join(told, "board_id", "full_outer")
            .where("told IS NULL OR NOT (date <=> told.date AND message <=> told.message)")
            .select("board_id", "date", "message", F.lit(version).alias("version"),
                    F.col("told").isNull().alias("first")), "move_alerts", version)
        self._write(as_log(alerts.where("first").select(
            utf8_bytes("board_id").alias("record_key"), utf8_bytes("message").alias("payload")),
            MOVE_ALERT_TOPIC, version), "alert_log", version)

    def _locate(self, changes: DataFrame, version: float) -> None:
        """Locate again every board named by a changed event, before or after the change."""
        earlier = self.events(version).join(changes, ["log_partition", "log_offset"], "left_semi")
        boards = self._write(changes.select("board_id").union(earlier.select("board_id"))
                             .where("board_id IS NOT NULL").distinct(), "moved", version)
        now = board_locations(self.events(version + 0.5).join(boards, "board_id", "left_semi"))
        known = self.locations.read_before(version).join(boards, "board_id", "left_anti")
        self.locations.write(known.unionByName(now), version)

    def events(self, before: float = float("inf")) -> DataFrame:
        """All events of the micro-batches ``before`` a version, corrections applied."""
        changes = read_outputs(self.spark, self.root, "events", EVENTS, before)
        return _newest(changes, ["log_partition", "log_offset"], "type").select(*EVENT_COLUMNS)

    def move_alerts(self) -> DataFrame:
        alerts = read_outputs(self.spark, self.root, "move_alerts", MOVE_ALERTS)
        return _newest(alerts, ["board_id"], "message")


def run_churn_stream(spark: SparkSession, source: DataFrame, root: str, locate: bool = False) -> ChurnStream:
    """Run streaming board churn over ``source`` until caught up; resumable from ``root``."""
    job = ChurnStream(spark, root, locate=locate)
    run_until_caught_up(source.writeStream.foreachBatch(job.process), f"{root}/checkpoint")
    return job
