"""Jobs over the slot log (``slot-data``): decoding, board churn and slot analytics.

Each function takes the session and the folder holding the tables
(``slot_log.parquet``, ``offset_marks.parquet``) and returns a DataFrame.
Functions that publish also take ``out_dir``; without it they write under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.codecs import board_event_json, reading_json, repaired_reading
from eventide.functions.messages import alert_message, event_tap_message, reading_audit_line
from eventide.functions.text import utc_day, utc_hour, utf8_bytes
from eventide.operators.common import materialize
from eventide.operators.graph import connected_components
from eventide.operators.ordered import previous_values, time_block
from eventide.operators.slots import (
    READING_COLUMNS, READING_ORDER, decode_payloads, decode_slot_records, occupied, quarantine,
    readings, slot_events_of, state_of_events, stays,
)
from eventide.operators.snapshot import end_offsets, snapshot
from eventide.operators.stateful import DOUBLE_PLACEMENT_SCHEMA, double_placements, stateful_transform
from eventide.operators.transforms import ingest_json
from eventide.plans.common import Run, broadcast_if_small, committed, subfolders
from eventide.schemas import EVENT_TOPIC, MOVE_ALERT_TOPIC, REMOVE, SLOT_TOPIC
from eventide.sources.logs import read_log, read_offset_marks, write_log

#: Insertions of one board at or above which a board-move alert fires.
MOVE_LIMIT = 5
#: Default moment of the point-in-time slot view.
DEFAULT_AT = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)

EVENT_COLUMNS = ["slot_id", "board_id", "date", "type", "log_partition", "log_offset", "record_ts"]
STATE_COLUMNS = ["slot_id", "tester", "board_id", "load_date", "log_partition", "log_offset"]


def _slot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "slot_log")


def materialized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings, written once for plans that read them in several branches.

    They are a Parquet table, so each branch reads only the columns that it needs.
    """
    return Run(spark, "slot_readings").write(readings(_slot_log(spark, data_dir)), "readings")


def _events(spark: SparkSession, data_dir: str, rd: DataFrame | None = None) -> DataFrame:
    """Churn events, materialized once: most slot analytics read them more than once."""
    rd = rd if rd is not None else materialized_readings(spark, data_dir)
    return materialize(slot_events_of(rd))


# ---------------------------------------------------------------------------
# Decoding, quarantine, audit and re-publishing


def ingest_slot_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with an explicit schema; non-readings are left out."""
    return readings(_slot_log(spark, data_dir))


def slot_payload_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct slot record that is not a valid reading, with the reason."""
    return quarantine(decode_slot_records(_slot_log(spark, data_dir)))


def ingest_slot_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode slot payloads into a typed readings table and a quarantine, both written."""
    run = Run(spark, "ingest_slot_readings", out_dir)
    decoded = run.write(decode_slot_records(_slot_log(spark, data_dir)), "decoded")
    run.write(quarantine(decoded), "quarantine")
    return run.write(decoded.where(F.col("problem").isNull()).select(*READING_COLUMNS), "readings")


def slot_payload_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine of invalid slot payloads to its own folder."""
    run = Run(spark, "slot_payload_quarantine", out_dir)
    return run.write(slot_payload_quarantine_table(spark, data_dir), "quarantine")


def slot_quarantine_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recover readings that were rejected only for unknown or wrongly cased field names.

    Writes the recovered ``readings``, shaped like ingested ones, and a ``quarantine`` of the
    records that still aren't readable. Only rejected records are parsed again.
    """
    run = Run(spark, "slot_quarantine_recovery", out_dir)
    rejected = decode_slot_records(_slot_log(spark, data_dir)).where("problem IS NOT NULL").select(
        "log_partition", "log_offset", "record_ts", F.col("payload").alias("original"),
        F.col("problem").alias("first_problem"))
    again = run.write(decode_payloads(rejected.withColumn("payload", repaired_reading("original"))), "decoded")
    run.write(again.where("problem IS NOT NULL").select(
        "log_partition", "log_offset", F.col("original").alias("payload"),
        F.when(F.col("payload").isNull(), F.col("first_problem")).otherwise(F.col("problem")).alias("reason")),
        "quarantine")
    return run.write(again.where("problem IS NULL").select(*READING_COLUMNS), "readings")


def slot_reading_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit line per distinct slot record, readings and non-readings alike."""
    decoded = decode_slot_records(_slot_log(spark, data_dir))
    line = (F.when(F.col("problem").isNull(),
                   reading_audit_line("tester", "slot_id", "board_id", "load_date"))
             .when(F.col("problem") == "null", F.lit(" val: null")))
    return decoded.select("log_partition", "log_offset", line.alias("line"))


def slot_reading_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render every slot record as an audit line (audit table) and quarantine the rest."""
    run = Run(spark, "slot_reading_audit", out_dir)
    decoded = run.write(decode_slot_records(_slot_log(spark, data_dir)), "decoded")
    run.write(quarantine(decoded), "quarantine")
    line = (F.when(F.col("problem").isNull(),
                   reading_audit_line("tester", "slot_id", "board_id", "load_date"))
             .when(F.col("problem") == "null", F.lit(" val: null")))
    return run.write(decoded.select("log_partition", "log_offset", line.alias("line")), "audit")


def republish_slot_readings_table(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Readings re-encoded as canonical JSON records keyed by slot id, with columns to ``keep``."""
    rd = readings(_slot_log(spark, data_dir))
    return rd.select(*keep, "log_partition", "log_offset", utf8_bytes("slot_id").alias("record_key"),
                     utf8_bytes(reading_json("tester", "slot_id", "board_id", "load_date"))
                     .alias("payload"))


def republish_slot_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write canonical reading records in the log envelope."""
    run = Run(spark, "republish_slot_readings", out_dir)
    result = run.write(republish_slot_readings_table(spark, data_dir, "record_ts"), "result")
    write_log(result, run.path("slot_log"), topic=SLOT_TOPIC)
    return result.drop("record_ts")


# ---------------------------------------------------------------------------
# Board churn


def slot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """INIT, ADD and REMOVE events per slot, with the triggering reading's position."""
    return _events(spark, data_dir).select(*EVENT_COLUMNS)


def board_event_records(events: DataFrame, *keep: str) -> DataFrame:
    """Events as JSON records keyed by board (null board: null key), with columns to ``keep``."""
    return events.select(*keep, "log_partition", "log_offset",
                         utf8_bytes("board_id").alias("record_key"),
                         utf8_bytes(board_event_json("board_id", "date", "type")).alias("payload"))


def board_churn(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: slot log to board events, published as JSON keyed by board.

    Writes ``quarantine`` (non-readings), ``event_log`` (the published
    records), ``event_report`` (one tap line per event) and ``result``.
    """
    run = Run(spark, "board_churn", out_dir)
    decoded = run.write(decode_slot_records(_slot_log(spark, data_dir)), "decoded")
    run.write(quarantine(decoded), "quarantine")
    rd = decoded.where(F.col("problem").isNull()).select(*READING_COLUMNS)
    events = run.write(slot_events_of(materialize(rd)), "events")
    write_log(board_event_records(events, "record_ts").withColumn("topic", F.lit(EVENT_TOPIC)),
              run.path("event_log"))
    run.write(events.select("log_partition", "log_offset",
                            event_tap_message("board_id", "type").alias("line")), "event_report")
    return events.select("board_id", "date", "type", "log_partition", "log_offset")


def board_event_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events as JSON records keyed by board."""
    return board_event_records(_events(spark, data_dir))


def board_event_json_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish churn events as JSON records in the envelope to an event log folder."""
    run = Run(spark, "board_event_json", out_dir)
    result = run.write(board_event_records(_events(spark, data_dir), "record_ts"), "result")
    write_log(result, run.path("event_log"), topic=EVENT_TOPIC)
    return result.drop("record_ts")


# ---------------------------------------------------------------------------
# Slot state


def slot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot, the reading behind its latest event (the state store's content)."""
    return state_of_events(_events(spark, data_dir)).select(*STATE_COLUMNS)


def slot_state_at_time(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """What each slot held at ``at``: state after its last event stamped at or before it."""
    events = _events(spark, data_dir).where(F.col("record_ts") <= F.lit(at))
    order = F.struct(*[F.col(c) for c in READING_ORDER])
    last = events.groupBy("slot_id").agg(
        F.max_by(F.struct("type", "board_id", "date", "record_ts"), order).alias("s"))
    board = F.when(F.col("s.type") == REMOVE, F.lit("")).otherwise(F.col("s.board_id"))
    return last.select("slot_id", board.alias("board_id"), occupied(board).alias("occupied"),
                       F.col("s.date").alias("since_date"), F.col("s.record_ts").alias("since_ts"))


def merge_slot_records(spark: SparkSession, slot_log: DataFrame, root: str) -> DataFrame:
    """Merge the records appended to a slot log since the last call into the state table under ``root``.

    Each call that finds new records adds one folder ``run=<n>`` with its ``quarantine``, new
    ``events``, their ``event_log``, the log's ``ends`` and, written last, the whole ``state``.
    A run that stopped early has no state: it is passed over and its records are merged by the
    next call. Without new records nothing is written. Records count as new by their offset,
    so each partition must be appended in offset order.
    """
    runs = subfolders(spark, root, "run=")
    done = [name for name in runs if committed(spark, f"{root}/{name}/state")]
    state = spark.read.parquet(f"{root}/{done[-1]}/state") if done else None
    partition = ["topic", "log_partition"]
    if done:
        ends = spark.read.parquet(f"{root}/{done[-1]}/ends")
        slot_log = (slot_log.join(broadcast_if_small(ends), partition, "left")
                    .where("end_offset IS NULL OR log_offset >= end_offset").drop("end_offset"))
        if slot_log.isEmpty():
            return state
    number = int(runs[-1].removeprefix("run=")) + 1 if runs else 1
    run = Run(spark, "merge_slot_records", f"{root}/run={number:08d}")
    decoded = run.write(decode_slot_records(slot_log), "decoded")
    run.write(quarantine(decoded), "quarantine")
    seen = end_offsets(decoded).drop("records")
    if done:
        seen = seen.union(ends).groupBy(*partition).agg(F.max("end_offset").alias("end_offset"))
    run.write(seen, "ends")
    fresh = decoded.where("problem IS NULL").select(*READING_COLUMNS)
    events = run.write(slot_events_of(fresh, state and state.select(
        "slot_id", "stored_board", "stored_occupied")), "events")
    write_log(board_event_records(events, "record_ts"), run.path("event_log"), topic=EVENT_TOPIC)
    changed = state_of_events(events)
    if done:
        changed = state.join(changed.select("slot_id"), "slot_id", "left_anti").unionByName(changed)
    return run.write(changed, "state")


def slot_state_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a per-slot state table up to date with a growing slot log.

    The first run covers the log up to the captured end offsets, the second one the rest.
    Calling again with the same ``out_dir`` merges what was appended since.
    """
    root = Run(spark, "slot_state_merge", out_dir).root
    log = _slot_log(spark, data_dir)
    if not any(committed(spark, f"{root}/{name}/state") for name in subfolders(spark, root, "run=")):
        merge_slot_records(spark, snapshot(log, read_offset_marks(spark, data_dir)), root)
    return merge_slot_records(spark, log, root).select(*STATE_COLUMNS)


# ---------------------------------------------------------------------------
# Stays, occupancy and board movement


def board_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each board stayed: every INIT or ADD with its closing REMOVE."""
    return stays(_events(spark, data_dir))


def slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot: readings, insertions, removals, occupied time and last reading time."""
    rd = materialized_readings(spark, data_dir)
    per_slot = rd.groupBy("slot_id").agg(F.count(F.lit(1)).alias("readings"),
                                         F.max("record_ts").alias("last_ts"))
    events = _events(spark, data_dir, rd)
    counts = events.groupBy("slot_id").agg(
        F.count_if(F.col("type") != REMOVE).alias("insertions"),
        F.count_if(F.col("type") == REMOVE).alias("removals"))
    st = stays(events)
    joined = st.join(per_slot.select("slot_id", F.col("last_ts").alias("slot_last_ts")), "slot_id")
    stay_us = F.coalesce(F.col("dwell_us"),
                         F.unix_micros("slot_last_ts") - F.unix_micros("start_ts"))
    occupied_us = joined.groupBy("slot_id").agg(F.sum(stay_us).alias("occupied_us"))
    out = per_slot.join(counts, "slot_id", "left").join(occupied_us, "slot_id", "left")
    return out.select("slot_id", "readings",
                      F.coalesce("insertions", F.lit(0)).cast("long").alias("insertions"),
                      F.coalesce("removals", F.lit(0)).cast("long").alias("removals"),
                      F.coalesce("occupied_us", F.lit(0)).cast("long").alias("occupied_us"),
                      "last_ts")


def tester_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of boards from one tester to the next, with the time between their stays."""
    found = stays(_events(spark, data_dir), "tester").where(F.col("board_id").isNotNull())
    moves = previous_values(found, ["board_id"], ["start_ts", "log_partition", "log_offset"], time_block("start_ts"),
                            ["tester", "slot_id", "start_ts"], prefix="to_", has_prev="_moves",
                            descending=True).where("_moves")
    overlaps = F.coalesce(F.col("end_ts") > F.col("to_start_ts"), F.lit(True))
    pause = F.unix_micros("to_start_ts") - F.unix_micros("end_ts")
    return moves.groupBy(F.col("tester").alias("from_tester"), "to_tester").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("board_id").alias("boards"),
        F.count_if(F.col("slot_id") == F.col("to_slot_id")).alias("same_slot"),
        F.count_if(overlaps).alias("overlaps"),
        F.coalesce(F.sum(F.when(~overlaps, pause)), F.lit(0)).alias("transfer_us"))


def slot_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: total occupied slot time, and the most slots occupied at one moment.

    The number of occupied slots is a running total of arrivals and departures. It runs
    within minutes, which start from the totals of the minutes before them.
    """
    rd = materialized_readings(spark, data_dir)
    ends = rd.groupBy("slot_id").agg(F.max("record_ts").alias("last_ts"))
    held = stays(_events(spark, data_dir, rd)).join(ends, "slot_id").select(
        F.unix_micros("start_ts").alias("start"),
        F.unix_micros(F.coalesce("end_ts", "last_ts")).alias("end")).where(F.col("end") > F.col("start"))
    hour, minute = 3_600_000_000, 60_000_000
    whole = lambda at: at - F.pmod(at, F.lit(hour))
    per_hour = held.select("*", F.explode(F.sequence(
        whole(F.col("start")), whole(F.col("end") - 1), F.lit(hour))).alias("hour"))
    used = materialize(per_hour.groupBy("hour").agg(F.sum(
        F.least("end", F.col("hour") + hour) - F.greatest("start", "hour")).alias("occupied_us")))

    steps = held.select(F.col("start").alias("at"), F.lit(1).alias("step")).unionAll(
        held.select("end", F.lit(-1))).unionAll(used.select("hour", F.lit(0)))
    steps = (steps.groupBy("at").agg(F.sum("step").alias("step"))
             .withColumn("minute", F.floor(F.col("at") / minute)))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("minute").agg(F.sum("step").alias("step")).select(
        "minute", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("minute").orderBy("at")
    peaks = (steps.withColumn("level", F.sum("step").over(inside)).join(carried, "minute")
             .groupBy(whole(F.col("at")).alias("hour"))
             .agg(F.max(F.col("level") + F.col("carried")).alias("peak_slots")))
    return used.join(peaks, "hour").select(
        F.timestamp_micros("hour").alias("hour"), "occupied_us", "peak_slots")


def _insertions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_events(spark, data_dir)
            .where((F.col("type") != REMOVE) & F.col("board_id").isNotNull()))


def board_move_alerts_table(spark: SparkSession, data_dir: str, limit: int = MOVE_LIMIT) -> DataFrame:
    """Boards inserted ``limit`` or more times, with the alert message."""
    moves = _insertions(spark, data_dir).groupBy("board_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("slot_id").alias("slots"))
    return moves.where(F.col("moves") >= limit).select(
        "board_id", "moves", "slots", alert_message("board_id", "moves").alias("message"))


def board_move_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish board-move alerts to an alert log keyed by board id."""
    run = Run(spark, "board_move_alerts", out_dir)
    result = run.write(board_move_alerts_table(spark, data_dir), "result")
    write_log(result.select(utf8_bytes("board_id").alias("record_key"),
                            utf8_bytes("message").alias("payload")), run.path("alert_log"),
              topic=MOVE_ALERT_TOPIC)
    return result


def board_slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board's path through slots, in reading order, repeats kept."""
    ins = _insertions(spark, data_dir)
    hist = ins.groupBy("board_id").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in READING_ORDER],
                                             F.col("slot_id"), F.col("date")))).alias("h"))
    return hist.select("board_id", F.transform("h", lambda x: x["slot_id"]).alias("slots"),
                       F.size("h").cast("long").alias("insertions"),
                       F.col("h")[0]["date"].alias("first_date"),
                       F.element_at("h", -1)["date"].alias("last_date"))


def board_double_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards put into a slot while another slot still holds them: mislabelled, or a missed empty reading.

    Events are few beside readings, and each board's are scanned in order without being held in memory.
    """
    events = slot_events_of(materialized_readings(spark, data_dir)).where(F.col("board_id").isNotNull())
    return stateful_transform(events.select("board_id", "slot_id", "date", "type", *READING_ORDER),
                              ["board_id"], READING_ORDER, double_placements, DOUBLE_PLACEMENT_SCHEMA, as_lists=True)


def board_slot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots linked (directly or in a chain) by boards that moved between them."""
    ins = _insertions(spark, data_dir).select("slot_id", "board_id")
    edges = ins.distinct()
    labels = connected_components(edges, edges.select("slot_id"), "slot_id", "board_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("slot_id", F.col("label").alias("group_id"),
                                              "group_size")


# ---------------------------------------------------------------------------
# Rankings and profiles


def busiest_slots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slots with the most events (ties: slot id ascending)."""
    per_slot = _events(spark, data_dir).groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("type") == REMOVE).alias("removals"))
    top = per_slot.orderBy(F.col("events").desc(), F.col("slot_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("slot_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "slot_id", "events",
                      "removals")


def tester_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tester text: readings, distinct slots, events caused and removals among them."""
    rd = materialized_readings(spark, data_dir)
    per_tester = rd.groupBy("tester").agg(F.count(F.lit(1)).alias("readings"),
                                          F.count_distinct("slot_id").alias("slots"))
    ev = _events(spark, data_dir, rd).groupBy(F.col("tester").alias("ev_tester")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("type") == REMOVE).alias("removals"))
    joined = per_tester.join(ev, per_tester["tester"].eqNullSafe(ev["ev_tester"]), "left")
    return joined.select("tester", "readings", "slots",
                         F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                         F.coalesce("removals", F.lit(0)).cast("long").alias("removals"))


def tester_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot ids reported by two or more testers (null counts as a tester value)."""
    rd = readings(_slot_log(spark, data_dir))
    per_pair = rd.groupBy("slot_id", "tester").agg(F.count(F.lit(1)).alias("n"))
    per_slot = per_pair.groupBy("slot_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.sort_array(F.collect_list("tester")).alias("testers"),
        F.coalesce(F.sum(F.when(F.col("tester").isNull(), F.col("n"))), F.lit(0))
         .cast("long").alias("null_testers"),
        F.sum("n").alias("readings"))
    return per_slot.where(F.col("values") >= 2).select("slot_id", "testers", "null_testers",
                                                        "readings")


def direct_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board changes that skip the empty reading, invisible to churn events."""
    rd = materialized_readings(spark, data_dir)
    prev = previous_values(rd, ["slot_id"], READING_ORDER, time_block("record_ts"), ["board_id"])
    swap = (F.col("has_prev") & occupied("prev_board_id") & occupied("board_id")
            & ~F.col("prev_board_id").eqNullSafe(F.col("board_id")))
    return prev.where(swap).select("slot_id", "log_partition", "log_offset",
                                   F.col("prev_board_id").alias("from_board"),
                                   F.col("board_id").alias("to_board"), "load_date")


def slot_reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted update stream: a slot's first reading and every change of board."""
    rd = materialized_readings(spark, data_dir)
    prev = previous_values(rd, ["slot_id"], READING_ORDER, time_block("record_ts"), ["board_id"])
    keep = ~F.col("has_prev") | ~F.col("prev_board_id").eqNullSafe(F.col("board_id"))
    return prev.where(keep).select("slot_id", "log_partition", "log_offset", "record_ts",
                                   F.col("prev_board_id").alias("previous_board"), "board_id",
                                   "load_date")


def slot_churn_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each type per UTC hour, with the distinct boards involved."""
    ev = _events(spark, data_dir)
    return ev.groupBy(utc_hour("record_ts").alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("board_id").alias("boards"))


def approx_distinct_boards_per_day(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty boards per UTC day."""
    rd = readings(_slot_log(spark, data_dir))
    boards = rd.where(F.col("board_id").isNotNull() & (F.col("board_id") != ""))
    return boards.groupBy(utc_day("record_ts").alias("day")).agg(
        F.approx_count_distinct("board_id", rsd).alias("approx_boards"))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of closed stays per day of insertion."""
    st = stays(_events(spark, data_dir)).where(F.col("dwell_us").isNotNull())
    q = F.percentile_approx("dwell_us", [0.5, 0.9], accuracy)
    agg = st.groupBy(utc_day("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return agg.select("day", "stays", F.col("q")[0].cast("long").alias("p50_us"),
                      F.col("q")[1].cast("long").alias("p90_us"))


def snapshot_slot_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the bounded snapshot of the slot topic; non-readings go to a quarantine."""
    run = Run(spark, "snapshot_slot_readings", out_dir)
    marks = read_offset_marks(spark, data_dir)
    snap = snapshot(_slot_log(spark, data_dir), marks, ["topic", "log_partition"])
    decoded = run.write(decode_slot_records(snap), "decoded")
    run.write(quarantine(decoded), "quarantine")
    return decoded.where(F.col("problem").isNull()).select(
        "log_partition", "log_offset", "tester", "slot_id", "board_id", "load_date")



def board_event_log_readback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the churn events, read the event log back, and check it per event type.

    The event log is what other systems consume, so this verifies it end to
    end: each published record is decoded again with the explicit event
    schema and compared with the event it came from (board, date, type and
    the key, which must equal the board). One row per event type: events,
    records read back, and how many of them differ.
    """
    run = Run(spark, "board_event_log_readback", out_dir)
    events = run.write(slot_events_of(materialized_readings(spark, data_dir)).select(*EVENT_COLUMNS), "events")
    write_log(board_event_records(events, "record_ts").withColumn("topic", F.lit(EVENT_TOPIC)),
              run.path("event_log"))
    log = spark.read.parquet(run.path("event_log"))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("boardId", "date", "type")])
    back = ingest_json(log, schema).select(
        "log_partition", "log_offset", F.col("record_key").cast("string").alias("key"),
        F.col("boardId").alias("b_board"), F.col("date").alias("b_date"), F.col("type").alias("b_type"))
    joined = events.join(back, ["log_partition", "log_offset"], "left")
    same = (F.col("b_type").isNotNull() & F.col("board_id").eqNullSafe(F.col("b_board"))
            & F.col("key").eqNullSafe(F.col("board_id")) & F.col("date").eqNullSafe(F.col("b_date"))
            & (F.col("type") == F.col("b_type")))
    return joined.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("b_type").isNotNull()).alias("read_back"),
        F.count_if(~same).alias("mismatches"))
