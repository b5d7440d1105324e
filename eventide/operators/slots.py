"""Tester slot readings and the board churn state machine (batch form).

Each reading states what a slot holds now. Per slot, in reading order, the
stored state evolves as follows (occupied means the board is not the empty
text; a null board counts as occupied):

=================  ==============  ==========  =================
stored             incoming        event       stored afterwards
=================  ==============  ==========  =================
nothing            empty           none        nothing
nothing            occupied ``A``  INIT ``A``  ``A``
``A``              empty           REMOVE A    empty
empty              occupied ``B``  ADD ``B``   ``B``
empty              empty           none        empty
``A``              occupied (any)  none        ``A``
=================  ==============  ==========  =================

So a direct change from ``A`` to ``B`` is invisible and ``A`` stays stored.

Batch form without any Python: an event happens exactly where the occupied
flag differs from the previous reading's (a first reading counts as after an
empty one), and a REMOVE names the board of the last insertion before it.
Each slot's history is cut into time blocks, so a hot slot is processed by
many tasks: running values inside a block come from window functions, and a
small per-block summary carries what came before each block. The rows are
shuffled once, on (slot, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.codecs import plain_fields, quoted_parts, reading_fields, reading_problem
from eventide.operators.ordered import TIME_BLOCK_SECONDS, previous_values, time_block
from eventide.schemas import ADD, INIT, REMOVE
from eventide.sources.logs import distinct_records

#: Reading order within a slot: event time, then log position.
READING_ORDER = ["record_ts", "log_partition", "log_offset"]
READING_COLUMNS = ["log_partition", "log_offset", "record_ts", "tester", "slot_id", "board_id",
                   "load_date"]


def decode_slot_records(slot_log: DataFrame) -> DataFrame:
    """Distinct slot records with ``problem`` (null for a reading) and the decoded fields."""
    return decode_payloads(distinct_records(slot_log))


def decode_payloads(records: DataFrame) -> DataFrame:
    """Slot records with ``problem`` (null for a reading) and the decoded fields."""
    # The fields come out of generators, as filters don't repeat those: a payload is parsed once,
    # whatever is asked of its fields and its problem later.
    once = lambda value: F.explode(F.array(value))
    decoded = (records.select("*", once(quoted_parts("payload")).alias("_parts"))
               .select("*", once(plain_fields("payload", F.col("_parts"))).alias("_plain"))
               .select("*", once(F.coalesce("_plain", reading_fields("payload"))).alias("_f")))
    return decoded.select(
        *records.columns,
        F.when(F.col("_plain").isNull(), reading_problem("payload", F.col("_f"))).alias("problem"),
        F.col("_f.tester").alias("tester"), F.col("_f.slotId").alias("slot_id"),
        F.col("_f.boardId").alias("board_id"), F.col("_f.loadDate").alias("load_date"),
    )


def readings(slot_log: DataFrame) -> DataFrame:
    """Typed readings: one row per distinct record whose payload is a valid reading."""
    return decode_slot_records(slot_log).where(F.col("problem").isNull()).select(*READING_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that are not readings, with their unchanged payload and the reason."""
    return decoded.where(F.col("problem").isNotNull()).select(
        "log_partition", "log_offset", "payload", F.col("problem").alias("reason"))


def occupied(board) -> Column:
    """Occupied means the board is not the empty text; null counts as occupied."""
    board = F.col(board) if isinstance(board, str) else board
    return ~board.eqNullSafe(F.lit(""))


def transitions(readings_df: DataFrame, keys: list[str] | None = None,
                order: list[str] | None = None, block=None,
                initial_state: DataFrame | None = None) -> DataFrame:
    """Board events of ordered readings, with the reading behind each event.

    ``keys`` defaults to ``["slot_id"]`` (the tester is not part of the key).
    ``initial_state`` optionally gives each slot's stored state before these
    readings, as ``(keys..., stored_board, stored_occupied)``; slots absent
    from it start with nothing stored.

    Returns every column of the triggering reading plus ``type`` and
    ``event_board`` (the board the event names: the stored board for REMOVE).
    """
    keys = keys or ["slot_id"]
    order = order or READING_ORDER
    block = block if block is not None else time_block("record_ts", TIME_BLOCK_SECONDS)
    cols = readings_df.columns
    rows = readings_df.select("*", F.lit(False).alias("_state"), F.lit(1).alias("_run"),
                              occupied("board_id").alias("_occ"),
                              block.alias("_block"))
    if initial_state is not None:
        # The stored state sorts before every reading of its slot and acts as
        # the last event so far: it sets the previous flag and the board a
        # REMOVE names, and turns a first occupancy into ADD rather than INIT.
        state_rows = initial_state.select(
            *[F.col(k) for k in keys],
            F.col("stored_board").alias("board_id"),
            F.lit(True).alias("_state"), F.lit(0).alias("_run"),
            F.col("stored_occupied").alias("_occ"),
            F.lit(-1).cast("long").alias("_block"))
        for c in cols:
            if c not in state_rows.columns:
                state_rows = state_rows.withColumn(c, F.lit(None).cast(readings_df.schema[c].dataType))
        rows = rows.unionByName(state_rows.select(*rows.columns))
    return _events_single_pass(rows, keys, ["_run", *order], cols)


def _events_single_pass(rows: DataFrame, keys: list[str], order: list[str],
                        cols: list[str]) -> DataFrame:
    """Events from ordered rows with one shuffle of the rows, on (keys, block).

    Within each (key, block) window the previous reading's occupancy and the
    last insertion so far are running values. A small summary per block,
    aggregated on the already partitioned rows, gives each block what came
    before it: the occupancy of the previous block's last row, the board of
    the last insertion and whether any event happened yet.
    """
    w = Window.partitionBy(*keys, "_block").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ordering = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    staged = rows.select("*", F.lag("_occ").over(w).alias("_lag_occ"),
                         (F.row_number().over(w) == 1).alias("_first"))
    local_change = ~F.col("_first") & (F.col("_occ") != F.col("_lag_occ"))
    summary = staged.groupBy(*keys, "_block").agg(
        F.min(F.struct(ordering.alias("o"), F.col("_occ").alias("occ"),
                       F.col("_state").alias("state"),
                       F.struct(F.col("board_id").alias("b")).alias("board"))).alias("first"),
        F.max(F.struct(ordering.alias("o"), F.col("_occ").alias("occ"))).alias("last"),
        F.max(local_change.cast("int")).alias("local_change"),
        F.max(F.when(local_change & F.col("_occ"),
                     F.struct(ordering.alias("o"), F.struct(F.col("board_id").alias("b"))
                              .alias("board")))).alias("local_insert"))
    wb = Window.partitionBy(*keys).orderBy("_block")
    prior = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_occ = F.lag(F.col("last.occ")).over(wb)
    first_kept = F.col("first.state") | (F.col("first.occ") != F.coalesce(carry_occ, F.lit(False)))
    carried = summary.select(
        *keys, "_block", carry_occ.alias("_carry_occ"),
        first_kept.alias("_first_kept"), "local_change", "local_insert", "first")
    block_insert = F.coalesce(F.col("local_insert.board"),
                              F.when(F.col("_first_kept") & F.col("first.occ"), F.col("first.board")))
    block_kept = F.col("_first_kept") | (F.col("local_change") == 1)
    carried = carried.select(
        *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)], F.col("_block").alias("_cblk"),
        "_carry_occ",
        F.last(block_insert, ignorenulls=True).over(prior).alias("_carry_insert"),
        F.max(block_kept.cast("int")).over(prior).alias("_carry_kept"))
    cond = F.col("_block") == F.col("_cblk")
    for i, k in enumerate(keys):
        cond = cond & (F.col(k) == F.col(f"_ck{i}"))
    joined = staged.join(carried, cond, "left")
    prev_occ = F.when(F.col("_first"), F.col("_carry_occ")).otherwise(F.col("_lag_occ"))
    kept = F.col("_state") | (F.col("_occ") != F.coalesce(prev_occ, F.lit(False)))
    flagged = joined.select("*", kept.alias("_kept"))
    insert = F.when(F.col("_kept") & F.col("_occ"), F.struct(F.col("board_id").alias("b")))
    marked = flagged.select(
        "*",
        F.last(insert, ignorenulls=True).over(before).alias("_in_insert"),
        F.max(F.col("_kept").cast("int")).over(before).alias("_in_kept"))
    any_before = (F.coalesce(F.col("_in_kept"), F.lit(0)) == 1) | \
        (F.coalesce(F.col("_carry_kept"), F.lit(0)) == 1)
    stored = F.coalesce(F.col("_in_insert"), F.col("_carry_insert"))
    return marked.where(F.col("_kept") & ~F.col("_state")).select(
        *[F.col(c) for c in cols],
        F.when(~F.col("_occ"), F.lit(REMOVE)).when(any_before, F.lit(ADD))
         .otherwise(F.lit(INIT)).alias("type"),
        F.when(~F.col("_occ"), stored["b"]).otherwise(F.col("board_id")).alias("event_board"),
    )


def slot_events_of(readings_df: DataFrame, initial_state: DataFrame | None = None) -> DataFrame:
    """Events of readings: ``slot_id, board_id, date, type``, position and reading fields."""
    ev = transitions(readings_df, initial_state=initial_state)
    return ev.select("slot_id", F.col("event_board").alias("board_id"),
                     F.col("load_date").alias("date"), "type", "log_partition", "log_offset",
                     "record_ts", "tester", F.col("board_id").alias("reading_board"),
                     "load_date")


def state_of_events(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per slot, the reading behind its last event, plus the stored board and flag."""
    keys = keys or ["slot_id"]
    order = F.struct(*[F.col(c) for c in READING_ORDER])
    last = events.groupBy(*keys).agg(F.max_by(F.struct(*[
        F.col(c) for c in ["tester", "reading_board", "load_date", "log_partition",
                           "log_offset", "record_ts", "type", "board_id"]]), order).alias("s"))
    return last.select(
        *keys,
        F.col("s.tester").alias("tester"),
        F.col("s.reading_board").alias("board_id"),
        F.col("s.load_date").alias("load_date"),
        F.col("s.log_partition").alias("log_partition"),
        F.col("s.log_offset").alias("log_offset"),
        F.col("s.record_ts").alias("record_ts"),
        (F.col("s.type") != REMOVE).alias("stored_occupied"),
        F.when(F.col("s.type") == REMOVE, F.lit("")).otherwise(F.col("s.board_id"))
         .alias("stored_board"),
    )


def stays(events: DataFrame, *keep: str) -> DataFrame:
    """One row per INIT or ADD event with the REMOVE that closes it (null while open).

    ``keep`` names columns of the opening event to carry along.
    """
    with_next = previous_values(
        events, ["slot_id"], READING_ORDER, time_block("record_ts"),
        ["type", "date", "record_ts"], prefix="next_", has_prev="_has_next", descending=True)
    opens = with_next.where(F.col("type") != REMOVE)
    closed = F.col("_has_next")
    return opens.select(
        "log_partition", "log_offset", "slot_id", "board_id",
        F.col("date").alias("start_date"), F.col("record_ts").alias("start_ts"),
        F.when(closed, F.col("next_date")).alias("end_date"),
        F.when(closed, F.col("next_record_ts")).alias("end_ts"),
        F.when(closed, F.unix_micros("next_record_ts") - F.unix_micros("record_ts"))
         .alias("dwell_us"),
        *keep,
    )


def board_locations(events: DataFrame) -> DataFrame:
    """Where each board is, or was last: one row per board with at least one event.

    Several slots may hold a board at once; ``slot_id`` is the one that took it last, and
    ``holding_slots`` their number. The ``last_`` columns tell the board's latest event.
    """
    position = F.struct(*READING_ORDER)
    per_slot = events.where(F.col("board_id").isNotNull()).groupBy("board_id", "slot_id").agg(
        F.max(F.struct(position.alias("at"), "slot_id", "type", "date")).alias("last"))
    holds = F.col("last.type") != REMOVE
    per_board = per_slot.groupBy("board_id").agg(
        F.max(F.when(holds, F.col("last"))).alias("held"), F.count_if(holds).alias("holding_slots"),
        F.max("last").alias("last"))
    return per_board.select("board_id", F.col("held.slot_id").alias("slot_id"), "holding_slots",
                            F.col("last.slot_id").alias("last_slot_id"), F.col("last.type").alias("last_type"),
                            F.col("last.date").alias("last_date"))
