"""Message texts of the alert and report taps.

These texts are part of the published output and must stay byte-exact,
including the missing space before ``times`` in the alert value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert value:  "Alert triggered for board: {word}; Moved {count}times"
# Alert log:    "Rule violation: {word} has been moved {count} times and that is unacceptable!!!"
# Count tap:    "Key: {word} value: {count}"
# Event tap:    "\nBoardEvent: \nBoard: {boardId}\nType: {type}"
# Reading tap:  " val: SlotData(tester={tester}, slotId={slotId}, boardId={boardId}, loadDate={loadDate})"


def _text(col) -> Column:
    """A value as Java string concatenation renders it: null becomes 'null'."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.cast("string"), F.lit("null"))


def alert_message(key, count) -> Column:
    """'Alert triggered for board: {key}; Moved {count}times'."""
    return F.concat(F.lit("Alert triggered for board: "), _text(key), F.lit("; Moved "),
                    _text(count), F.lit("times"))


def rule_violation_message(key, count) -> Column:
    """Log line written for each alert."""
    return F.concat(F.lit("Rule violation: "), _text(key), F.lit(" has been moved "),
                    _text(count), F.lit(" times and that is unacceptable!!!"))


def count_tap_message(key, count) -> Column:
    """Log line written for each published count."""
    return F.concat(F.lit("Key: "), _text(key), F.lit(" value: "), _text(count))


def event_tap_message(board_id, event_type) -> Column:
    """Log line written for each board event."""
    return F.concat(F.lit("\nBoardEvent: \nBoard: "), _text(board_id), F.lit("\nType: "),
                    _text(event_type))


def reading_audit_line(tester, slot_id, board_id, load_date) -> Column:
    """Audit line of a decoded reading, each null written as 'null'."""
    return F.concat(F.lit(" val: SlotData(tester="), _text(tester), F.lit(", slotId="),
                    _text(slot_id), F.lit(", boardId="), _text(board_id),
                    F.lit(", loadDate="), _text(load_date), F.lit(")"))
