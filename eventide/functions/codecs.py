"""Record codecs as Column expressions: counts, JSON readings and JSON events.

Decoding runs inside the JVM (whole-stage code generation where Spark supports
it). Only the repair of field names, meant for quarantined records, uses Python.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import BOARD_EVENT_JSON_FIELDS, READING_JSON, READING_JSON_FIELDS

# ---------------------------------------------------------------------------
# 8-byte big-endian counts


def encode_long(col) -> Column:
    """A long as 8 bytes, big-endian two's complement (null stays null)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(col.cast("long")), 16, "0"))


def decode_long(col) -> Column:
    """8 big-endian two's-complement bytes as a long; null unless exactly 8 bytes."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(col) == 8,
                  F.conv(F.hex(col), 16, -10).cast("long"))


def count_value_problem(col) -> Column:
    """Why a count payload cannot be a count: 'null', 'size', or null when valid."""
    col = F.col(col) if isinstance(col, str) else col
    return (F.when(col.isNull(), F.lit("null"))
             .when(F.octet_length(col) != 8, F.lit("size")))


# ---------------------------------------------------------------------------
# Slot readings in JSON

_COLON = r"[ \t\r\n]*:[ \t\r\n]*"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def _strict_reading_problem(payload: Column, text: Column) -> Column:
    """Full strict check of a payload; see :func:`reading_problem` for the reasons."""
    # Strict parse of the text, and of the text wrapped in brackets: the
    # wrapped form fails when anything but white space trails the first
    # value, and its length shows when several values were concatenated.
    parsed = F.try_parse_json(text)
    wrapped_text = F.concat(F.lit("["), text, F.lit("]"))
    one_value = (F.try_parse_json(wrapped_text).isNotNull()
                 & (F.json_array_length(wrapped_text) == 1))
    kind = F.schema_of_variant(parsed)
    is_object = parsed.isNotNull() & one_value & kind.startswith("OBJECT")
    allowed = F.array(*[F.lit(n) for n in READING_JSON_FIELDS])
    unknown = F.exists(F.json_object_keys(text), lambda k: ~F.array_contains(allowed, k))
    bad_type = F.lit(False)
    for name in READING_JSON_FIELDS:
        field_kind = F.schema_of_variant(F.variant_get(parsed, f"$.{name}", "variant"))
        bad_type = bad_type | F.coalesce(field_kind.rlike("^(OBJECT|ARRAY)"), F.lit(False))
    slot = F.variant_get(parsed, "$.slotId", "variant")
    slot_missing = F.coalesce(slot.isNull() | F.is_variant_null(slot), F.lit(True))
    return (F.when(payload.isNull(), F.lit("null"))
             .when(F.octet_length(payload) == 0, F.lit("empty"))
             .when(~F.is_valid_utf8(text), F.lit("malformed"))
             .when(parsed.isNotNull() & one_value & (kind == "VOID"), F.lit("null"))
             .when(~is_object, F.lit("malformed"))
             .when(unknown, F.lit("unknown_field"))
             .when(bad_type, F.lit("bad_type"))
             .when(slot_missing, F.lit("no_slot")))


def reading_problem(payload, fields: Column | None = None) -> Column:
    """Why a slot-data payload is not a reading, or null when it is one.

    A reading is UTF-8 JSON text holding exactly one object whose field names
    are all among tester, slotId, boardId, loadDate (exact case), each value a
    string, number, boolean or null, with slotId present and not null.
    Reasons, first that applies: 'null' (null payload or the JSON text null),
    'empty' (zero bytes), 'malformed' (not one JSON object: bad syntax, single
    quotes, arrays, cut-off or trailing text, invalid UTF-8), 'unknown_field',
    'bad_type' (an object or array as a value), 'no_slot'.

    Fast path: a payload equal to the canonical JSON rebuilt from its own
    decoded fields (``fields``, from :func:`reading_fields`) is a reading, as
    canonical JSON is valid and holds exactly the four names. Only other
    payloads (other field orders, spacing, numbers, dirty records) take the
    strict checks, which parse the text as a variant.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    text = payload.cast("string")
    fields = fields if fields is not None else reading_fields(payload)
    canonical = F.when(fields.isNotNull(),
                       reading_json(fields["tester"], fields["slotId"], fields["boardId"],
                                    fields["loadDate"]))
    return (F.when(payload.isNull(), F.lit("null"))
             .when((text == canonical) & fields["slotId"].isNotNull(), F.lit(None).cast("string"))
             .otherwise(_strict_reading_problem(payload, text)))


def reading_fields(payload) -> Column:
    """The four reading fields as text; numbers and booleans become their JSON text."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    text = payload.cast("string")
    parsed = F.from_json(text, READING_JSON, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # The parser rewrites numbers (1.10 becomes 1.1), so their text comes from the payload itself.
    exact = [F.coalesce(F.nullif(F.regexp_extract(text, f'"{name}"{_COLON}({_NUMBER})', 1), F.lit("")),
                        parsed[name]).alias(name) for name in READING_JSON_FIELDS]
    return F.when(text.rlike(f'"{_COLON}{_NUMBER}'), F.struct(*exact)).otherwise(parsed)


def quoted_parts(payload) -> Column:
    """The payload's text cut at its double quotes, for :func:`plain_fields`."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.split(payload.cast("string"), '"')


def plain_fields(payload, parts: Column) -> Column:
    """The reading fields of a payload in canonical JSON whose values are texts without escapes, else null.

    Most readings are written like this. Such a payload equals the names and its own values put
    together again, so its fields need no JSON parser.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    text = payload.cast("string")
    # Every name and every value stands between two quotes, which makes the values parts 3, 7, 11 and 15.
    values = [F.get(parts, F.lit(4 * i + 3)) for i in range(len(READING_JSON_FIELDS))]
    pieces = []
    for name, value in zip(READING_JSON_FIELDS, values):
        pieces += [F.lit(f'{"," if pieces else "{"}"{name}":"'), value, F.lit('"')]
    plain = (text == F.concat(*pieces, F.lit("}"))) & ~text.rlike(r"[\x00-\x1f\\]") & F.is_valid_utf8(text)
    return F.when(plain, F.struct(*[v.alias(n) for n, v in zip(READING_JSON_FIELDS, values)]))


def repaired_reading(payload) -> Column:
    """The payload's JSON object with nothing but the reading's fields, under their proper names.

    Names are matched whatever the case of A to Z; other fields go, whatever they hold.
    Two fields that match the same name both stay, so the result is no valid reading.
    Null if the payload isn't one JSON object or has no wrong name, as nothing can be repaired.
    """
    proper = {name.lower(): name for name in READING_JSON_FIELDS}
    to_lower = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

    class Number(str):
        """A number as written."""

    def no_number(word: str):
        raise ValueError(word)

    def value_text(value) -> str:
        if isinstance(value, Number):
            return value
        return "[]" if isinstance(value, (list, tuple)) else json.dumps(value)

    def repair(data: bytes | None) -> str | None:
        try:
            # Objects become tuples of pairs, which keeps repeated names.
            fields = json.loads((data or b"").decode(), object_pairs_hook=tuple, parse_int=Number,
                                parse_float=Number, parse_constant=no_number)
        except (ValueError, RecursionError):
            return None
        if not isinstance(fields, tuple) or all(name in READING_JSON_FIELDS for name, _ in fields):
            return None
        named = [(proper.get(name.translate(to_lower)), value) for name, value in fields]
        return "{" + ",".join(f'"{name}":{value_text(value)}' for name, value in named if name) + "}"

    @F.pandas_udf("string")
    def repaired(payloads: pd.Series) -> pd.Series:
        return payloads.map(repair, na_action="ignore").astype(object)

    return repaired(payload).cast("binary")


def to_compact_json(fields: list[tuple[str, Column]]) -> Column:
    """JSON text of an object with the given fields in order.

    No white space; nulls are written as null; strings are escaped only where
    JSON requires (quote, backslash, control characters), non-ASCII kept.
    """
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"})


def reading_json(tester, slot_id, board_id, load_date) -> Column:
    """Canonical JSON of a reading: tester, slotId, boardId, loadDate."""
    cols = [tester, slot_id, board_id, load_date]
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return to_compact_json(list(zip(READING_JSON_FIELDS, cols)))


def board_event_json(board_id, date, event_type) -> Column:
    """Canonical JSON of a board event: boardId, date, type."""
    cols = [board_id, date, event_type]
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return to_compact_json(list(zip(BOARD_EVENT_JSON_FIELDS, cols)))
