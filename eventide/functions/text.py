"""Text decoding, tokenizing and event-time windows as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tumbling window length used by the word count, in seconds.
WINDOW_SECONDS = 10


def utf8(col) -> Column:
    """Decode bytes as UTF-8 text; null stays null and empty bytes give ''."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def utf8_bytes(col) -> Column:
    """Encode text as UTF-8 bytes; null stays null."""
    return F.encode(col, "UTF-8")


def lowercase_text(line) -> Column:
    """Lower-case a whole line with the Unicode default full case mapping.

    The Unicode collation makes ``lower`` independent of the machine's locale, and
    it is context aware: a dotted capital I becomes ``i`` followed by U+0307 and
    a word-final capital sigma becomes a final small sigma.
    """
    return F.collate(F.lower(F.collate(line, "UNICODE")), "UTF8_BINARY")


def split_words(line) -> Column:
    """Split on the space character only, as Java's ``String.split(" ")``.

    An empty line gives one empty token, a line of only spaces gives none;
    otherwise trailing spaces are dropped and every remaining space cuts, so
    doubled or leading spaces give empty tokens. Tabs, newlines, no-break
    spaces and punctuation stay inside tokens. A null line gives null.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def line_tokens(line) -> Column:
    """Lower-case then split a line into its words (null line: null)."""
    line = F.col(line) if isinstance(line, str) else line
    return split_words(lowercase_text(line))


def has_tokens(line) -> Column:
    """True when the line yields at least one token (cheap: no split needed)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.isNotNull() & ((line == "") | (F.rtrim(line) != "")), F.lit(False))


def token_count(line) -> Column:
    """Number of tokens of a line; 0 for a null line."""
    return F.coalesce(F.size(line_tokens(line)), F.lit(0)).cast("long")


def _window_start_micros(ts, seconds: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(seconds * 1_000_000))


def window_start(ts, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)`` holding ``ts``."""
    return F.timestamp_micros(_window_start_micros(ts, seconds))


def window_end(ts, seconds: int = WINDOW_SECONDS) -> Column:
    """Exclusive end of the epoch-aligned tumbling window holding ``ts``."""
    return F.timestamp_micros(_window_start_micros(ts, seconds) + F.lit(seconds * 1_000_000))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
