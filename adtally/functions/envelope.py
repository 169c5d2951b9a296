"""Column expressions over the envelope: headers, body text and event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header(headers: Column | str, key: str) -> Column:
    """The header under exactly ``key``; null when absent.

    Lookup is by key, so other headers and their order never matter, and ``Type``
    is not ``type``.  ``try_element_at`` keeps a missing key from failing under ANSI
    mode.
    """
    return F.try_element_at(_col(headers), F.lit(key))


def body_text(body: Column | str) -> Column:
    """The body decoded as UTF-8; null when the bytes are not valid UTF-8.

    An empty body gives the empty text.  The cast itself does not validate, so the
    check is explicit; ``decode`` would fail the task on a bad byte instead.
    """
    raw = _col(body).cast("string")
    return F.when(F.call_function("is_valid_utf8", raw), raw)


def epoch_millis_ts(text: Column | str) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, given as text, to a timestamp.

    Null when the text is absent, not an integer (an optional sign, then digits), or outside
    the years 1 to 9999.
    """
    t = _col(text)
    millis = t.try_cast("bigint")
    # Years 1 to 9999: what a timestamp, and a difference of two, can hold.
    in_range = millis.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(t.rlike(r"^[+-]?[0-9]+$") & millis.isNotNull() & in_range,
                  F.timestamp_millis(millis))
