"""JSON decoding helpers built on Spark's own JSON reader.

Spark's reader accepts single quotes, renders an object or array read into a STRING
field as compact JSON, keeps the last of repeated keys and ignores text after the
first complete value.  A malformed value sets ``_corrupt_record``; an empty or
blank input gives a null struct.  It also renders numbers anew (``1.50`` as ``1.5``), so
texts are parsed with their numbers in quotes, which keeps every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def with_corrupt(ddl: str) -> str:
    """Append the corrupt-record marker to a DDL field list."""
    return f"{ddl}, {CORRUPT} STRING"


def parse(text: Column, ddl: str) -> Column:
    """``from_json`` in permissive mode with a corrupt-record marker."""
    return F.from_json(text, with_corrupt(ddl), {"mode": "PERMISSIVE",
                                                 "columnNameOfCorruptRecord": CORRUPT})


def parsed_ok(struct: Column) -> Column:
    """True when the struct came from a complete JSON object (never null)."""
    return F.coalesce(struct.isNotNull() & struct[CORRUPT].isNull(), F.lit(False))


# Text up to the next number outside of strings, and that number; never a key or a part of a word.
_BARE_NUMBER = (r"""\G((?:[^"'0-9-]++|-(?![0-9])|"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')*+)"""
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9A-Za-z_.+-]|\s*+:)")


def numbers_as_text(text: Column) -> Column:
    """The same JSON with each number as a string of the characters that it is written with."""
    # A number follows one of three signs; most bodies hold texts only and need no rewriting.
    return F.when(text.rlike(r"[:,\[]\s*-?[0-9]"), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')).otherwise(text)


def is_one_object(text: Column) -> Column:
    """True when a text is one complete JSON object, but for white space around it (never null).

    The text is put into an object as one of two members.  Anything after its end, or missing from
    it, would change the outer object's keys.
    """
    mark = F.concat(F.lit("k"), F.xxhash64(text).cast("string"))
    keys = top_level_keys(F.concat(F.lit('{"v":'), text, F.lit(',"'), mark, F.lit('":0}')))
    return F.coalesce(text.rlike(r"^\s*\{") & (keys == F.array(F.lit("v"), mark)), F.lit(False))


def top_level_keys(text: Column) -> Column:
    """ARRAY<STRING> of the object's top-level keys as spelled, repeats kept."""
    return F.call_function("json_object_keys", text)


def has_key(text: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(top_level_keys(text), F.lit(key)), F.lit(False))


def barrier(df, struct: Column, name: str, *keep: str):
    """Evaluate ``struct`` once per row into column ``name``.

    A one-element ``explode`` is a Generate node; the optimiser does not push
    filters or projections through it, so a later filter on a decoded field cannot
    inline the JSON parse a second time.
    """
    return df.select(*keep, F.explode(F.array(struct)).alias(name))


def is_nested(value: Column) -> Column:
    """True when a VARIANT holds an object or an array."""
    return F.coalesce(F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.lit(False))


def looks_nested(value: Column) -> Column:
    """True when a text could be an object or an array read into a STRING field (never null)."""
    return F.coalesce(value.rlike(r"^[\[{]"), F.lit(False))
