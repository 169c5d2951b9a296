"""Brute-force, row-at-a-time models of the decoding rules, for tests only.

Each function restates a rule directly in plain Python over one input row, with
no Spark, so the Spark expressions can be compared against an independent
reading of the same rule.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

EVENT_TYPES = {"IMPRESSION", "CLICK", "CONVERSION", "WIN", "BID"}
_AMOUNT = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?\s*$")


class WrittenNumber(str):
    """A number with a fraction or exponent, as the text it has in the source."""


def _loads_prefix(text: str):
    """First JSON value of ``text`` after white space; trailing text ignored.

    Single-quoted JSON (no double quotes at all) is read by swapping the quotes.
    Returns (value, end) or raises ValueError.
    """
    s = text.lstrip(" \t\r\n")
    dec = json.JSONDecoder(parse_float=WrittenNumber)
    try:
        return dec.raw_decode(s)
    except ValueError:
        if '"' not in s and "'" in s:
            return dec.raw_decode(s.replace("'", '"'))
        raise


def _as_text(v):
    """A JSON value read into a text field: strings as is, others as JSON text."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def amount(text):
    if text is None:
        return None
    m = _AMOUNT.match(text)
    if not m:
        return None
    try:
        d = Decimal(m.group(1))
    except InvalidOperation:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 18:
        return None
    return d.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)


def decode_envelope(headers: dict, body: bytes):
    """(type, ccrid, campaign_id, uuid, amount Decimal, reject_reason)."""
    t = headers.get("type")
    if t not in EVENT_TYPES:
        return t, None, None, None, None, "bad_type"
    try:
        text = body.decode("utf-8")
        obj, _ = _loads_prefix(text)
    except (UnicodeDecodeError, ValueError):
        return t, None, None, None, None, "bad_json"
    if not isinstance(obj, dict):
        return t, None, None, None, None, "bad_json"
    if t == "BID":
        src = obj
    else:
        src = obj.get("params")
        if not isinstance(src, dict):
            return t, None, None, None, None, "missing_params"
    amt = Decimal(0)
    if t in ("WIN", "CONVERSION"):
        raw = src.get("price" if t == "WIN" else "payout")
        amt = amount(_as_text(raw))
        if amt is None:
            return t, None, None, None, None, "bad_amount"
    return (t, _as_text(src.get("ccrid")), _as_text(src.get("campaign_id")),
            _as_text(src.get("uuid")), amt, None)


RECORD_DEFAULTS = {"age": "29", "name": "mkyong", "messages": ["msg 1", "msg 2", "msg 3"],
                   "error": ""}


def decode_record(line: str):
    """dict of age, name, messages, error, reject_reason."""
    bad = {"age": None, "name": None, "messages": None, "error": None,
           "reject_reason": "bad_json"}
    s = line.strip(" \t\r\n")
    try:
        obj, end = _loads_prefix(s)
    except ValueError:
        return bad
    if not isinstance(obj, dict) or s[end:].strip(" \t\r\n"):
        return bad
    if "messages" in obj and obj["messages"] is not None:
        m = obj["messages"]
        if not isinstance(m, list) or any(isinstance(x, (list, dict)) for x in m):
            return bad
    if any(isinstance(obj.get(f), (list, dict)) for f in ("age", "name", "error")):
        return bad
    out = {"reject_reason": None}
    for f in ("age", "name", "error"):
        out[f] = _as_text(obj[f]) if f in obj else RECORD_DEFAULTS[f]
    if "messages" in obj:
        m = obj["messages"]
        out["messages"] = None if m is None else [_as_text(x) for x in m]
    else:
        out["messages"] = RECORD_DEFAULTS["messages"]
    return out


def decode_nested(line: str):
    """(campaign_id, reject_reason)."""
    s = line.strip(" \t\r\n")
    try:
        obj, end = _loads_prefix(s)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict) or s[end:].strip(" \t\r\n"):
        return None, "bad_json"
    body = obj.get("body")
    if not isinstance(body, dict):
        return None, None
    b = body.get("bytes")
    if not isinstance(b, dict):
        return None, None
    if "campaign_id" not in b:
        return "", None
    return _as_text(b["campaign_id"]), None


def split_tokens(line: str) -> list[str]:
    """Java ``String.split(" ")``: trailing empty tokens dropped."""
    parts = line.split(" ")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_double(x: float) -> str:
    """``Double.toString`` of a finite double."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        r = repr(x)
        if "e" in r or "E" in r:
            r = format(Decimal(r), "f")
        return r if "." in r else r + ".0"
    digits = repr(x)
    d = Decimal(digits)
    sign, ds, exp = d.as_tuple()
    ds = "".join(map(str, ds)).rstrip("0") or "0"
    e = len("".join(map(str, d.as_tuple().digits))) + exp - 1
    mant = ds[0] + "." + (ds[1:] or "0")
    return ("-" if sign else "") + mant + "E" + str(e)
