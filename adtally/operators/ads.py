"""Ad envelopes: validate, decode, turn into measures and aggregate per creative.

Routing by event type (the header ``type``), held as data in
``adtally.schemas.ROUTES`` and turned into expressions here:

=========== ================== ========== ===============================
type        creative id        counter    money
=========== ================== ========== ===============================
IMPRESSION  ``params.ccrid``   impression none
CLICK       ``params.ccrid``   click      none
CONVERSION  ``params.ccrid``   conversion revenue from ``params.payout``
WIN         ``params.ccrid``   win        cost from ``params.price``
BID         top-level ``ccrid`` bid       none, even when it has a price
=========== ================== ========== ===============================

An envelope that cannot be counted gets the first applicable reject reason:
``bad_type`` (type not exactly one of the five names), ``bad_json`` (body not
UTF-8 or not starting with a complete JSON object), ``missing_params`` (a non-BID
body whose ``params`` is not an object), ``bad_amount`` (the WIN price or
CONVERSION payout missing, not a finite decimal, or 1e18 or more).  Rejects are
kept, never dropped: they go to quarantine so that a stream neither fails nor
retries on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.amounts import SUM_TYPE, parse_amount, zero_amount
from adtally.functions.envelope import body_text, epoch_millis_ts, header
from adtally.functions.javafmt import report_line
from adtally.functions.json_text import CORRUPT, barrier, numbers_as_text, parse
from adtally.schemas import COUNTERS, EVENT_TYPES, MONEY, ROUTES

# One parse serves every field: `params` as a struct (the normal shape) plus the
# flat top-level fields of a BID.  Every leaf is a STRING, so numbers, booleans and
# objects inside never make a record fail; only a non-object `params` can.
_PAYLOAD = "ccrid STRING, campaign_id STRING, uuid STRING, price STRING, payout STRING"
_BODY = f"params STRUCT<{_PAYLOAD.replace(' STRING', ': STRING')}>, " \
        "ccrid STRING, campaign_id STRING, uuid STRING"
# Fallback for bodies the first parse flags: with `params` read as text nothing can
# mismatch, so a clean parse here means valid JSON with a `params` that is not an object.  If the
# key is repeated, the last one counts and may be an object after all.
_BODY_FLAT = "params STRING, ccrid STRING, campaign_id STRING, uuid STRING"


def envelope_fields(envelopes: DataFrame) -> DataFrame:
    """Type, host, event time and body text of every envelope, before validation."""
    return envelopes.select(
        "delivery_id", "arrival_ts",
        header("headers", "type").alias("type"),
        header("headers", "host").alias("host"),
        epoch_millis_ts(header("headers", "timestamp")).alias("event_ts"),
        body_text("body").alias("body_text"))


def decode_envelopes(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Validate and decode envelopes.

    Returns ``keep`` columns of the input plus ``type``, ``ccrid``, ``campaign_id``,
    ``uuid``, ``amount`` (DECIMAL(28,9)) and ``reject_reason``.  Accepted rows have a
    null ``reject_reason`` and an amount (0 for types without money); rejected rows
    have null decoded fields.  The body is parsed once per row.
    """
    keep = keep or ("delivery_id", "arrival_ts")
    staged = envelopes.select(*keep, header("headers", "type").alias("type"),
                              numbers_as_text(body_text("body")).alias("_text"))
    parsed = barrier(staged, F.struct(F.col("_text").alias("text"),
                                      parse(F.col("_text"), _BODY).alias("j")),
                     "_p", *keep, "type")
    text, flagged = F.col("_p.text"), F.coalesce(F.col("_p.j")[CORRUPT].isNotNull(), F.lit(False))
    read = parsed.select(*keep, "type", F.col("_p.j").alias("_j"), flagged.alias("_flagged"),
                         F.when(flagged, parse(text, _BODY_FLAT)).alias("_flat"),
                         F.when(flagged, parse(text, "params VARIANT")["params"]).alias("_last"))
    j, flagged, fallback, last = (F.col(name) for name in ("_j", "_flagged", "_flat", "_last"))

    json_ok = F.coalesce(j.isNotNull() & (~flagged | (fallback.isNotNull()
                                                      & fallback[CORRUPT].isNull())),
                         F.lit(False))
    last_obj = F.coalesce(F.schema_of_variant(last).startswith("OBJECT"), F.lit(False))
    params_obj = F.when(flagged, last_obj).otherwise(j["params"].isNotNull())
    t = F.col("type")
    flat_types = [name for name, r in ROUTES.items() if r["payload"] is None]
    is_flat = t.isin(*flat_types)

    def top(field: str) -> Column:
        return F.when(flagged, fallback[field]).otherwise(j[field])

    def wrapped(field: str) -> Column:
        return F.when(flagged, F.try_variant_get(last, F.lit(f"$.{field}"), "string")).otherwise(j["params"][field])

    def routed(field: str) -> Column:
        return F.when(is_flat, top(field)).otherwise(wrapped(field))

    raw_amount = F.lit(None).cast("string")
    money_types = []
    for name, r in ROUTES.items():
        if r["money"] is not None:
            raw_amount = F.when(t == name, wrapped(r["money"][1])).otherwise(raw_amount)
            money_types.append(name)
    amount = parse_amount(raw_amount)
    reason = (F.when(~F.coalesce(t.isin(*EVENT_TYPES), F.lit(False)), "bad_type")
              .when(~json_ok, "bad_json")
              .when(~is_flat & ~params_obj, "missing_params")
              .when(t.isin(*money_types) & amount.isNull(), "bad_amount"))
    # Reason and fields are computed in one projection, where common parts (the
    # amount parse, the fallback) are evaluated once per row.
    fields = read.select(*keep, "type", reason.alias("_reason"),
                         *[routed(c).alias(f"_{c}") for c in ("ccrid", "campaign_id", "uuid")],
                         F.coalesce(amount, zero_amount()).alias("_amount"))
    ok = F.col("_reason").isNull()
    decoded = F.struct(
        F.col("_reason").alias("reject_reason"),
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in ("ccrid", "campaign_id", "uuid", "amount")])
    # Second barrier: later filters on reject_reason read the computed column
    # instead of re-evaluating the validation expressions.
    return barrier(fields, decoded, "_d", *keep, "type") \
        .select(*keep, "type", "_d.ccrid", "_d.campaign_id", "_d.uuid", "_d.amount", "_d.reject_reason")


def ad_events(envelopes: DataFrame) -> DataFrame:
    """One row per envelope: type, creative id and amount, or its reject reason."""
    d = decode_envelopes(envelopes, "delivery_id")
    return d.select("delivery_id", "type", "ccrid",
                    F.col("amount").cast("double").alias("amount"), "reject_reason")


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded envelopes that can be counted."""
    return decoded.where(F.col("reject_reason").isNull())


def _types_for_counter(counter: str) -> list[str]:
    return [name for name, r in ROUTES.items() if r["counter"] == counter]


def _types_for_money(measure: str) -> list[str]:
    return [name for name, r in ROUTES.items() if r["money"] and r["money"][0] == measure]


def measure_columns() -> list[Column]:
    """The seven measures of one accepted envelope (counters 0/1, money exact)."""
    t = F.col("type")
    counters = [F.when(t.isin(*_types_for_counter(c)), F.lit(1)).otherwise(F.lit(0))
                .cast("bigint").alias(c) for c in COUNTERS]
    money = [F.when(t.isin(*_types_for_money(m)), F.col("amount")).otherwise(zero_amount())
             .alias(m) for m in MONEY]
    return counters + money


def ad_measures(envelopes: DataFrame) -> DataFrame:
    """One row of seven measures per accepted envelope."""
    acc = accepted(decode_envelopes(envelopes, "delivery_id"))
    return acc.select("delivery_id", "ccrid", *measure_columns()).select(
        "delivery_id", "ccrid", *COUNTERS,
        *[F.col(m).cast("double").alias(m) for m in MONEY])


def measure_aggs(exact: bool = False) -> list[Column]:
    """Aggregates of the seven measures over accepted decoded rows.

    Counters count rows of their type; cost and revenue are exact DECIMAL sums,
    returned as double unless ``exact`` (for deltas that will be summed again).
    """
    t = F.col("type")
    aggs = [F.count_if(t.isin(*_types_for_counter(c))).alias(c) for c in COUNTERS]
    for m in MONEY:
        total = F.sum(F.when(t.isin(*_types_for_money(m)), F.col("amount"))
                      .otherwise(zero_amount())).cast(SUM_TYPE)
        aggs.append((total if exact else total.cast("double")).alias(m))
    return aggs


def resum_aggs(exact: bool = False) -> list[Column]:
    """Aggregates that add up already-aggregated measure rows."""
    aggs = [F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    for m in MONEY:
        total = F.sum(F.col(m).cast(SUM_TYPE)).cast(SUM_TYPE)
        aggs.append((total if exact else total.cast("double")).alias(m))
    return aggs


def metrics_by(decoded: DataFrame, *keys: Column | str, exact: bool = False) -> DataFrame:
    """The seven measures of accepted rows grouped by ``keys``.

    A hash aggregate with a map-side partial step: a hot creative is reduced in
    every task before the shuffle, so its share of the input never lands on one
    reducer as raw rows.
    """
    return accepted(decoded).groupBy(*keys).agg(*measure_aggs(exact))


def ad_metrics(envelopes: DataFrame) -> DataFrame:
    """Per creative: clicks, impressions, wins, bids, conversions, cost, revenue."""
    return metrics_by(decode_envelopes(envelopes, "delivery_id"), "ccrid")


def ad_type_counts(envelopes: DataFrame) -> DataFrame:
    """Accepted envelopes per creative and event type."""
    acc = accepted(decode_envelopes(envelopes, "delivery_id"))
    return acc.groupBy("ccrid", "type").agg(F.count(F.lit(1)).alias("n"))


def report_lines(metrics: DataFrame, label: str = "CloudObject") -> DataFrame:
    """The one-line text report of each creative's measures."""
    return metrics.select("ccrid", report_line(F.col("ccrid"), label).alias("line"))


def ad_report_lines(envelopes: DataFrame) -> DataFrame:
    return report_lines(ad_metrics(envelopes))


def ad_rejects(envelopes: DataFrame) -> DataFrame:
    """Every envelope that cannot be counted, unchanged, with its first reason."""
    keep = ("delivery_id", "arrival_ts", "headers", "body")
    d = decode_envelopes(envelopes, *keep)
    return d.where(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Strict mode: raise on the first rejected envelope instead of quarantining.

    Mirrors a pipeline where any undecodable event fails the batch.
    """
    msg = F.concat(F.lit("rejected envelope "), F.col("delivery_id").cast("string"),
                   F.lit(": "), F.col("reject_reason"))
    # A filter condition is always evaluated, so the error cannot be pruned away.
    return decoded.where(F.when(F.col("reject_reason").isNotNull(), F.raise_error(msg))
                         .isNull())


__all__ = [
    "envelope_fields", "decode_envelopes", "ad_events", "accepted", "measure_columns",
    "ad_measures", "measure_aggs", "resum_aggs", "metrics_by", "ad_metrics",
    "ad_type_counts", "report_lines", "ad_report_lines", "ad_rejects", "fail_on_reject",
]
