"""Traffic monitoring over landed envelopes: arrivals, validation and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.buckets import bucket_start, utc_day, utc_hour
from adtally.functions.envelope import header
from adtally.schemas import REJECT_REASONS


def arrivals_per_interval(envelopes: DataFrame, seconds: int = 5) -> DataFrame:
    """Envelopes per tumbling arrival interval, before any decoding."""
    return (envelopes.groupBy(bucket_start("arrival_ts", seconds).alias("interval_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def batch_audit(decoded: DataFrame, seconds: int = 5) -> DataFrame:
    """Per arrival interval: arrived, accepted, and rejected for each reason."""
    r = F.col("reject_reason")
    return decoded.groupBy(bucket_start("arrival_ts", seconds).alias("interval_start")).agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_if(r.isNull()).alias("accepted"),
        *[F.count_if(r == reason).alias(reason) for reason in REJECT_REASONS])


def hourly_type_counts(envelopes: DataFrame) -> DataFrame:
    """Envelopes per arrival hour and raw ``type`` header value."""
    return (envelopes.groupBy(utc_hour("arrival_ts").alias("hour_start"),
                              header("headers", "type").alias("type"))
            .agg(F.count(F.lit(1)).alias("n")))


def collector_hourly_counts(decoded: DataFrame) -> DataFrame:
    """Per collector host and arrival hour: envelopes and rejects.

    ``decoded`` must keep ``host`` and ``arrival_ts``.
    """
    return decoded.groupBy("host", utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))


def validation_summary(decoded: DataFrame) -> DataFrame:
    """Per arrival day and reject reason (null = accepted): envelope counts."""
    return (decoded.groupBy(utc_day("arrival_ts").alias("day"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("n")))


def lag_seconds() -> F.Column:
    """Arrival minus event time, in seconds with microsecond precision."""
    micros = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    return (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("double")


def late_envelopes(fields: DataFrame, max_lag_s: int = 3600) -> DataFrame:
    """Envelopes that arrived more than ``max_lag_s`` after their event time."""
    late = F.unix_micros("arrival_ts") - F.unix_micros("event_ts") > F.lit(max_lag_s * 1_000_000)
    return fields.where(F.col("event_ts").isNotNull() & late).select(
        "delivery_id", "arrival_ts", "event_ts", lag_seconds().alias("lag_seconds"))


def lag_quantiles(decoded: DataFrame, quantiles=(0.5, 0.9, 0.99),
                  accuracy: int = 1_000) -> DataFrame:
    """Per event type: accepted envelopes with event time, and approximate lag
    quantiles (each a lag present in the group; rank error at most n/accuracy, a
    tenth of the 1 % allowed, from a summary whose size does not grow with n).
    """
    acc = decoded.where(F.col("reject_reason").isNull() & F.col("event_ts").isNotNull())
    q = F.percentile_approx(lag_seconds(), list(quantiles), accuracy)
    out = acc.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}_s" for x in quantiles]
    return out.select("type", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def collector_reject_reasons(decoded: DataFrame) -> DataFrame:
    """Per collector host and reject reason (null = accepted): envelope counts.

    Points at the collector that sends malformed traffic.  ``decoded`` must keep
    ``host``.
    """
    return decoded.groupBy("host", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
