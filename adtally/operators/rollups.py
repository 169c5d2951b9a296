"""Roll-ups of the seven ad measures over time buckets, days and campaigns.

All inputs are decoded envelopes (see ``adtally.operators.ads.decode_envelopes``);
only accepted rows count.  Money stays an exact decimal until the last step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import SUM_TYPE
from adtally.functions.buckets import bucket_start, utc_day, utc_hour
from adtally.operators.ads import accepted, metrics_by
from adtally.schemas import COUNTERS, MEASURES, MONEY

#: Window lengths after which the running sums of sliding windows start anew.
SPAN_LENGTHS = 60


def interval_metrics(decoded: DataFrame, seconds: int = 5, ts: str = "arrival_ts",
                     exact: bool = False) -> DataFrame:
    """Seven measures per tumbling interval of ``ts`` and creative."""
    return metrics_by(decoded, bucket_start(ts, seconds).alias("interval_start"), "ccrid",
                      exact=exact)


def daily_deltas(decoded: DataFrame, exact: bool = False) -> DataFrame:
    """Seven measures per creative and UTC arrival day."""
    return metrics_by(decoded, "ccrid", utc_day("arrival_ts").alias("day"), exact=exact)


def event_time_hourly(decoded: DataFrame) -> DataFrame:
    """Seven measures per creative and event-time hour; rows without event time skip."""
    with_time = decoded.where(F.col("event_ts").isNotNull())
    return metrics_by(with_time, utc_hour("event_ts").alias("event_hour"), "ccrid")


def sliding_metrics(decoded: DataFrame, length_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Seven measures per sliding window start and creative.

    Rows are summed into intervals of one slide first.  Each interval's sums are added at the first
    window that holds it and taken away after the last, and a running sum over these two changes gives
    the measures of every window.  Windows between two changes are equal and become rows only at the
    end, so nothing is grouped or sorted once per window.  Running sums start anew in every span of
    window starts, which bounds the rows of a busy creative that one task has to take together.
    """
    held = math.ceil(length_s / slide_s)  # windows that hold an interval
    span = held * SPAN_LENGTHS
    slide = int(slide_s * 1_000_000)
    last = F.col("_last")
    first = last - (held - 1)
    sums = interval_metrics(decoded, slide_s, exact=True) \
        .withColumn("_last", F.expr(f"unix_micros(interval_start) div {slide}"))
    spans = F.array_distinct(F.array(*[at - F.pmod(at, F.lit(span)) for at in (first, last)]))
    parts = sums.select("ccrid", "_last", *MEASURES, F.explode(spans).alias("_span"))
    added = F.struct(F.greatest(first, F.col("_span")).alias("_at"), *MEASURES)
    taken = F.struct(F.least(last + 1, F.col("_span") + span).alias("_at"),
                     *[(-F.col(m)).alias(m) for m in MEASURES])
    changes = parts.select("ccrid", "_span", F.inline(F.array(added, taken)))

    in_order = Window.partitionBy("ccrid", "_span").orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equal = changes.select("ccrid", "_at", F.lead("_at").over(in_order).alias("_next"),
                           *[F.sum(m).over(so_far).alias(m) for m in MEASURES]) \
        .where((F.col("_next") > F.col("_at")) & (sum(F.col(c) for c in COUNTERS) > 0))
    out = equal.select("ccrid", *MEASURES, F.explode(F.sequence("_at", F.col("_next") - 1)).alias("_start"))
    return out.select(F.timestamp_micros(F.col("_start") * F.lit(slide)).alias("window_start"), "ccrid", *COUNTERS,
                      *[F.col(m).cast("double").alias(m) for m in MONEY])


def campaign_metrics(decoded: DataFrame) -> DataFrame:
    return metrics_by(decoded, "campaign_id")


def campaign_daily_spend(decoded: DataFrame) -> DataFrame:
    acc = accepted(decoded)
    t = F.col("type")
    cost = F.sum(F.when(t == "WIN", F.col("amount")).otherwise(0)).cast(SUM_TYPE)
    revenue = F.sum(F.when(t == "CONVERSION", F.col("amount")).otherwise(0)).cast(SUM_TYPE)
    out = acc.groupBy("campaign_id", utc_day("arrival_ts").alias("day")).agg(
        F.count_if(t == "WIN").alias("win"), F.count_if(t == "CONVERSION").alias("conversion"),
        cost.alias("cost"), revenue.alias("revenue"))
    return out.select("campaign_id", "day", "win", "conversion",
                      F.col("cost").cast("double").alias("cost"),
                      F.col("revenue").cast("double").alias("revenue"),
                      (F.col("revenue") - F.col("cost")).cast("double").alias("margin"))


def spend_rollup(decoded: DataFrame) -> DataFrame:
    """Spend at five levels from one scan: total, host, campaign, creative and day.

    ``decoded`` keeps ``arrival_ts`` and ``host``.  Envelopes are summed up once by all columns, and
    the levels add up these sums.  ``level`` tells a missing value from a column that the level leaves out.
    """
    t = F.col("type")
    columns = ["host", "campaign_id", "ccrid", "day"]
    fine = accepted(decoded).groupBy(*columns[:3], utc_day("arrival_ts").alias("day")).agg(
        F.count_if(t == "WIN").alias("win"), F.count_if(t == "CONVERSION").alias("conversion"),
        F.sum(F.when(t == "WIN", F.col("amount")).otherwise(0)).cast(SUM_TYPE).alias("cost"),
        F.sum(F.when(t == "CONVERSION", F.col("amount")).otherwise(0)).cast(SUM_TYPE).alias("revenue"))
    levels = {"total": [], "host": columns[:1], "campaign": columns[1:2], "creative": columns[1:3], "day": columns[1:]}
    # In a row's grouping id, the bit of each column that its level leaves out is set.
    left_out = {sum(1 << (3 - k) for k, name in enumerate(columns) if name not in kept): level for level, kept in levels.items()}
    level = F.element_at(F.create_map(*(F.lit(part) for pair in left_out.items() for part in pair)), F.col("id").cast("int"))
    sums = fine.groupingSets([[F.col(name) for name in kept] for kept in levels.values()], *columns).agg(
        F.grouping_id().alias("id"), *(F.sum(name).alias(name) for name in ("win", "conversion")),
        *(F.sum(name).cast(SUM_TYPE).alias(name) for name in ("cost", "revenue"))).where("win is not null")
    return sums.select(level.alias("level"), *columns, "win", "conversion", F.col("cost").cast("double").alias("cost"),
                       F.col("revenue").cast("double").alias("revenue"), (F.col("revenue") - F.col("cost")).cast("double").alias("margin"))


def creative_rates(metrics: DataFrame) -> DataFrame:
    """Click-through, win and conversion rates and margin from per-creative totals."""
    def ratio(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den)).cast("double")
    margin = (F.col("revenue").cast(SUM_TYPE) - F.col("cost").cast(SUM_TYPE)).cast("double")
    return metrics.select("ccrid", ratio("click", "impression").alias("ctr"),
                          ratio("win", "bid").alias("win_rate"),
                          ratio("conversion", "click").alias("conversion_rate"),
                          margin.alias("margin"))


def top_by_day(deltas: DataFrame, measure: str = "revenue", k: int = 10) -> DataFrame:
    """The ``k`` creatives with the highest ``measure`` per day (null ccrid left out).

    ``k`` is the feature (a top-k report).  A rank filter over ``row_number`` is
    planned with a per-task group limit ahead of the shuffle, so each task sends at
    most k rows per day.
    """
    w = Window.partitionBy("day").orderBy(F.desc(measure), F.asc("ccrid"))
    ranked = deltas.where(F.col("ccrid").isNotNull()).select(
        "day", F.row_number().over(w).alias("rank"), "ccrid", measure)
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "ccrid",
                                                   measure)


def running_totals(intervals: DataFrame) -> DataFrame:
    """Cumulative measures per creative over its intervals, in interval order.

    Two-level prefix sums keep every window partition bounded by time, never by
    data volume: (1) a running sum inside each (creative, UTC day), at most one
    row per interval of that day; (2) per creative, the totals of all earlier
    days, at most one row per day.  The two are joined back on (creative, day).
    Input measures may be exact decimals or doubles; money is summed as decimal.
    """
    exact = intervals.select(
        "interval_start", "ccrid",
        *[F.col(c).cast("bigint").alias(c) for c in COUNTERS],
        *[F.col(m).cast(SUM_TYPE).alias(m) for m in MONEY],
    ).withColumn("_day", utc_day("interval_start"))
    in_day = Window.partitionBy("ccrid", "_day").orderBy("interval_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = exact.select("interval_start", "ccrid", "_day",
                          *[F.sum(m).over(in_day).alias(m) for m in MEASURES])
    per_day = exact.groupBy("ccrid", "_day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    before = Window.partitionBy("ccrid").orderBy("_day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(F.col("ccrid").alias("_ccrid"), F.col("_day").alias("_oday"),
                             *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_o_{m}")
                               for m in MEASURES])
    joined = within.join(offsets, F.col("ccrid").eqNullSafe(F.col("_ccrid"))
                         & (F.col("_day") == F.col("_oday")), "inner")
    return joined.select(
        "interval_start", "ccrid",
        *[(F.col(c) + F.col(f"_o_{c}")).cast("bigint").alias(c) for c in COUNTERS],
        *[(F.col(m) + F.col(f"_o_{m}")).cast(SUM_TYPE).cast("double").alias(m) for m in MONEY])
