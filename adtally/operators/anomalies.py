"""Creative anomalies: hours whose clicks, wins or spend depart from the
creative's own recent baseline.

For each creative and arrival hour the three measures are compared with the
creative's previous ``baseline_hours`` hours.  Hours without traffic count as
zero, so the baseline mean and standard deviation use a fixed denominator over
range windows of sums and sums of squares.  An hour is flagged when the creative
has a full baseline (first seen at least ``baseline_hours`` earlier) and its
value lies at least ``threshold`` deviations from the mean.  Counts are noisy at
small numbers, so their deviation is never taken below the Poisson level
``sqrt(max(mean, 1))``; spend is only judged against a non-zero spend baseline,
with a deviation of at least half its mean.  The per-creative windows hold one
row per active hour, so their size is bounded by time, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.amounts import SUM_TYPE
from adtally.functions.buckets import utc_hour
from adtally.operators.ads import accepted


def hourly_creative_activity(decoded: DataFrame) -> DataFrame:
    t = F.col("type")
    return accepted(decoded).where(F.col("ccrid").isNotNull()).groupBy(
        "ccrid", utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count_if(t == "CLICK").cast("double").alias("clicks"),
        F.count_if(t == "WIN").cast("double").alias("wins"),
        F.sum(F.when(t == "WIN", F.col("amount")).otherwise(0)).cast(SUM_TYPE).cast("double")
        .alias("spend"))


def _with_first_silent_hours(hourly: DataFrame) -> DataFrame:
    """Add the hour after each stretch of traffic as a row of zeros, so that a stop shows.

    Hours after the table's last one are not over yet and get no row.
    """
    last = hourly.select(F.max("_h")).scalar()
    following = F.lead("_h").over(Window.partitionBy("ccrid").orderBy("_h"))
    stops = hourly.withColumn("_next", F.coalesce(following, last + 1)).where(F.col("_next") > F.col("_h") + 1)
    return hourly.unionByName(stops.select(
        "ccrid", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        *(F.lit(0.0).alias(m) for m in ("clicks", "wins", "spend")), (F.col("_h") + 1).alias("_h")))


def creative_anomalies(decoded: DataFrame, baseline_hours: int = 24,
                       threshold: float = 3.0) -> DataFrame:
    """One row per flagged (creative, hour, metric) with value, baseline and z-score."""
    hourly = hourly_creative_activity(decoded).withColumn(
        "_h", (F.unix_seconds("hour_start") / 3600).cast("bigint"))
    hourly = _with_first_silent_hours(hourly)
    w = Window.partitionBy("ccrid").orderBy("_h").rangeBetween(-baseline_hours, -1)
    first_seen = F.min("_h").over(Window.partitionBy("ccrid"))
    metrics = ("clicks", "wins", "spend")
    cols = [F.col("ccrid"), F.col("hour_start"), first_seen.alias("_first"), F.col("_h")]
    for m in metrics:
        cols += [F.col(m), F.coalesce(F.sum(m).over(w), F.lit(0.0)).alias(f"_s_{m}"),
                 F.coalesce(F.sum(F.col(m) * F.col(m)).over(w), F.lit(0.0)).alias(f"_q_{m}")]
    stats = hourly.select(*cols).where(F.col("_h") - F.col("_first") >= baseline_hours)
    n = float(baseline_hours)
    rows = []
    for m in metrics:
        mean = F.col(f"_s_{m}") / n
        std = F.sqrt(F.greatest(F.col(f"_q_{m}") / n - mean * mean, F.lit(0.0)))
        if m == "spend":
            scale = F.when(mean > 0, F.greatest(std, mean * 0.5))
        else:
            scale = F.greatest(std, F.sqrt(F.greatest(mean, F.lit(1.0))))
        z = (F.col(m) - mean) / scale
        rows.append(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                             mean.alias("baseline_mean"), std.alias("baseline_std"),
                             z.alias("z")))
    exploded = stats.select("ccrid", "hour_start", F.explode(F.array(*rows)).alias("r"))
    return exploded.where(F.abs(F.col("r.z")) >= F.lit(threshold)).select(
        "ccrid", "hour_start", "r.metric", "r.value", "r.baseline_mean", "r.baseline_std",
        "r.z")
