"""How many users any two campaigns share, from one stored sketch per campaign and day.

A theta sketch is a sample of hashed user ids of bounded size.  Sketches of several days add up to that
of their union, so a user reached on several days counts once, and those of two campaigns can be
intersected.  Any span of days is thus answered from the stored sketches, without the envelopes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.buckets import utc_day
from adtally.operators.ads import accepted

#: Base-2 logarithm of the ids that a sketch keeps at most.  A standard error is 0.8 % of all users of both campaigns.
LOG_SIZE = 14
#: Groups of campaigns that are paired with each other, so that no task pairs all.
GROUPS = 8


def daily_audiences(decoded: DataFrame) -> DataFrame:
    """The stored summary: a sketch of the users that each campaign reached on each UTC day of arrival."""
    reached = accepted(decoded).where(F.col("uuid").isNotNull() & F.col("campaign_id").isNotNull())
    return reached.groupBy("campaign_id", utc_day("arrival_ts").alias("day")).agg(F.theta_sketch_agg("uuid", LOG_SIZE).alias("users"))


def campaign_overlap(audiences: DataFrame, first_day: Column | None = None, last_day: Column | None = None) -> DataFrame:
    """A row for each pair of campaigns that reached users from ``first_day`` to ``last_day``.

    Without these bounds all stored days count.  Every pair is part of the result, also without shared users.
    """
    span = audiences
    if first_day is not None:
        span = span.where(F.col("day") >= first_day)
    if last_day is not None:
        span = span.where(F.col("day") <= last_day)
    users = span.groupBy("campaign_id").agg(F.theta_union_agg("users", LOG_SIZE).alias("users")) \
        .withColumn("own", F.pmod(F.xxhash64("campaign_id"), F.lit(GROUPS)))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(GROUPS - 1).cast("long")))
    # Each campaign meets each group of campaigns in a task of the two groups.
    first = users.select("own", others.alias("other"), F.col("campaign_id").alias("campaign_a"), F.col("users").alias("a"))
    second = users.select(others.alias("own"), F.col("own").alias("other"), F.col("campaign_id").alias("campaign_b"), F.col("users").alias("b"))
    return first.join(second, ["own", "other"]).where("campaign_a < campaign_b").select(
        "campaign_a", "campaign_b", F.theta_sketch_estimate("a").alias("users_a"), F.theta_sketch_estimate("b").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_users"))
