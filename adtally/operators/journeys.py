"""Share out conversions among all campaigns that users met on the way.

A user's journey runs from one conversion to the next: the campaigns whose ads were seen or clicked, in
order of event time.  All journeys together make a Markov chain from the start over campaigns to a
conversion or a loss.  A campaign deserves credit for the conversions that would be lost without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.buckets import utc_hour
from adtally.operators.ads import accepted
from adtally.session import written

#: Journeys still under way after the steps added up so far; below this share the sums no longer change.
REMAINDER = 1e-13


def journey_steps(decoded: DataFrame) -> DataFrame:
    """How often journeys went from ``source`` (null: the start) to ``target`` (null: the end).

    ``converted`` is true or false for steps to the end and null for others.  ``decoded`` keeps
    ``delivery_id``, ``event_ts`` and the fingerprint ``fp1``, ``fp2`` of redelivered copies.  Events are
    sorted per user and hour; each hour also gets the first event of the user's next one, so
    a very active user doesn't fill a task.
    """
    ends = F.col("type") == "CONVERSION"
    touches = F.col("type").isin("IMPRESSION", "CLICK") & F.col("campaign_id").isNotNull()
    events = accepted(decoded).where(F.col("uuid").isNotNull() & F.col("event_ts").isNotNull() & (ends | touches)) \
        .groupBy("fp1", "fp2", "uuid", "event_ts", F.when(~ends, F.col("campaign_id")).alias("campaign")) \
        .agg(F.min("delivery_id").alias("delivery_id")) \
        .select("uuid", utc_hour("event_ts").alias("hour"), F.struct("event_ts", "delivery_id", "campaign").alias("event"))
    hours = Window.partitionBy("uuid").orderBy("hour")
    firsts = events.groupBy("uuid", "hour").agg(F.min("event").alias("event")) \
        .withColumn("hour", F.lag("hour").over(hours))
    in_hour = Window.partitionBy("uuid", "hour").orderBy("event")
    follow = events.withColumn("own", F.lit(True)) \
        .unionByName(firsts.where(F.col("hour").isNotNull()).withColumn("own", F.lit(False))) \
        .select("own", F.col("event.campaign").alias("source"), F.lead("event").over(in_hour).alias("next")).where("own")
    target = F.col("next.campaign")
    steps = follow.select("source", target.alias("target"), F.when(target.isNull(), F.col("next").isNotNull()).alias("converted")) \
        .unionByName(firsts.where(F.col("hour").isNull()).select(
            F.lit(None).cast("string").alias("source"), F.col("event.campaign").alias("target"), F.lit(None).cast("boolean").alias("converted")))
    # From the start to the end: a conversion without any touch before it.
    return steps.where(F.col("source").isNotNull() | F.col("target").isNotNull()) \
        .groupBy("source", "target", "converted").agg(F.count(F.lit(1)).alias("n"))


def expected_visits(moves: DataFrame) -> DataFrame:
    """How often a walk that is at ``source`` will be at ``target``, now included.

    ``moves`` holds the probabilities ``p`` of single steps.  Each round doubles the number of steps
    added up: visits in 2n steps are those in n steps, and n steps later those in n steps again.
    """
    campaigns = moves.select("source").distinct()
    table = moves.where(F.col("target").isNotNull()).select(F.lit(False).alias("sums"), "source", "target", "p") \
        .unionByName(campaigns.select(F.lit(True).alias("sums"), "source", F.col("source").alias("target"), F.lit(1.0).alias("p")))
    while True:
        table = written(table, "journey-visits")
        power = table.where(~F.col("sums"))
        under_way = power.groupBy("source").agg(F.sum("p").alias("p")).agg(F.max("p")).first()[0]
        if (under_way or 0.0) < REMAINDER:
            return table.where("sums").drop("sums")
        later = power.select("source", F.col("target").alias("via"), F.col("p").alias("first")) \
            .join(table.withColumnRenamed("source", "via"), "via") \
            .select("sums", "source", "target", (F.col("first") * F.col("p")).alias("p"))
        table = later.unionByName(table.where("sums")).groupBy("sums", "source", "target").agg(F.sum("p").alias("p"))


def journey_credit(decoded: DataFrame) -> DataFrame:
    """Per campaign the share of conversions lost without it, and its credit in conversions.

    Credits add up to the number of converted journeys; without any, all are 0.  The tables of the
    iteration hold a row for each two campaigns, however many users there are.
    """
    steps = written(journey_steps(decoded), "journey-steps")
    moves = steps.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("source")))
    first = moves.where(F.col("source").isNull()).select(F.col("target").alias("source"), F.col("p").alias("begin"))
    last = moves.where(F.col("source").isNotNull() & F.col("converted")).select(F.col("source").alias("target"), F.col("p").alias("convert"))
    visits = expected_visits(moves.where(F.col("source").isNotNull()).select("source", "target", "p")) \
        .join(first, "source", "left").join(last, "target", "left").na.fill(0.0, ["begin", "convert"])
    # Each entry tells how often its target is visited from the start, and how likely its source leads to a conversion.
    parts = visits.select(F.explode(F.array(
        F.struct(F.col("target").alias("campaign_id"), (F.col("begin") * F.col("p")).alias("visits"), F.lit(0.0).alias("begin"),
                 F.lit(0.0).alias("converts"), F.when(F.col("source") == F.col("target"), F.col("p")).otherwise(0.0).alias("returns")),
        F.struct(F.col("source").alias("campaign_id"), F.lit(0.0).alias("visits"),
                 F.when(F.col("source") == F.col("target"), F.col("begin")).otherwise(0.0).alias("begin"),
                 (F.col("p") * F.col("convert")).alias("converts"), F.lit(0.0).alias("returns")))).alias("part")).select("part.*")
    campaigns = written(parts.groupBy("campaign_id").agg(*(F.sum(c).alias(c) for c in ("visits", "begin", "converts", "returns")))
                        .select("campaign_id", (F.col("begin") * F.col("converts")).alias("converted"),
                                (F.col("visits") / F.col("returns") * F.col("converts")).alias("through")), "journey-campaigns")
    total = campaigns.agg(F.sum("converted").alias("converted"), F.sum("through").alias("through")).first()
    journeys = steps.where("converted").agg(F.sum("n")).first()[0] or 0
    if not journeys:
        return campaigns.select("campaign_id", F.lit(0.0).alias("removal_effect"), F.lit(0.0).alias("credit"))
    return campaigns.select("campaign_id", (F.col("through") / total.converted).alias("removal_effect"),
                            (F.col("through") / total.through * journeys).alias("credit"))
