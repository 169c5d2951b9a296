"""Credit conversions to the clicks that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.buckets import utc_hour
from adtally.operators.ads import accepted


def conversion_attribution(decoded: DataFrame, look_back_days: int = 7) -> DataFrame:
    """Each conversion with its user's latest earlier click on the same creative.

    ``decoded`` keeps ``delivery_id``, ``event_ts`` and the fingerprint ``fp1``, ``fp2``, by which
    redelivered copies are one event under their smallest id.  A click counts if it is at most
    ``look_back_days`` older; ties go to the largest id.  Events without user, creative or event
    time match nothing.  Clicks and conversions are sorted together per user, creative and hour, so each
    event is read once however many clicks a conversion could be credited to.  Each hour also gets the
    latest click of all earlier ones, so a user with very many clicks doesn't fill a task.
    """
    event = ("type", "ccrid", "uuid", "event_ts", "amount")
    events = accepted(decoded).where(F.col("type").isin("CLICK", "CONVERSION")) \
        .groupBy("fp1", "fp2", *event).agg(F.min("delivery_id").alias("delivery_id")).select("delivery_id", *event)
    known = F.col("uuid").isNotNull() & F.col("ccrid").isNotNull() & F.col("event_ts").isNotNull()
    a_click = F.when(F.col("type") == "CLICK", F.struct("event_ts", "delivery_id"))
    timed = events.where(known).withColumn("hour", utc_hour("event_ts"))
    hours_before = Window.partitionBy("uuid", "ccrid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("uuid", "ccrid", "hour").agg(F.max(a_click).alias("click")) \
        .withColumn("click", F.max("click").over(hours_before)).where(F.col("click").isNotNull()) \
        .select("uuid", "ccrid", "hour", "click.*", F.lit("CLICK").alias("type"))
    # A growing range up to the event's own time; if the latest click is too old, so are all others.
    earlier = Window.partitionBy("uuid", "ccrid", "hour").orderBy("event_ts") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    click = F.max(a_click).over(earlier)
    seconds = (F.unix_micros("event_ts") - F.unix_micros("click.event_ts")) / 1_000_000
    matched = timed.unionByName(carried, allowMissingColumns=True).withColumn("click", click).drop("hour") \
        .withColumn("click", F.when(seconds <= look_back_days * 86400, F.col("click")))
    rest = events.where(~known).withColumn("click", F.lit(None).cast("struct<event_ts:timestamp,delivery_id:bigint>"))
    return matched.unionByName(rest).where(F.col("type") == "CONVERSION").select(
        "delivery_id", "ccrid", F.col("event_ts").alias("conversion_ts"), F.col("amount").cast("double").alias("revenue"),
        F.col("click.delivery_id").alias("click_delivery_id"), F.col("click.event_ts").alias("click_ts"),
        seconds.cast("double").alias("seconds_to_convert"))
