"""User sessions while traffic streams in: each session is written once, as soon as it is over.

Spark keeps the open sessions in its state store, by user and time, and joins those that an envelope
connects.  A session is over once the watermark, which trails the latest arrival by the allowed
landing delay, has passed its last envelope by more than the gap.  It is then appended to the output
and forgotten.  The output's own log and the checkpoint make this happen once, also across restarts.

Envelopes that land later than the allowed delay after newer ones can't extend a session that is over
and are left out; in order of arrival, none is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.amounts import SUM_TYPE
from adtally.operators import ads
from adtally.sinks.batch_output import read_or_none

#: A session's columns in the output; revenue is exact.
SESSION = f"uuid STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, clicks BIGINT, conversions BIGINT, revenue {SUM_TYPE}"


def live_sessions(stream: DataFrame, gap_minutes: int = 30, landing_delay: str = "10 minutes") -> DataFrame:
    """A row for each session of a stream of envelopes, columns as in ``SESSION``."""
    accepted = ads.accepted(ads.decode_envelopes(stream, "arrival_ts")).where(F.col("uuid").isNotNull())
    one = lambda kind: F.sum((F.col("type") == kind).cast("bigint"))
    revenue = F.when(F.col("type") == "CONVERSION", F.col("amount").cast(SUM_TYPE)).otherwise(F.lit(0).cast(SUM_TYPE))
    # Spark joins windows that touch, so envelopes exactly one gap apart share a session.
    session = F.session_window("arrival_ts", f"{gap_minutes} minutes")
    return accepted.withWatermark("arrival_ts", landing_delay).groupBy(session.alias("session"), "uuid").agg(
        F.max("arrival_ts").alias("session_end"), F.sum(F.lit(1).cast("bigint")).alias("events"), one("CLICK").alias("clicks"),
        one("CONVERSION").alias("conversions"), F.sum(revenue).alias("revenue")) \
        .select("uuid", F.col("session.start").alias("session_start"), "session_end", "events", "clicks", "conversions",
                F.col("revenue").cast(SUM_TYPE).alias("revenue"))


def start_live_sessions(stream: DataFrame, output_dir: str, checkpoint_dir: str, gap_minutes: int = 30,
                        landing_delay: str = "10 minutes", interval_seconds: int = 5, available_now: bool = False) -> StreamingQuery:
    """Append each session that is over to a Parquet table at ``output_dir``."""
    writer = live_sessions(stream, gap_minutes, landing_delay).writeStream.outputMode("append").format("parquet") \
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=f"{interval_seconds} seconds")).start()


def open_sessions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The sessions that a stopped stream still keeps in its state, as they stand."""
    state = spark.read.format("statestore").option("path", checkpoint_dir).load()
    # The state holds the session, the user and the aggregates in order; their names repeat.
    kept = state.select(F.inline(F.array("value"))).toDF("session", "uuid", "session_end", "events", "clicks", "conversions", "revenue", "_")
    return kept.select("uuid", F.col("session.start").alias("session_start"), "session_end", "events", "clicks", "conversions", "revenue")


def session_results(spark: SparkSession, output_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """The sessions that are over and, with the checkpoint of a stopped stream, those still open."""
    over = read_or_none(spark, output_dir, SESSION)
    over = spark.createDataFrame([], SESSION) if over is None else over
    rows = over if checkpoint_dir is None else over.unionByName(open_sessions(spark, checkpoint_dir))
    return rows.withColumn("revenue", F.col("revenue").cast("double"))
