"""Event-time windowed ad metrics with a watermark.

Envelopes are placed by the event time their ``timestamp`` header carries.  The
watermark trails the latest event time seen by ``allowed_delay``; a window is
emitted once, in append mode, when the watermark passes its end, and envelopes
arriving after their window was closed are dropped, which keeps the state bounded.
Envelopes without a usable event time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.envelope import epoch_millis_ts, header
from adtally.operators import ads
from adtally.schemas import COUNTERS, MEASURES, MONEY
from adtally.sinks.batch_output import read_or_none

WINDOWS = ("window_start TIMESTAMP, window_end TIMESTAMP, ccrid STRING, " + ", ".join(
    [*(f"{c} BIGINT" for c in COUNTERS), *(f"{m} DOUBLE" for m in MONEY)]))


def watermarked_metrics(stream: DataFrame, window: str = "5 minutes",
                        allowed_delay: str = "1 hour") -> DataFrame:
    """Seven measures per event-time window and creative, watermarked."""
    env = stream.select("*", epoch_millis_ts(header("headers", "timestamp")).alias("event_ts"))
    decoded = ads.decode_envelopes(env, "event_ts")
    acc = ads.accepted(decoded).where(F.col("event_ts").isNotNull())
    out = (acc.withWatermark("event_ts", allowed_delay)
           .groupBy(F.window("event_ts", window).alias("w"), "ccrid")
           .agg(*ads.measure_aggs()))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "ccrid", *MEASURES)


def start_watermarked_metrics(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                              window: str = "5 minutes", allowed_delay: str = "1 hour",
                              available_now: bool = False,
                              trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Append each closed window's rows to a Parquet table at ``output_dir``.

    The file sink's own log makes each window land exactly once, also on retry.
    """
    writer = (watermarked_metrics(stream, window, allowed_delay).writeStream
              .outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=trigger_interval))
    return writer.start()


def read_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The closed windows; empty if none has been closed yet."""
    windows = read_or_none(spark, output_dir, WINDOWS)
    return spark.createDataFrame([], WINDOWS) if windows is None else windows
