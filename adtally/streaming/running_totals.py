"""Running per-creative totals of a stream, kept by Spark's own streaming aggregation.

The state in the checkpoint holds the measures of each (interval, creative).  Every micro-batch
writes the groups it has touched, as they now stand; running totals are sums over these
intervals in time order, so they don't depend on the order in which files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators import ads, rollups
from adtally.schemas import MEASURES
from adtally.sinks.batch_output import read_batches, write_batch
from adtally.streaming.ad_stream import DELTA_SCHEMA


def start_running_totals_stream(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                                interval_seconds: int = 5,
                                available_now: bool = False) -> StreamingQuery:
    """Keep the measures of each interval and creative up to date as envelopes arrive."""
    decoded = ads.decode_envelopes(stream, "delivery_id", "arrival_ts")
    writer = rollups.interval_metrics(decoded, interval_seconds, exact=True).writeStream \
        .outputMode("update").option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{output_dir}/intervals", batch_id))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{interval_seconds} seconds"))
    return writer.start()


def running_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per (interval, creative): the creative's totals up to and including it."""
    rows = read_batches(spark, f"{output_dir}/intervals", DELTA_SCHEMA)
    # The latest state of each run; a run with a new checkpoint starts from nothing.
    latest = rows.groupBy("run", "interval_start", "ccrid") \
        .agg(F.max_by(F.struct(*MEASURES), "batch_id").alias("m"))
    return rollups.running_totals(latest.select("interval_start", "ccrid", "m.*")
                                  .groupBy("interval_start", "ccrid").agg(*ads.resum_aggs(exact=True)))
