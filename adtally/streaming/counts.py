"""Arrival counts per interval as a stream, before any decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from adtally.operators.monitor import arrivals_per_interval
from adtally.sinks import additive_table

ARRIVALS_SCHEMA = StructType([StructField("interval_start", TimestampType()),
                              StructField("n", LongType())])


def start_arrival_counts(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                         interval_seconds: int = 5, available_now: bool = False,
                         compact_every: int = 100):
    """Count every arriving envelope per interval; each batch writes its counts,
    and every ``compact_every`` batches they are folded into a new base version."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        additive_table.write_delta(arrivals_per_interval(batch, interval_seconds),
                                   f"{output_dir}/counts", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_arrivals(batch.sparkSession, output_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{interval_seconds} seconds"))
    return writer.start()


def _sum(prior: DataFrame | None, todo: DataFrame) -> DataFrame:
    rows = todo if prior is None else prior.unionByName(todo)
    return rows.groupBy("interval_start").agg(F.sum("n").cast("bigint").alias("n"))


def arrival_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Counts per interval added up over all batches (compacted base plus pending)."""
    return additive_table.current(spark, f"{output_dir}/counts", ARRIVALS_SCHEMA, _sum)


def compact_arrivals(spark: SparkSession, output_dir: str) -> int | None:
    return additive_table.compact(spark, f"{output_dir}/counts", _sum)


def run_arrival_counts(spark: SparkSession, stream: DataFrame, output_dir: str,
                       checkpoint_dir: str, interval_seconds: int = 5) -> DataFrame:
    """Drain ``stream`` into ``output_dir`` and return the per-interval counts."""
    start_arrival_counts(stream, output_dir, checkpoint_dir, interval_seconds,
                         available_now=True).awaitTermination()
    return arrival_counts(spark, output_dir)
