"""The ad metrics stream counting each redelivered envelope once.

Copies of an envelope (same headers, same body bytes) are recognised by their 128-bit
fingerprint.  The memory of delivered envelopes is Spark's own state store in the checkpoint: a
streaming aggregation keyed by fingerprint keeps each envelope's earliest copy, by arrival time
and then delivery id.  Whenever a batch brings a new or an earlier copy, that copy is written to
an additive table, where the earliest one of each fingerprint stands.  So copies may land in any
order, and a restarted query resumes with its memory intact.

This is a native aggregation: map-side partial aggregation collapses a hot group of copies
before the shuffle, and nothing runs per row in Python.  State and table hold one small row per
distinct envelope; use the RocksDB state store provider for large horizons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from adtally.operators import ads, rollups
from adtally.operators.redelivery import fingerprint
from adtally.sinks import additive_table
from adtally.sources.landing import envelope_stream

FIRST = {"arrival_ts": TimestampType(), "delivery_id": LongType(), "type": StringType(), "ccrid": StringType(),
         "amount": DecimalType(28, 9)}
KEPT = StructType([StructField("fp1", LongType()), StructField("fp2", LongType()), StructField(
    "first", StructType([StructField(name, kind) for name, kind in FIRST.items()]))])


def first_copies(stream: DataFrame) -> DataFrame:
    """Per fingerprint: the earliest accepted copy, and whether this batch brought it.

    ``current_timestamp()`` is the micro-batch time in a stream, the same value when a batch is
    retried.
    """
    decoded = ads.decode_envelopes(fingerprint(stream), "delivery_id", "arrival_ts", "fp1", "fp2")
    rows = ads.accepted(decoded).select("*", F.current_timestamp().alias("batch_ts"))
    return rows.groupBy("fp1", "fp2").agg(F.min(F.struct(*FIRST, "batch_ts")).alias("first"),
                                          F.max("batch_ts").alias("this_batch"))


def _earliest(prior: DataFrame | None, todo: DataFrame) -> DataFrame:
    rows = todo if prior is None else prior.unionByName(todo)
    return rows.groupBy("fp1", "fp2").agg(F.min("first").alias("first"))


def start_dedup_stream(spark: SparkSession, input_dir: str, output_dir: str,
                       checkpoint_dir: str, interval_seconds: int = 5, glob: str | None = None,
                       available_now: bool = False, compact_every: int = 100,
                       max_files_per_trigger: int | None = None, since: str | None = None) -> StreamingQuery:
    """Start the deduplicating ad metrics stream (see :func:`dedup_results`)."""
    updates = first_copies(envelope_stream(spark, input_dir, glob, max_files_per_trigger, since))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first.batch_ts") == F.col("this_batch")) \
            .select("fp1", "fp2", F.struct(*(f"first.{c}" for c in FIRST)).alias("first"))
        additive_table.write_delta(new, f"{output_dir}/kept", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            additive_table.compact(batch.sparkSession, f"{output_dir}/kept", _earliest)

    writer = updates.writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{interval_seconds} seconds"))
    return writer.start()


def dedup_results(spark: SparkSession, output_dir: str, interval_seconds: int = 5) -> DataFrame:
    """One row per (interval, creative) over the kept copy of each envelope."""
    kept = additive_table.current(spark, f"{output_dir}/kept", KEPT, _earliest)
    return rollups.interval_metrics(kept.select("first.*", F.lit(None).cast("string").alias("reject_reason")),
                                    interval_seconds)
