"""The ad metrics stream: landed envelopes to per-interval creative measures.

Each micro-batch is handled in ``foreachBatch``:

1. decode and validate every envelope once, and persist the decoded batch, since
   it feeds two outputs; a batch of few files is first dealt out to all cores;
2. write this batch's per-(interval, creative) measure deltas, with exact decimal
   money, to the additive table ``<output>/metrics``;
3. write rejected envelopes, unchanged, with their reason, to
   ``<output>/quarantine`` (or, in strict mode, fail the batch);
4. print up to ten report lines of the batch.

Both writes overwrite their batch folder, so a retried batch replaces what it
wrote before.  Results are read with :func:`interval_results`, which adds up the
compacted base and the pending deltas per (interval, creative): an interval split
across two micro-batches still yields one row, and the result does not depend on
how input files were cut into batches.  Every ``compact_every`` batches the
pending deltas are folded into a new base version, so reads of a long-running
stream do not grow with its history.  The file source's commit log in the checkpoint
makes a restarted query read only files it has not processed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

from adtally.operators import ads, rollups
from adtally.functions.buckets import utc_instant
from adtally.functions.javafmt import report_line
from adtally.schemas import COUNTERS
from adtally.sinks import additive_table
from adtally.sinks.batch_output import preview, read_batches, write_batch
from adtally.sources.landing import envelope_stream

# Per-batch measure deltas as stored: exact money so that re-adding is exact.
DELTA_SCHEMA = StructType(
    [StructField("interval_start", TimestampType()), StructField("ccrid", StringType())]
    + [StructField(c, LongType()) for c in COUNTERS]
    + [StructField(m, DecimalType(38, 9)) for m in ("cost", "revenue")])

_ENVELOPE_COLS = ("delivery_id", "arrival_ts", "headers", "body")


def _trigger(writer, interval_seconds: int, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval_seconds} seconds")


def _on_all_cores(batch: DataFrame) -> DataFrame:
    """``batch`` in at least one partition per core.

    Decoding an envelope costs far more than moving it, and one landed file is mostly read by one
    task.  Batches that already have as many partitions as there are cores are not moved.
    """
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch if batch.rdd.getNumPartitions() >= cores else batch.repartition(cores, "delivery_id", "arrival_ts")


def process_envelope_batch(batch: DataFrame, batch_id: int, output_dir: str,
                           interval_seconds: int = 5, preview_rows: int = 10,
                           printer: Callable[[str], None] = print,
                           strict: bool = False, compact_every: int = 0) -> None:
    """Handle one micro-batch of landed envelopes (see the module docstring)."""
    decoded = ads.decode_envelopes(_on_all_cores(batch), *_ENVELOPE_COLS)
    if strict:
        decoded = ads.fail_on_reject(decoded)
    # Envelope and reject counts of the batch, gathered while the deltas are
    # written rather than by another pass.
    seen = Observation(f"envelopes_{batch_id}")
    decoded = decoded.observe(seen, F.count(F.lit(1)).alias("envelopes"),
                              F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deltas = rollups.interval_metrics(decoded, interval_seconds, exact=True)
        additive_table.write_delta(deltas, f"{output_dir}/metrics", batch_id)
        rejects = decoded.where(F.col("reject_reason").isNotNull()) \
            .select(*_ENVELOPE_COLS, "reject_reason")
        write_batch(rejects, f"{output_dir}/quarantine", batch_id)
        if preview_rows > 0:
            # Read back this batch's small written deltas instead of re-running the
            # aggregation for the preview.
            written = additive_table.written_delta(batch.sparkSession, f"{output_dir}/metrics", batch_id)
            lines = ads.report_lines(written.select(
                "ccrid", *COUNTERS, *[F.col(m).cast("double").alias(m) for m in ("cost", "revenue")]))
            stamp = datetime.now(timezone.utc)
            counts = seen.get
            preview(lines, preview_rows, printer,
                    banner=(f"-------- batch {batch_id} at {stamp:%Y-%m-%d %H:%M:%S}: "
                            f"{counts.get('envelopes', 0)} envelopes, "
                            f"{counts.get('rejected', 0)} rejected --------"))
    finally:
        decoded.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_intervals(batch.sparkSession, output_dir)


def start_ad_metrics_stream(spark: SparkSession, input_dir: str, output_dir: str,
                            checkpoint_dir: str, interval_seconds: int = 5,
                            glob: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = False, preview_rows: int = 10,
                            printer: Callable[[str], None] = print, strict: bool = False,
                            resume_from: datetime | str | None = None,
                            since: datetime | str | None = None,
                            compact_every: int = 100) -> StreamingQuery:
    """Start the ad metrics stream.

    ``input_dir`` is the landing folder of envelope Parquet files (``glob`` narrows
    it).  Live streams trigger every ``interval_seconds``; ``available_now`` drains
    what has landed and stops.  ``resume_from`` skips envelopes that arrived before
    a committed point, for resuming after a run whose checkpoint is lost.  ``since`` skips files
    that had landed before that time.
    """
    stream = envelope_stream(spark, input_dir, glob, max_files_per_trigger, since)
    if resume_from is not None:
        stream = stream.where(F.col("arrival_ts") >= utc_instant(resume_from))

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_envelope_batch(batch, batch_id, output_dir, interval_seconds, preview_rows,
                               printer, strict, compact_every)

    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(handle))
    return _trigger(writer, interval_seconds, available_now).start()


def interval_deltas(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every batch's written deltas, with ``run`` and ``batch_id``."""
    return read_batches(spark, f"{output_dir}/metrics/deltas", DELTA_SCHEMA)


def _sum_intervals(prior: DataFrame | None, todo: DataFrame) -> DataFrame:
    rows = todo if prior is None else prior.unionByName(todo)
    return rows.groupBy("interval_start", "ccrid").agg(*ads.resum_aggs(exact=True))


def compact_intervals(spark: SparkSession, output_dir: str) -> int | None:
    """Fold the pending batches of the stream's output into a new base version."""
    return additive_table.compact(spark, f"{output_dir}/metrics", _sum_intervals)


def interval_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per (interval, creative): base plus pending batches, money as double."""
    exact = additive_table.current(spark, f"{output_dir}/metrics", DELTA_SCHEMA, _sum_intervals)
    return exact.select("interval_start", "ccrid", *COUNTERS,
                        *[F.col(m).cast("double").alias(m) for m in ("cost", "revenue")])


def quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rejected envelopes written by the stream, with their run and batch id."""
    return spark.read.parquet(f"{output_dir}/quarantine")


def batch_preview(intervals: DataFrame, rows: int = 10) -> DataFrame:
    """Up to ``rows`` report lines per interval, in no particular order.

    Mirrors the console preview of each batch; the cap is the feature of this
    view and never applies to stored results.  ``row_number`` with a rank filter
    is planned with a per-task group limit, so each task sends at most ``rows``
    rows per interval to the shuffle.
    """
    w = Window.partitionBy("interval_start").orderBy("ccrid")
    ranked = intervals.select("*", F.row_number().over(w).alias("_r"))
    kept = ranked.where(F.col("_r") <= rows)
    return kept.select("interval_start", report_line(F.col("ccrid")).alias("line"))


__all__ = ["DELTA_SCHEMA", "process_envelope_batch", "start_ad_metrics_stream",
           "interval_deltas", "compact_intervals", "interval_results", "quarantined",
           "batch_preview"]
