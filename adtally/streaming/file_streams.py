"""Streams over files landing in a folder: JSON field counts and word counts.

Input is a stream of landed lines (``file_name``, ``landed_ts``, ``value``): text
files read from a local or distributed-filesystem folder
(:func:`adtally.sources.landing.text_file_stream`), or a stored table of landed
lines replayed by file (:func:`adtally.sources.landing.line_table_stream`).  A
file belongs wholly to the 1-second interval of its ``landed_ts``.

Each micro-batch writes its per-(interval, key) counts to the additive table
``<output>/counts`` (overwritten on retry), undecodable lines to ``<output>/quarantine``, and
prints up to ten counts.  Results add up the compacted base and pending batches per
(interval, key); ``compact_counts`` folds pending batches into a new base version.  The file
source's log in the checkpoint makes a restart read only files not yet processed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from adtally.functions.buckets import bucket_start
from adtally.functions.tokens import split_tokens
from adtally.operators import records
from adtally.sinks import additive_table
from adtally.sinks.batch_output import preview, write_batch
from adtally.sources.landing import with_line_numbers


def count_schema(key: str) -> StructType:
    return StructType([StructField("interval_start", TimestampType()),
                       StructField(key, StringType()), StructField("n", LongType())])


def _banner(batch_id: int) -> str:
    return f"-------- batch {batch_id} at {datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S} --------"


def _show_counts(counts: DataFrame, key: str, rows: int, printer, batch_id: int) -> None:
    text = F.concat(F.lit("("), F.coalesce(F.col(key), F.lit("null")), F.lit(","),
                    F.col("n").cast("string"), F.lit(")"))
    preview(counts.select(text.alias("line")), rows, printer, _banner(batch_id))


def process_record_batch(batch: DataFrame, batch_id: int, output_dir: str,
                         interval_seconds: int = 1, field: str = "error",
                         preview_rows: int = 10, printer: Callable[[str], None] = print,
                         strict: bool = False) -> None:
    """Count one micro-batch of record lines by ``field`` per landing interval.

    ``strict`` fails the batch on an undecodable line, before anything is written.
    """
    batch = with_line_numbers(batch)
    keep = ["file_name", "line_no", "landed_ts", "value"]
    decoded = records.decode_records(batch, *keep)
    if strict:
        decoded = records.fail_on_reject(decoded)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = records.field_counts(
            decoded, field, bucket_start("landed_ts", interval_seconds).alias("interval_start"))
        additive_table.write_delta(counts, f"{output_dir}/counts", batch_id)
        rejects = decoded.where(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")
        write_batch(rejects, f"{output_dir}/quarantine", batch_id)
        _show_counts(written_counts(batch, output_dir, batch_id), field, preview_rows, printer,
                     batch_id)
    finally:
        decoded.unpersist()


def process_text_batch(batch: DataFrame, batch_id: int, output_dir: str,
                       interval_seconds: int = 1, preview_rows: int = 10,
                       printer: Callable[[str], None] = print) -> None:
    """Count one micro-batch of text lines by token per landing interval."""
    words = batch.select(bucket_start("landed_ts", interval_seconds).alias("interval_start"),
                         F.explode(split_tokens("value")).alias("word"))
    counts = words.groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("n"))
    additive_table.write_delta(counts, f"{output_dir}/counts", batch_id)
    _show_counts(written_counts(batch, output_dir, batch_id), "word", preview_rows, printer,
                 batch_id)


def written_counts(batch: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
    """This batch's written counts, read back for the preview rather than recomputed."""
    return additive_table.written_delta(batch.sparkSession, f"{output_dir}/counts", batch_id)


def _start(stream: DataFrame, handle, checkpoint_dir: str, interval_seconds: int,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()


def start_json_field_count_stream(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                                  interval_seconds: int = 1, field: str = "error",
                                  available_now: bool = False, preview_rows: int = 10,
                                  printer: Callable[[str], None] = print,
                                  compact_every: int = 100, strict: bool = False) -> StreamingQuery:
    """Count landed JSON records by ``field`` per landing interval."""
    def handle(batch, batch_id):
        process_record_batch(batch, batch_id, output_dir, interval_seconds, field,
                             preview_rows, printer, strict)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_counts(batch.sparkSession, output_dir, field)
    return _start(lines, handle, checkpoint_dir, interval_seconds, available_now)


def start_word_count_stream(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                            interval_seconds: int = 1, available_now: bool = False,
                            preview_rows: int = 10,
                            printer: Callable[[str], None] = print,
                            compact_every: int = 100) -> StreamingQuery:
    """Count tokens of landed text per landing interval."""
    def handle(batch, batch_id):
        process_text_batch(batch, batch_id, output_dir, interval_seconds, preview_rows, printer)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_counts(batch.sparkSession, output_dir, "word")
    return _start(lines, handle, checkpoint_dir, interval_seconds, available_now)


def _summer(key: str):
    def combine(prior: DataFrame | None, todo: DataFrame) -> DataFrame:
        rows = todo if prior is None else prior.unionByName(todo)
        return rows.groupBy("interval_start", key).agg(F.sum("n").cast("bigint").alias("n"))
    return combine


def compact_counts(spark: SparkSession, output_dir: str, key: str) -> int | None:
    """Fold pending batches of a count stream's output into a new base version."""
    return additive_table.compact(spark, f"{output_dir}/counts", _summer(key))


def count_results(spark: SparkSession, output_dir: str, key: str) -> DataFrame:
    """One row per (interval, key): counts added up over all batches."""
    return additive_table.current(spark, f"{output_dir}/counts", count_schema(key), _summer(key))
