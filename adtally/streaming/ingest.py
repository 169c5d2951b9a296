"""Landing decoded data into typed, partitioned tables, replay-safe.

Each micro-batch writes its rows into its own folder
``<table>/run=<run>/batch_id=<id>/<day column>=<day>``, overwriting only that batch folder,
so a retried batch replaces exactly its own rows and nothing else in the table is
ever rewritten.  Readers see the day as a partition column,
so filters on the day prune the scan.  Rows whose key is already stored by an
earlier batch are dropped before the write (an anti-join restricted to the days
and key range the batch touches), and repeats inside the batch are dropped too,
so a replayed or re-landed input file adds no row twice.  Rejected input goes to
``<quarantine>``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.buckets import utc_day
from adtally.functions.envelope import epoch_millis_ts, header
from adtally.operators import ads, records
from adtally.sinks.batch_output import current_run, read_or_none, write_batch
from adtally.sources.landing import with_line_numbers


def append_new_rows(rows: DataFrame, table: str, keys: list[str], day_col: str,
                    batch_id: int, range_key: str | None = None) -> None:
    """Write the rows of ``rows`` whose ``keys`` are not stored yet (see module).

    Only stored partitions of the days this batch touches are read (a short list,
    bounded by the batch's time span), and with ``range_key`` only row groups whose
    statistics overlap the batch's range of that key, so the check costs what the
    batch touches, not the size of the table.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(keys)
    stored = read_or_none(spark, table)
    if stored is not None:
        bounds = [F.collect_set(day_col).alias("days")]
        if range_key:
            bounds += [F.min(range_key).alias("lo"), F.max(range_key).alias("hi")]
        b = fresh.agg(*bounds).first()
        if not b.days:
            return
        stored = stored.where(F.col(day_col).isin(list(b.days))
                              & ((F.col("run") != current_run(spark)) | (F.col("batch_id") != batch_id)))
        if range_key and b.lo is not None:
            stored = stored.where(F.col(range_key).between(b.lo, b.hi))
        fresh = fresh.join(stored.select(*keys, day_col), keys + [day_col], "left_anti")
    write_batch(fresh, table, batch_id, partition_by=(day_col,))


EVENTS = ("delivery_id BIGINT, arrival_ts TIMESTAMP, arrival_day DATE, event_ts TIMESTAMP, host STRING, "
          "type STRING, ccrid STRING, campaign_id STRING, uuid STRING, amount DOUBLE")
RECORDS = ("file_name STRING, line_no BIGINT, landed_day DATE, age STRING, name STRING, "
           "messages ARRAY<STRING>, error STRING")


def typed_events(decoded: DataFrame) -> DataFrame:
    """Accepted decoded envelopes as typed event rows."""
    return ads.accepted(decoded).select(
        "delivery_id", "arrival_ts", utc_day("arrival_ts").alias("arrival_day"), "event_ts",
        "host", "type", "ccrid", "campaign_id", "uuid",
        F.col("amount").cast("double").alias("amount"))


def process_event_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    env = batch.select("*", epoch_millis_ts(header("headers", "timestamp")).alias("event_ts"),
                               header("headers", "host").alias("host"))
    decoded = ads.decode_envelopes(env, "delivery_id", "arrival_ts", "headers", "body",
                                   "event_ts", "host").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new_rows(typed_events(decoded), table, ["delivery_id"], "arrival_day", batch_id,
                        range_key="delivery_id")
        rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
            "delivery_id", "arrival_ts", "headers", "body", "reject_reason")
        write_batch(rejects, quarantine, batch_id)
    finally:
        decoded.unpersist()


def start_event_ingest(stream: DataFrame, table: str, quarantine: str, checkpoint_dir: str,
                       available_now: bool = False, interval_seconds: int = 5) -> StreamingQuery:
    """Land a stream of envelopes as a typed events table partitioned by arrival day."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: process_event_batch(batch, batch_id, table, quarantine))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{interval_seconds} seconds"))
    return writer.start()


def process_record_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str,
                         name_default: str | None = None, strict: bool = False) -> None:
    """Land one micro-batch of record lines.

    ``strict`` fails the batch on an undecodable line, naming its file and number, before anything is written.
    """
    keep = ["file_name", "line_no", "landed_ts", "value"]
    decoded = records.decode_records(with_line_numbers(batch), *keep, name_default=name_default) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if strict:
            records.fail_on_reject(decoded).count()
        rows = records.record_table_rows(decoded)
        append_new_rows(rows, table, ["file_name", "line_no"], "landed_day", batch_id,
                        range_key="file_name")
        write_batch(decoded.where(F.col("reject_reason").isNotNull())
                    .select(*keep, "reject_reason"), quarantine, batch_id)
    finally:
        decoded.unpersist()


def start_record_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint_dir: str,
                        available_now: bool = False, interval_seconds: int = 1,
                        name_default: str | None = None, strict: bool = False) -> StreamingQuery:
    """Land a stream of record lines as a typed table partitioned by landing day."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: process_record_batch(batch, batch_id, table, quarantine,
                                                     name_default, strict))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{interval_seconds} seconds"))
    return writer.start()


def read_ingested(spark: SparkSession, table: str, columns: str) -> DataFrame:
    """The ingested table as ``columns`` (``EVENTS`` or ``RECORDS``); empty if nothing was accepted."""
    empty = spark.createDataFrame([], columns)
    rows = read_or_none(spark, table, columns)
    return empty if rows is None else rows.select(*empty.columns)
