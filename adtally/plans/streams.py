"""Named stream queries: each replays stored landed data through a stream job.

Every run gets a fresh output and checkpoint folder under the session's
checkpoint root (``spark.checkpoint.dir``), drains the input with an
available-now trigger, and returns the job's results read back from its output
table, so the returned DataFrame is what a reader of that table sees.
"""

from __future__ import annotations

from functools import partial
from queue import Queue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from adtally.functions.buckets import utc_instant
from adtally.plans import landing
from adtally.session import work_dir
from adtally.sources.landing import envelope_stream, line_table_stream
from adtally.sources.tables import table_files
from adtally.streaming import (ad_stream, dedup, event_time, file_streams, ingest, live_attribution,
                               live_sessions, running_totals)
from adtally.streaming.counts import run_arrival_counts

#: The start of the stream that leaves earlier files alone.
NEW_FILES_SINCE = "2024-01-16 00:00:00"
#: Seconds to wait for a stream's next report; they arrive shortly after the stream has ended.
REPORT_WAIT = 300


class _BatchReports(StreamingQueryListener):
    """Keeps ``(run id, figures)`` of every micro-batch as it finishes, and None at a run's end."""

    def __init__(self) -> None:
        self.reports: Queue = Queue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.reports.put((str(p.runId), (p.batchId, p.numInputRows, p.durationMs["triggerExecution"] / 1000)))

    def onQueryTerminated(self, event) -> None:
        self.reports.put((str(event.runId), None))

    def of_run(self, run_id: str) -> list[tuple[int, int, float]]:
        """All figures of a run that has ended."""
        every = iter(partial(self.reports.get, timeout=REPORT_WAIT), (run_id, None))
        return [figures for run, figures in every if run == run_id and figures]


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope_stream(spark, *table_files(spark, data_dir, "ad_envelopes"))


def _interval_metrics(spark: SparkSession, data_dir: str, name: str, preview_rows: int) -> DataFrame:
    run = work_dir(spark, name)
    folder, files = table_files(spark, data_dir, "ad_envelopes")
    ad_stream.start_ad_metrics_stream(spark, folder, f"{run}/out", f"{run}/checkpoint", 5, glob=files,
                                      available_now=True, preview_rows=preview_rows).awaitTermination()
    return ad_stream.interval_results(spark, f"{run}/out")


def ad_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship stream: seven measures per 5-second arrival interval and creative."""
    return _interval_metrics(spark, data_dir, "ad_metrics_stream", 10)


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten report lines of each 5-second interval of the ad metrics stream."""
    return ad_stream.batch_preview(_interval_metrics(spark, data_dir, "batch_preview", 0), 10)


def running_creative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-creative totals at every 5-second interval, kept by a stateful stream."""
    run = work_dir(spark, "running_creative_totals")
    running_totals.start_running_totals_stream(_envelopes(spark, data_dir), f"{run}/out", f"{run}/checkpoint", 5,
                                               available_now=True).awaitTermination()
    return running_totals.running_results(spark, f"{run}/out")


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes per 5-second arrival interval, counted by a stream before decoding."""
    run = work_dir(spark, "stream_batch_counts")
    return run_arrival_counts(spark, _envelopes(spark, data_dir), f"{run}/out", f"{run}/checkpoint", 5)


def json_field_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 1-second landing interval and error value, read as a stream."""
    run = work_dir(spark, "json_field_count_stream")
    lines = line_table_stream(spark, *table_files(spark, data_dir, "record_lines"))
    file_streams.start_json_field_count_stream(lines, f"{run}/out", f"{run}/checkpoint", 1, "error",
                                               available_now=True).awaitTermination()
    return file_streams.count_results(spark, f"{run}/out", "error")


def json_field_count_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON field count stream started on a folder with files, counting only later ones."""
    run = work_dir(spark, "json_field_count_new_files")
    lines = line_table_stream(spark, *table_files(spark, data_dir, "record_lines")) \
        .where(F.col("landed_ts") >= utc_instant(NEW_FILES_SINCE))
    file_streams.start_json_field_count_stream(lines, f"{run}/out", f"{run}/checkpoint", 1, "error",
                                               available_now=True).awaitTermination()
    return file_streams.count_results(spark, f"{run}/out", "error")


def ad_metrics_stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the ad metrics stream: input rows, seconds, and whether it kept up.

    The figures are the stream's own progress reports, gathered as each batch finishes: the
    stream itself keeps only the latest hundred.
    """
    run = work_dir(spark, "ad_metrics_stream_latency")
    folder, files = table_files(spark, data_dir, "ad_envelopes")
    listener = _BatchReports()
    spark.streams.addListener(listener)
    try:
        query = ad_stream.start_ad_metrics_stream(spark, folder, f"{run}/out", f"{run}/checkpoint", 5, glob=files,
                                                  available_now=True, preview_rows=0, max_files_per_trigger=1)
        query.awaitTermination()
        batches = [figures for figures in listener.of_run(str(query.runId)) if figures[1]]
    finally:
        spark.streams.removeListener(listener)
    return spark.createDataFrame(batches, "batch_id BIGINT, input_rows BIGINT, seconds DOUBLE") \
        .withColumn("within_interval", F.col("seconds") <= 5)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per 1-second landing interval, read as a stream."""
    run = work_dir(spark, "word_count_stream")
    lines = line_table_stream(spark, *table_files(spark, data_dir, "text_lines"))
    file_streams.start_word_count_stream(lines, f"{run}/out", f"{run}/checkpoint", 1,
                                         available_now=True).awaitTermination()
    return file_streams.count_results(spark, f"{run}/out", "word")


def ad_metrics_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad metrics stream with each redelivered envelope counted at first arrival."""
    run = work_dir(spark, "ad_metrics_stream_dedup")
    folder, files = table_files(spark, data_dir, "ad_envelopes")
    dedup.start_dedup_stream(spark, folder, f"{run}/out", f"{run}/checkpoint", 5, glob=files,
                             available_now=True).awaitTermination()
    return dedup.dedup_results(spark, f"{run}/out", 5)


def ad_event_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted envelopes landed as a typed events table partitioned by arrival day."""
    run = work_dir(spark, "ad_event_table_ingest")
    ingest.start_event_ingest(_envelopes(spark, data_dir), f"{run}/events", f"{run}/quarantine",
                              f"{run}/checkpoint", available_now=True).awaitTermination()
    return ingest.read_ingested(spark, f"{run}/events", ingest.EVENTS)


def record_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted JSON records landed as a typed table partitioned by landing day."""
    run = work_dir(spark, "record_table_ingest")
    lines = line_table_stream(spark, *table_files(spark, data_dir, "record_lines"))
    ingest.start_record_ingest(lines, f"{run}/records", f"{run}/quarantine",
                               f"{run}/checkpoint", available_now=True).awaitTermination()
    return ingest.read_ingested(spark, f"{run}/records", ingest.RECORDS)


def ad_metrics_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time 5-minute windows per creative, with a one-hour watermark."""
    run = work_dir(spark, "ad_metrics_watermarked")
    event_time.start_watermarked_metrics(_envelopes(spark, data_dir), f"{run}/windows", f"{run}/checkpoint",
                                         available_now=True).awaitTermination()
    return event_time.read_windows(spark, f"{run}/windows")


# Oracle SQL for DuckDB over the tables registered as views.
JSON_FIELD_COUNT_STREAM_SQL = f"""
SELECT timezone('UTC', make_timestamp(CAST(floor(epoch_us(landed_ts) / 1000000) AS BIGINT)
                                       * 1000000)) AS interval_start,
       error, count(*) AS n
FROM (SELECT r.landed_ts, d.error
      FROM ({landing.JSON_DEFAULTS_SQL}) d
      JOIN record_lines r USING (file_name, line_no)
      WHERE d.reject_reason IS NULL)
GROUP BY 1, 2
"""

WORD_COUNT_STREAM_SQL = """
WITH parts AS (
  SELECT timezone('UTC', make_timestamp(CAST(floor(epoch_us(landed_ts) / 1000000) AS BIGINT)
                                         * 1000000)) AS interval_start,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM text_lines
)
SELECT interval_start, word, count(*) AS n
FROM (SELECT interval_start, unnest(words) AS word FROM parts)
GROUP BY 1, 2
"""

RECORD_TABLE_INGEST_SQL = f"""
SELECT d.file_name, d.line_no, CAST(timezone('UTC', r.landed_ts) AS DATE) AS landed_day,
       d.age, d.name, d.messages, d.error
FROM ({landing.JSON_DEFAULTS_SQL}) d
JOIN record_lines r USING (file_name, line_no)
WHERE d.reject_reason IS NULL
"""


def live_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions followed in a stream: those that are over, and those open when the input ends."""
    run = work_dir(spark, "live_user_sessions")
    live_sessions.start_live_sessions(_envelopes(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                                      available_now=True).awaitTermination()
    return live_sessions.session_results(spark, f"{run}/out", f"{run}/checkpoint")


def live_conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited to clicks in a stream, whichever of them lands first."""
    run = work_dir(spark, "live_conversion_attribution")
    live_attribution.start_live_attribution(_envelopes(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                                            available_now=True).awaitTermination()
    return live_attribution.credited(spark, f"{run}/out")
