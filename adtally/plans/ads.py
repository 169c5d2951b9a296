"""Named batch queries over the stored ``ad_envelopes`` table.

Each function takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.buckets import utc_day
from adtally.functions.envelope import epoch_millis_ts, header
from adtally.operators import (ads, anomalies, attribution, audience, creative_sets, intervals, journeys, monitor, overlap, redelivery,
                               rollups, totals)
from adtally.session import work_dir
from adtally.sinks import totals_store
from adtally.sources.landing import envelope_stream
from adtally.sources.tables import read_table, table_files
from adtally.streaming.totals_stream import start_totals_stream


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_envelopes")


def _decoded(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    env = _envelopes(spark, data_dir)
    if "event_ts" in keep or "host" in keep:
        env = env.select("*", epoch_millis_ts(header("headers", "timestamp")).alias("event_ts"),
                         header("headers", "host").alias("host"))
    return ads.decode_envelopes(env, *(keep or ("delivery_id", "arrival_ts")))


def envelope_fields(spark, data_dir):
    """Type, collector host, event time and UTF-8 body text of every envelope, before validation."""
    return ads.envelope_fields(_envelopes(spark, data_dir))


def ad_events(spark, data_dir):
    """Each envelope decoded to type, creative id and amount, or the first reason it is rejected."""
    return ads.ad_events(_envelopes(spark, data_dir))


def ad_measures(spark, data_dir):
    """The seven measures of each accepted envelope: one counter set to one, at most one money field."""
    return ads.ad_measures(_envelopes(spark, data_dir))


def ad_rejects(spark, data_dir):
    """Envelopes that cannot be counted, unchanged, with their first reject reason (the quarantine view)."""
    return ads.ad_rejects(_envelopes(spark, data_dir))


def ad_metrics(spark, data_dir):
    """Per creative: the seven measures over the whole table."""
    return ads.ad_metrics(_envelopes(spark, data_dir))


def ad_report_lines(spark, data_dir):
    """Each creative's measures as the one-line text report."""
    return ads.ad_report_lines(_envelopes(spark, data_dir))


def ad_type_counts(spark, data_dir):
    """Accepted envelopes per creative and event type."""
    return ads.ad_type_counts(_envelopes(spark, data_dir))


def ad_batch_audit(spark, data_dir):
    """Per 5-second arrival interval: envelopes arrived, accepted, and rejected for each reason."""
    return monitor.batch_audit(_decoded(spark, data_dir, "arrival_ts"), 5)


def ad_metrics_by_interval(spark, data_dir, seconds: int = 3600):
    """Seven measures per creative and fixed arrival interval (hourly by default)."""
    return rollups.interval_metrics(_decoded(spark, data_dir, "arrival_ts"), seconds)


def ad_metrics_event_time_hourly(spark, data_dir):
    """Seven measures per creative and event-time hour (header time, however late it arrived)."""
    return rollups.event_time_hourly(_decoded(spark, data_dir, "arrival_ts", "event_ts"))


def sliding_ad_metrics(spark, data_dir):
    """Seven measures per creative over one-minute arrival windows sliding every five seconds."""
    return rollups.sliding_metrics(_decoded(spark, data_dir, "arrival_ts"), 60, 5)


def campaign_metrics(spark, data_dir):
    """The seven measures rolled up to the campaign named in each payload."""
    return rollups.campaign_metrics(_decoded(spark, data_dir, "arrival_ts"))


def campaign_daily_spend(spark, data_dir):
    """Per campaign and UTC arrival day: wins, cost, conversions, revenue and margin."""
    return rollups.campaign_daily_spend(_decoded(spark, data_dir, "arrival_ts"))


def creative_rates(spark, data_dir):
    """Per creative: click-through, win and conversion rates and margin from its totals."""
    return rollups.creative_rates(ad_metrics(spark, data_dir))


def creative_daily_deltas(spark, data_dir):
    """Seven measures per creative and UTC arrival day, ready to add into stored totals."""
    return rollups.daily_deltas(_decoded(spark, data_dir, "arrival_ts"))


def top_creatives_by_revenue(spark, data_dir):
    """For each UTC arrival day, the ten creatives with the highest revenue."""
    return rollups.top_by_day(creative_daily_deltas(spark, data_dir), "revenue", 10)


def approx_creative_reach(spark, data_dir):
    """Approximate distinct users per creative (within a few percent)."""
    return audience.creative_reach(_decoded(spark, data_dir, "arrival_ts"))


def approx_price_quantiles(spark, data_dir):
    """Per creative: win count and approximate median and 95th percentile win price."""
    return audience.price_quantiles(_decoded(spark, data_dir, "arrival_ts"))


def creative_funnel(spark, data_dir):
    """Per creative: distinct users with an impression, a click and a conversion."""
    return audience.creative_funnel(_decoded(spark, data_dir, "arrival_ts"))


def heavy_hitter_creatives(spark, data_dir):
    """Creatives carrying at least one percent of accepted traffic, with their share."""
    return audience.heavy_hitters(_decoded(spark, data_dir, "arrival_ts"), 0.01)


def user_sessions(spark, data_dir):
    """Each user's events grouped into sessions split by more than 30 idle minutes."""
    return audience.user_sessions(_decoded(spark, data_dir, "arrival_ts"), 30)


def hourly_type_counts(spark, data_dir):
    """Traffic monitor: envelopes per arrival hour and raw type header, before validation."""
    return monitor.hourly_type_counts(_envelopes(spark, data_dir))


def collector_hourly_counts(spark, data_dir):
    """Per collector host and arrival hour: envelopes received and rejected."""
    return monitor.collector_hourly_counts(_decoded(spark, data_dir, "arrival_ts", "host"))


def envelope_validation_summary(spark, data_dir):
    """Per arrival day: envelopes accepted and rejected for each reason."""
    return monitor.validation_summary(_decoded(spark, data_dir, "arrival_ts"))


def late_envelopes(spark, data_dir):
    """Envelopes that arrived more than an hour after their event time, with the lag."""
    return monitor.late_envelopes(ads.envelope_fields(_envelopes(spark, data_dir)), 3600)


def arrival_lag_quantiles(spark, data_dir):
    """Per event type: approximate median, 90th and 99th percentile arrival lag."""
    return monitor.lag_quantiles(_decoded(spark, data_dir, "arrival_ts", "event_ts"))


def redelivered_envelopes(spark, data_dir):
    """Groups of envelopes delivered more than once, byte for byte the same."""
    return redelivery.redelivered_envelopes(_envelopes(spark, data_dir))


def ad_metrics_dedup(spark, data_dir):
    """Per creative metrics counting each redelivered envelope once."""
    return redelivery.metrics_without_copies(_envelopes(spark, data_dir))


def creative_daily_upsert(spark, data_dir):
    """Stored daily totals after adding this table's daily deltas (exact sums).

    Runs the totals job: the stored totals seed the store, envelopes are read as a
    stream, rejects go to quarantine, each batch's deltas are recorded once (a
    retried batch replaces its own) and compacted into the next totals version.
    """
    run = work_dir(spark, "creative_daily_upsert")
    stored = read_table(spark, data_dir, "creative_daily_totals")
    stream = envelope_stream(spark, *table_files(spark, data_dir, "ad_envelopes"))
    start_totals_stream(spark, stream, f"{run}/totals", f"{run}/quarantine",
                        f"{run}/checkpoint", seed=stored, compact_every=1,
                        available_now=True).awaitTermination()
    return totals_store.current_totals(spark, f"{run}/totals")


def totals_export(spark, data_dir):
    """Insert-or-add statements that export the daily deltas to an SQL table.

    ``adtally.sinks.sql_export.export_deltas`` sends the same rows to a database as
    parameterised statements, exactly once per batch even when tasks are retried.
    """
    deltas = rollups.daily_deltas(_decoded(spark, data_dir, "arrival_ts"), exact=True)
    return totals.upsert_statements(deltas)


# Oracle SQL for DuckDB over the tables registered as views.  These cover queries
# that need no JSON decoding, so DuckDB's own JSON dialect cannot differ.
STREAM_BATCH_COUNTS_SQL = """
SELECT timezone('UTC', make_timestamp(CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT)
                                       * 5000000)) AS interval_start,
       count(*) AS n
FROM ad_envelopes
GROUP BY 1
"""

HOURLY_TYPE_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', arrival_ts))) AS hour_start,
       map_extract(headers, 'type')[1] AS type,
       count(*) AS n
FROM ad_envelopes
GROUP BY 1, 2
"""

REDELIVERED_ENVELOPES_SQL = """
SELECT min(delivery_id) AS first_delivery_id, count(*) AS copies,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM ad_envelopes
GROUP BY list_sort(map_entries(headers)), body
HAVING count(*) > 1
"""


def creative_anomalies(spark, data_dir):
    """Creative hours whose clicks, wins or spend depart from the last day's baseline."""
    return anomalies.creative_anomalies(_decoded(spark, data_dir, "arrival_ts"), 24, 3.0)

ENVELOPE_FIELDS_SQL = """
SELECT delivery_id, arrival_ts,
       map_extract(headers, 'type')[1] AS type,
       map_extract(headers, 'host')[1] AS host,
       CASE WHEN regexp_full_match(map_extract(headers, 'timestamp')[1], '[+-]?[0-9]+')
            THEN timezone('UTC', try(make_timestamp(
                   TRY_CAST(map_extract(headers, 'timestamp')[1] AS BIGINT) * 1000)))
       END AS event_ts,
       try(decode(body)) AS body_text
FROM ad_envelopes
"""

LATE_ENVELOPES_SQL = f"""
SELECT delivery_id, arrival_ts, event_ts,
       CAST(epoch_us(arrival_ts) - epoch_us(event_ts) AS DOUBLE) / 1000000 AS lag_seconds
FROM ({ENVELOPE_FIELDS_SQL}) f
WHERE event_ts IS NOT NULL AND epoch_us(arrival_ts) - epoch_us(event_ts) > 3600000000
"""


def collector_reject_reasons(spark, data_dir):
    """Per collector host and reject reason (null for accepted): envelope counts."""
    return monitor.collector_reject_reasons(_decoded(spark, data_dir, "arrival_ts", "host"))


def creative_activity_span(spark, data_dir):
    """Per creative: first and last accepted arrival, active days and envelopes."""
    return audience.creative_activity_span(_decoded(spark, data_dir, "arrival_ts"))


def _fingerprinted(spark, data_dir, *keep: str) -> DataFrame:
    """Decoded envelopes with the fingerprint that redelivered copies share."""
    env = redelivery.fingerprint(_envelopes(spark, data_dir)) \
        .withColumn("event_ts", epoch_millis_ts(header("headers", "timestamp")))
    return ads.decode_envelopes(env, "fp1", "fp2", *keep)


def campaign_frequency(spark, data_dir):
    """Per campaign: how many users saw its ads once, twice and so on."""
    return audience.campaign_frequency(_fingerprinted(spark, data_dir))


def campaign_overlap(spark, data_dir):
    """Approximately how many users each two campaigns share, from stored daily sketches."""
    folder = f"{work_dir(spark, 'campaign_overlap')}/audiences"
    overlap.daily_audiences(_decoded(spark, data_dir, "arrival_ts")).write.parquet(folder)
    return overlap.campaign_overlap(spark.read.parquet(folder))


def spend_rollup(spark, data_dir):
    """Spend in total, per collector host, campaign, creative and day."""
    return rollups.spend_rollup(_decoded(spark, data_dir, "arrival_ts", "host"))


def user_retention(spark, data_dir):
    """How many users first seen on a day are seen again later."""
    return audience.user_retention(_decoded(spark, data_dir, "arrival_ts"))


def conversion_attribution(spark, data_dir):
    """Each conversion with the user's latest click on the same creative within seven days."""
    return attribution.conversion_attribution(_fingerprinted(spark, data_dir, "delivery_id", "event_ts"), 7)


def journey_credit(spark, data_dir):
    """Conversions shared out among all campaigns that users met before them."""
    return journeys.journey_credit(_fingerprinted(spark, data_dir, "delivery_id", "event_ts"))


def frequent_creative_sets(spark, data_dir):
    """Sets of creatives that at least 2 % of all users have seen completely."""
    return creative_sets.frequent_creative_sets(_decoded(spark, data_dir, "arrival_ts"), 0.02)


def creative_rate_intervals(spark, data_dir):
    """95 % intervals of each creative's click-through, win and conversion rates."""
    return intervals.rate_intervals(ad_metrics(spark, data_dir))


def creative_daily_totals_compacted(spark, data_dir):
    """Stored daily totals after adding the totals stream's pending batches, each once."""
    return totals.add_batches(*(read_table(spark, data_dir, name) for name in (
        "creative_daily_totals", "totals_deltas", "applied_batches")))


def creative_daily_totals_backfill(spark, data_dir):
    """Stored daily totals with every day that has raw envelopes recomputed from them."""
    days = _envelopes(spark, data_dir).select(utc_day("arrival_ts").alias("day"))
    return totals.replace_days(read_table(spark, data_dir, "creative_daily_totals"), creative_daily_deltas(spark, data_dir), days)
