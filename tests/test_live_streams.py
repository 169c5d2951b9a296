"""Live sessions and live attribution against the same reports over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.functions.envelope import epoch_millis_ts, header
from adtally.operators import ads, attribution
from adtally.operators.redelivery import fingerprint
from adtally.sources.landing import envelope_stream
from adtally.sources.tables import read_table
from adtally.streaming import live_attribution, live_sessions


@pytest.fixture
def landing(sf001, tmp_path):
    """Stages the table in four files, in order of arrival; returns the folder and a function that lands the next ones."""
    rows = pq.read_table(os.path.join(sf001, "ad_envelopes.parquet")).sort_by("arrival_ts")
    folder, size = tmp_path / "landing", -(-rows.num_rows // 4)
    folder.mkdir()
    left = list(range(4))

    def land(files):
        for _ in range(files):
            k = left.pop(0)
            pq.write_table(rows.slice(k * size, size), folder / f"{k}.parquet")
    return str(folder), land


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sessions_touch_at_exactly_the_gap(spark, tmp_path):
    from pyspark.sql.types import StructType
    from adtally.schemas import ENVELOPE
    # Made-up clicks of one user: the second comes exactly 30 minutes after the first, the third a microsecond later than that.
    times = [0, 1_800_000_000, 3_600_000_001]
    made = spark.createDataFrame([(k, t) for k, t in enumerate(times)], "delivery_id long, t long").select(
        "delivery_id", F.timestamp_micros("t").alias("arrival_ts"), F.create_map(F.lit("type"), F.lit("CLICK")).alias("headers"),
        F.lit('{"params":{"uuid":"u","ccrid":"c"}}').cast("binary").alias("body"))
    made.select(*StructType(ENVELOPE).names).write.parquet(str(tmp_path / "in"))
    live_sessions.start_live_sessions(envelope_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "ck"),
                                      available_now=True).awaitTermination()
    found = live_sessions.session_results(spark, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r.events for r in found.collect()) == [1, 2]


def test_credits_across_batches_and_a_restart(spark, sf001, landing, tmp_path):
    folder, land = landing
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    settled = []
    for files in (2, 2):
        land(files)
        live_attribution.start_live_attribution(envelope_stream(spark, folder, max_files_per_trigger=1), out, checkpoint,
                                                available_now=True, compact_every=2).awaitTermination()
        settled.append(rows(live_attribution.credited(spark, out, settled_only=True)))
    table = fingerprint(read_table(spark, sf001, "ad_envelopes")).withColumn("event_ts", epoch_millis_ts(header("headers", "timestamp")))
    late = F.col("arrival_ts") > F.col("event_ts") + F.expr("INTERVAL 3 DAYS")
    in_time = table.where(~F.coalesce(late, F.lit(False)))
    expected = rows(attribution.conversion_attribution(ads.decode_envelopes(in_time, "fp1", "fp2", "event_ts", "delivery_id")))
    found = rows(live_attribution.credited(spark, out))
    assert found == expected and any(row[4] is not None for row in found)
    assert 0 < len(settled[0]) < len(settled[1]) < len(expected)
    assert set(settled[0]) < set(settled[1]) < set(found)
