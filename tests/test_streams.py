"""Stream jobs over staged landing folders: batch independence, restart, retry,
quarantine, deduplication, ingest replays and watermarks."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from conftest import envelopes_df
from pyspark.sql import functions as F

from adtally.operators import ads, rollups
from adtally.sinks.batch_output import first_start
from adtally.sources.landing import envelope_stream, text_file_stream
from adtally.sources.tables import read_table
from adtally.streaming import ad_stream, dedup, event_time, file_streams, ingest

UTC = dt.timezone.utc


def _stage_envelopes(folder: str, landing: str, parts: int) -> list[str]:
    """Split the envelope table into ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(folder, "ad_envelopes.parquet"))
    table = table.take(pc.sort_indices(table, [("arrival_ts", "ascending"),
                                               ("delivery_id", "ascending")]))
    os.makedirs(landing, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    names = []
    for k in range(parts):
        name = os.path.join(landing, f"envelopes-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), name)
        names.append(name)
    return names


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _silent(_line):
    return None


@pytest.fixture(scope="module")
def staged(tmp_path_factory, sf001):
    base = str(tmp_path_factory.mktemp("landing"))
    all_dir = os.path.join(base, "all")
    _stage_envelopes(sf001, all_dir, 3)
    return base, all_dir


def test_stream_equals_table_whatever_the_batches(spark, sf001, staged, tmp_path):
    base, landing = staged
    q = ad_stream.start_ad_metrics_stream(spark, landing, str(tmp_path / "out"),
                                          str(tmp_path / "ck"), 5, max_files_per_trigger=1,
                                          available_now=True, printer=_silent)
    q.awaitTermination()
    deltas = ad_stream.interval_deltas(spark, str(tmp_path / "out"))
    assert sorted(r.batch_id for r in deltas.select("batch_id").distinct().collect()) == [0, 1, 2]
    got = ad_stream.interval_results(spark, str(tmp_path / "out"))
    env = read_table(spark, sf001, "ad_envelopes")
    exp = rollups.interval_metrics(ads.decode_envelopes(env), 5)
    assert _rows(got) == _rows(exp.select(*got.columns))
    quarantine = ad_stream.quarantined(spark, str(tmp_path / "out")).drop("batch_id")
    assert sorted(r.delivery_id for r in quarantine.collect()) == \
        sorted(r.delivery_id for r in ads.ad_rejects(env).collect())


def test_restart_reads_only_new_files(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    names = _stage_envelopes(sf001, str(tmp_path / "staging"), 3)
    os.makedirs(landing)
    for name in names[:2]:
        shutil.copy(name, landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    lines = []
    ad_stream.start_ad_metrics_stream(spark, landing, out, ck, 5, max_files_per_trigger=1,
                                      available_now=True, printer=lines.append).awaitTermination()
    assert any("CloudObject{" in line for line in lines)
    assert any(" envelopes, " in line and " rejected" in line for line in lines)
    first = _rows(ad_stream.interval_deltas(spark, out))
    shutil.copy(names[2], landing)
    ad_stream.start_ad_metrics_stream(spark, landing, out, ck, 5, max_files_per_trigger=1,
                                      available_now=True, printer=_silent).awaitTermination()
    deltas = ad_stream.interval_deltas(spark, out)
    assert sorted(r.batch_id for r in deltas.select("batch_id").distinct().collect()) == [0, 1, 2]
    assert set(first) <= set(_rows(deltas))
    env = read_table(spark, sf001, "ad_envelopes")
    exp = rollups.interval_metrics(ads.decode_envelopes(env), 5)
    got = ad_stream.interval_results(spark, out)
    assert _rows(got) == _rows(exp.select(*got.columns))


def test_retried_batch_is_not_added_twice(spark, sf001, tmp_path):
    env = read_table(spark, sf001, "ad_envelopes").limit(500)
    out = str(tmp_path / "out")
    for _ in range(2):
        ad_stream.process_envelope_batch(env, 7, out, 5, preview_rows=0)
    once = rollups.interval_metrics(ads.decode_envelopes(env), 5)
    got = ad_stream.interval_results(spark, out)
    assert _rows(got) == _rows(once.select(*got.columns))


def test_strict_stream_fails_on_reject(spark, sf001, tmp_path):
    env = read_table(spark, sf001, "ad_envelopes")
    with pytest.raises(Exception):
        ad_stream.process_envelope_batch(env, 0, str(tmp_path / "out"), 5, preview_rows=0,
                                         strict=True)


def _first_copies(spark, envelopes):
    """The earliest of each group of equal envelopes, by brute force."""
    first = {}
    for r in sorted(envelopes.collect(), key=lambda r: (r.arrival_ts, r.delivery_id)):
        first.setdefault((tuple(sorted(r.headers.items())), bytes(r.body)), r.delivery_id)
    ids = spark.createDataFrame([(i,) for i in first.values()], "delivery_id long")
    return envelopes.join(ids, "delivery_id", "left_semi")


def test_one_landed_file_is_decoded_by_several_tasks(spark, tmp_path):
    # Envelopes made up for the test: none has a valid type, so each is written by the task that decoded it.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, at, {"type": "NONE"}, b"{}") for k in range(400)]
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    envelopes_df(spark, rows).coalesce(1).write.parquet(landing)
    ad_stream.start_ad_metrics_stream(spark, landing, out, str(tmp_path / "ck"), 5, max_files_per_trigger=1,
                                      available_now=True, preview_rows=0).awaitTermination()
    tasks = ad_stream.quarantined(spark, out).groupBy(F.input_file_name()).count().collect()
    assert sum(t["count"] for t in tasks) == 400
    assert len(tasks) >= min(4, spark.sparkContext.defaultParallelism)


def test_dedup_stream_matches_batch_dedup(spark, sf001, staged, tmp_path):
    base, landing = staged
    dedup.start_dedup_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), 5,
                             available_now=True).awaitTermination()
    got = dedup.dedup_results(spark, str(tmp_path / "out"))
    env = read_table(spark, sf001, "ad_envelopes")
    exp = rollups.interval_metrics(ads.decode_envelopes(_first_copies(spark, env)), 5)
    assert _rows(got) == _rows(exp.select(*got.columns))


def _write_text_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 3600
    for k, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (base + 10 * k, base + 10 * k))


def test_word_count_stream_from_text_files(spark, tmp_path):
    folder = str(tmp_path / "text")
    # Made-up landed text files.
    _write_text_files(folder, [("a.txt", ["a b a", "", "x  y"]), ("b.txt", ["a\tb", "b "])])
    stream = text_file_stream(spark, folder)
    file_streams.start_word_count_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"),
                                         1, available_now=True, printer=_silent).awaitTermination()
    got = file_streams.count_results(spark, str(tmp_path / "out"), "word")
    totals = {r.word: r.n for r in got.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"a": 2, "b": 2, "": 2, "x": 1, "y": 1, "a\tb": 1}
    assert got.select("interval_start").distinct().count() == 2


def test_json_stream_with_quarantine(spark, sf001, tmp_path):
    folder = str(tmp_path / "records")
    # Made-up landed record files, one broken line among them.
    _write_text_files(folder, [("r1.json", ['{"error":"true"}', '{}', '{"error":null}']),
                               ("r2.json", ['{"error":true}', 'not json'])])
    stream = text_file_stream(spark, folder)
    file_streams.start_json_field_count_stream(
        stream, str(tmp_path / "out"), str(tmp_path / "ck"), 1, available_now=True,
        printer=_silent).awaitTermination()
    got = file_streams.count_results(spark, str(tmp_path / "out"), "error")
    totals = {r.error: r.n for r in got.groupBy("error").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"true": 2, "": 1, None: 1}
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert [r.value for r in q.collect()] == ["not json"]


def test_event_ingest_replay_adds_nothing(spark, sf001, staged, tmp_path):
    base, landing = staged
    replay = str(tmp_path / "landing")
    shutil.copytree(landing, replay)
    table, quarantine, ck = (str(tmp_path / n) for n in ("events", "quarantine", "ck"))
    stream = envelope_stream(spark, replay, max_files_per_trigger=1)
    ingest.start_event_ingest(stream, table, quarantine, ck, available_now=True).awaitTermination()
    first = ingest.read_ingested(spark, table, ingest.EVENTS).count()
    # The same file lands again under a new name: no row may be added twice.
    shutil.copy(os.path.join(replay, "envelopes-000.parquet"),
                os.path.join(replay, "envelopes-000-copy.parquet"))
    stream = envelope_stream(spark, replay, max_files_per_trigger=1)
    ingest.start_event_ingest(stream, table, quarantine, ck, available_now=True).awaitTermination()
    events = ingest.read_ingested(spark, table, ingest.EVENTS)
    env = read_table(spark, sf001, "ad_envelopes")
    assert events.count() == first == ads.ad_measures(env).count()
    assert events.select("delivery_id").distinct().count() == first


def test_watermark_drops_late_envelopes(spark, tmp_path):
    from adtally.schemas import ENVELOPE
    landing = str(tmp_path / "landing")
    os.makedirs(landing)

    def land(name, items):
        rows = [(i, dt.datetime(2024, 1, 1, 12, tzinfo=UTC), {"type": "CLICK", "timestamp": str(ms)},
                 b'{"params":{"ccrid":"c"}}') for i, ms in items]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(landing, name))

    hour = 3_600_000
    base = 1_704_067_200_000  # 2024-01-01 00:00 UTC
    # Late events are filtered with the watermark of the batch before, so the late
    # envelope lands two batches after the one that moves the watermark.
    land("b0", [(1, base), (2, base + 10 * hour)])
    land("b1", [(3, base + 10 * hour + 30_000)])
    land("b2", [(4, base + 60_000), (5, base + 10 * hour + 60_000)])
    stream = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", "1").parquet(landing)
    event_time.start_watermarked_metrics(stream, str(tmp_path / "out"), str(tmp_path / "ck"),
                                         "5 minutes", "1 hour", available_now=True
                                         ).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    first = got.where(F.col("window_start") == F.lit("2024-01-01 00:00:00").cast("timestamp"))
    # The envelope 1 min into the first window arrived after the watermark passed it.
    assert [r.click for r in first.collect()] == [1]


def test_compaction_keeps_results(spark, sf001, staged, tmp_path):
    base, landing = staged
    out = str(tmp_path / "out")
    ad_stream.start_ad_metrics_stream(spark, landing, out, str(tmp_path / "ck"), 5,
                                      max_files_per_trigger=1, available_now=True,
                                      printer=_silent, compact_every=2).awaitTermination()
    # Batches 0 and 1 were folded into version 0; batch 2 is still pending.
    assert ad_stream.compact_intervals(spark, out) == 1
    assert ad_stream.compact_intervals(spark, out) == 1
    env = read_table(spark, sf001, "ad_envelopes")
    exp = rollups.interval_metrics(ads.decode_envelopes(env), 5)
    got = ad_stream.interval_results(spark, out)
    assert _rows(got) == _rows(exp.select(*got.columns))


def test_text_stream_from_file_uri_and_since(spark, tmp_path):
    folder = str(tmp_path / "text")
    # Made-up landed text files; the first is older than the stream's start.
    _write_text_files(folder, [("old.txt", ["x x"]), ("new.txt", ["y"])])
    old = os.path.join(folder, "old.txt")
    os.utime(old, (1_000_000_000, 1_000_000_000))
    since = dt.datetime(2020, 1, 1, tzinfo=UTC)
    stream = text_file_stream(spark, "file://" + folder, since=since)
    file_streams.start_word_count_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"),
                                         1, available_now=True, printer=_silent).awaitTermination()
    got = file_streams.count_results(spark, str(tmp_path / "out"), "word")
    assert {r.word: r.n for r in got.collect()} == {"y": 1}


@pytest.fixture(scope="module")
def stream_rows(spark, sf001):
    from adtally.plans import streams
    return streams.ad_metrics_stream(spark, sf001).collect()


def test_batch_preview_laws(spark, sf001, stream_rows):
    from adtally.functions.javafmt import report_line
    from adtally.plans import streams
    preview = streams.batch_preview(spark, sf001).collect()
    stream = spark.createDataFrame(stream_rows)
    valid = {(r.interval_start, r.line) for r in
             stream.select("interval_start", report_line(F.col("ccrid")).alias("line")).collect()}
    sizes, got = {}, {}
    for r in stream_rows:
        sizes[r.interval_start] = sizes.get(r.interval_start, 0) + 1
    for r in preview:
        assert (r.interval_start, r.line) in valid
        got.setdefault(r.interval_start, []).append(r.line)
    assert set(got) == set(sizes)
    for k, n in sizes.items():
        assert len(got[k]) == min(10, n) == len(set(got[k]))


def test_dedup_stream_sums_to_dedup_metrics(spark, sf001):
    from adtally.plans import ads as ad_plans
    from adtally.plans import streams
    per_interval = streams.ad_metrics_stream_dedup(spark, sf001)
    summed = per_interval.groupBy("ccrid").agg(
        *[F.sum(c).alias(c) for c in ("click", "impression", "win", "bid", "conversion")])
    got = {r.ccrid: tuple(r)[1:] for r in summed.collect()}
    exp = {r.ccrid: (r.click, r.impression, r.win, r.bid, r.conversion)
           for r in ad_plans.ad_metrics_dedup(spark, sf001).collect()}
    assert got == exp


def test_record_ingest_rerun_without_checkpoint_adds_nothing(spark, tmp_path):
    folder = str(tmp_path / "records")
    # Made-up landed record files, one broken line among them.
    _write_text_files(folder, [("r1.json", ['{"error":"true"}', '{"age":41}']),
                               ("r2.json", ['{"name":"x"}', 'oops'])])
    table, quarantine = str(tmp_path / "records_table"), str(tmp_path / "q")
    for ck in ("ck1", "ck2"):  # the second run has lost the first run's checkpoint
        ingest.start_record_ingest(text_file_stream(spark, folder), table, quarantine,
                                   str(tmp_path / ck), available_now=True).awaitTermination()
    rows = ingest.read_ingested(spark, table, ingest.RECORDS)
    keys = sorted((os.path.basename(r.file_name), r.line_no) for r in rows.collect())
    assert keys == [("r1.json", 1), ("r1.json", 2), ("r2.json", 1)]


def test_strict_record_ingest_names_the_bad_line(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_text_files(folder, [("r1.json", ['{"error":"true"}', 'oops'])])  # made-up lines, one of them broken
    table = str(tmp_path / "records_table")
    query = ingest.start_record_ingest(text_file_stream(spark, folder), table, str(tmp_path / "q"),
                                       str(tmp_path / "ck"), available_now=True, strict=True)
    with pytest.raises(Exception, match=r"undecodable record in .*r1\.json line 2"):
        query.awaitTermination()
    assert not os.path.exists(table)


def test_restarts_keep_the_first_start_time(spark, tmp_path):
    assert first_start(spark, str(tmp_path / "a"), "2024-01-16 00:00:00") == "2024-01-16 00:00:00"
    assert first_start(spark, str(tmp_path / "a"), None) == "2024-01-16 00:00:00"
    assert first_start(spark, str(tmp_path / "b"), None) is None
    assert first_start(spark, str(tmp_path / "b"), "2024-01-16 00:00:00") is None


def test_number_lines_across_splits(tmp_path):
    from pyspark.sql import SparkSession
    from adtally.sources.landing import number_lines
    spark = SparkSession.getActiveSession()
    folder = str(tmp_path / "t")
    # Made-up text files; the first is long enough to be cut into many splits.
    long_lines = [f"line {i:03d} " + "x" * (i % 37) for i in range(300)] + ["", "last"]
    _write_text_files(folder, [("a.txt", long_lines), ("b.txt", ["one", "", "three"])])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        raw = spark.read.text(folder).select(
            F.col("_metadata.file_name").alias("file_name"), "value",
            F.col("_metadata.file_block_start").alias("_block_start"))
        assert raw.rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.value for r in number_lines(raw).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    exp = {("a.txt", i + 1): v for i, v in enumerate(long_lines)}
    exp.update({("b.txt", i + 1): v for i, v in enumerate(["one", "", "three"])})
    assert got == exp


def test_command_line_json_counts(spark, tmp_path):
    from adtally.__main__ import main
    folder = str(tmp_path / "records")
    # Made-up landed record files.
    _write_text_files(folder, [("r1.json", ['{"error":"true"}', '{}']),
                               ("r2.json", ['{"error":"true"}'])])
    main(["json-counts", "--input", folder, "--output", str(tmp_path / "out"),
          "--checkpoint", str(tmp_path / "ck"), "--available-now"])
    got = file_streams.count_results(spark, str(tmp_path / "out"), "error")
    totals = {r.error: r.n for r in got.groupBy("error").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"true": 2, "": 1}


def test_running_totals_stream_keeps_state_across_batches(spark, sf001, staged, tmp_path):
    from adtally.streaming import running_totals as rt
    base, landing = staged
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = envelope_stream(spark, landing, max_files_per_trigger=1)
    rt.start_running_totals_stream(stream, out, ck, 5, available_now=True).awaitTermination()
    assert os.path.isdir(os.path.join(ck, "state"))
    got = rt.running_results(spark, out)
    env = read_table(spark, sf001, "ad_envelopes")
    exp = rollups.running_totals(rollups.interval_metrics(ads.decode_envelopes(env), 5))
    assert _rows(got) == _rows(exp.select(*got.columns))


def test_running_totals_query_ends_at_metrics(spark, sf001):
    from adtally.plans import ads as ad_plans
    from adtally.plans import streams
    run = streams.running_creative_totals(spark, sf001)
    last = run.groupBy("ccrid").agg(F.max_by(F.struct(*run.columns[2:]), "interval_start")
                                    .alias("m"))
    got = {r.ccrid: tuple(r.m) for r in last.collect()}
    exp = {r.ccrid: tuple(r)[1:] for r in ad_plans.ad_metrics(spark, sf001).collect()}
    assert got == exp


def test_word_count_stream_compaction(spark, tmp_path):
    folder = str(tmp_path / "text")
    # Made-up landed text files, one per micro-batch.
    _write_text_files(folder, [("a.txt", ["a b"]), ("b.txt", ["b c"]), ("c.txt", ["c"])])
    out = str(tmp_path / "out")
    stream = text_file_stream(spark, folder, max_files_per_trigger=1)
    file_streams.start_word_count_stream(stream, out, str(tmp_path / "ck"), 1,
                                         available_now=True, printer=_silent,
                                         compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(out, "counts", "base", "version=0"))
    got = file_streams.count_results(spark, out, "word")
    totals = {r.word: r.n for r in got.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"a": 1, "b": 2, "c": 2}


@pytest.fixture(scope="module")
def part_files(tmp_path_factory, sf001):
    """The landed tables as folders of part files."""
    base = tmp_path_factory.mktemp("parts")
    for name in ("ad_envelopes", "record_lines", "text_lines", "creative_daily_totals"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        os.makedirs(base / f"{name}.parquet")
        step = -(-table.num_rows // 3)
        for k in range(3):
            pq.write_table(table.slice(k * step, step), base / f"{name}.parquet" / f"part-{k}.parquet")
    return str(base)


@pytest.mark.parametrize("name", ["ad_metrics_stream", "running_creative_totals", "stream_batch_counts",
                                  "ad_metrics_stream_dedup", "json_field_count_stream", "word_count_stream",
                                  "ad_event_table_ingest", "record_table_ingest", "ad_metrics_watermarked",
                                  "creative_daily_upsert"])
def test_folder_of_part_files_gives_the_same_rows(spark, sf001, part_files, name):
    from adtally.plans import ads as ad_plans
    from adtally.plans import streams
    query = getattr(streams, name, None) or getattr(ad_plans, name)
    one, many = query(spark, sf001), query(spark, part_files)
    if name == "creative_daily_upsert":
        one, many = one.drop("updated_ts"), many.drop("updated_ts")
    assert _rows(one) == _rows(many) and one.count() > 0


@pytest.mark.parametrize("compact_every", [0, 1])
def test_new_checkpoint_keeps_earlier_results(spark, sf001, tmp_path, compact_every):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = _stage_envelopes(sf001, str(tmp_path / "staging"), 2)
    for k, name in enumerate(names):
        os.makedirs(f"{landing}{k}")
        shutil.copy(name, f"{landing}{k}")
        ad_stream.start_ad_metrics_stream(spark, f"{landing}{k}", out, str(tmp_path / f"ck{k}"), 5, available_now=True,
                                          preview_rows=0, compact_every=compact_every).awaitTermination()
    exp = rollups.interval_metrics(ads.decode_envelopes(read_table(spark, sf001, "ad_envelopes")), 5)
    got = ad_stream.interval_results(spark, out)
    assert _rows(got) == _rows(exp.select(*got.columns))


def test_compacted_deltas_are_not_read_again(spark, sf001, staged, tmp_path):
    out = str(tmp_path / "out")
    ad_stream.start_ad_metrics_stream(spark, staged[1], out, str(tmp_path / "ck"), 5, max_files_per_trigger=1,
                                      available_now=True, preview_rows=0, compact_every=2).awaitTermination()
    plan = ad_stream.interval_results(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert any("batch_id" in part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:])


def test_results_do_not_depend_on_landing_order(spark, sf001, tmp_path):
    from adtally.streaming import running_totals
    landing = str(tmp_path / "landing")
    names = _stage_envelopes(sf001, landing, 3)
    for k, name in enumerate(names):       # the newest arrivals land first
        os.utime(name, (time.time() - 100 * (k + 1),) * 2)
    env = read_table(spark, sf001, "ad_envelopes")
    running_totals.start_running_totals_stream(
        envelope_stream(spark, landing, max_files_per_trigger=1), str(tmp_path / "run"), str(tmp_path / "ck1"), 5,
        available_now=True).awaitTermination()
    got = running_totals.running_results(spark, str(tmp_path / "run"))
    exp = rollups.running_totals(rollups.interval_metrics(ads.decode_envelopes(env), 5))
    assert _rows(got) == _rows(exp.select(*got.columns))
    dedup.start_dedup_stream(spark, landing, str(tmp_path / "dedup"), str(tmp_path / "ck2"), 5, max_files_per_trigger=1,
                             available_now=True, compact_every=2).awaitTermination()
    got = dedup.dedup_results(spark, str(tmp_path / "dedup"))
    exp = rollups.interval_metrics(ads.decode_envelopes(_first_copies(spark, env)), 5)
    assert _rows(got) == _rows(exp.select(*got.columns))
