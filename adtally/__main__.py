"""Command-line entry points for the stream jobs.

    python -m adtally ad-metrics    --input IN --output OUT --checkpoint CK [--interval 5]
    python -m adtally json-counts   --input IN --output OUT --checkpoint CK [--interval 1]
    python -m adtally word-counts   --input IN --output OUT --checkpoint CK [--interval 1]
    python -m adtally ad-dedup      --input IN --output OUT --checkpoint CK [--interval 5]
    python -m adtally ingest-events --input IN --output OUT --checkpoint CK
    python -m adtally ingest-records --input IN --output OUT --checkpoint CK [--strict]
    python -m adtally totals        --input IN --output OUT --checkpoint CK [--stored TABLE]

On a cluster, submit this file with the package on the Python path, e.g.
``spark-submit --py-files adtally.zip adtally/__main__.py ad-metrics ...``; locally
add ``--master local[*]``.  ``--input`` is a landing folder, local or on a
distributed filesystem.  Each job runs until stopped, or with ``--available-now``
drains what has landed and exits.
"""

from __future__ import annotations

import argparse

from adtally.session import build_session
from adtally.sinks.batch_output import first_start
from adtally.sources.landing import envelope_stream, text_file_stream
from adtally.streaming import ad_stream, dedup, file_streams, ingest, live_attribution, live_sessions
from adtally.streaming.totals_stream import start_totals_stream

TOTALS = ("ccrid STRING, day DATE, click BIGINT, impression BIGINT, win BIGINT, bid BIGINT, conversion BIGINT, "
          "cost DOUBLE, revenue DOUBLE, updated_ts TIMESTAMP")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["ad-metrics", "json-counts", "word-counts", "ad-dedup",
                                        "ingest-events", "ingest-records", "totals", "sessions", "attribution"])
    parser.add_argument("--input", required=True, help="landing folder")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder")
    parser.add_argument("--interval", type=int, default=None, help="batch interval, seconds")
    parser.add_argument("--glob", default=None, help="only files matching this pattern")
    parser.add_argument("--field", default="error", help="record field to count")
    parser.add_argument("--strict", action="store_true",
                        help="fail on the first reject (ad-metrics, json-counts and ingest-records)")
    parser.add_argument("--since", default=None,
                        help="skip files that landed before this UTC time, as 2024-01-16 00:00:00; "
                             "restarts from the same checkpoint keep the first run's time")
    parser.add_argument("--max-files", type=int, default=1000,
                        help="most files of one micro-batch, so that a backlog is worked off in steps")
    parser.add_argument("--stored", default=None, help="totals: existing daily totals to start from")
    parser.add_argument("--available-now", action="store_true",
                        help="process what has landed, then stop")
    parser.add_argument("--master", default=None, help="Spark master (outside spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"adtally-{args.job}")
    args.since = first_start(spark, args.checkpoint, args.since)
    if args.job == "ad-metrics":
        query = ad_stream.start_ad_metrics_stream(
            spark, args.input, args.output, args.checkpoint, args.interval or 5, glob=args.glob,
            available_now=args.available_now, strict=args.strict,
            max_files_per_trigger=args.max_files, since=args.since)
    elif args.job == "ad-dedup":
        query = dedup.start_dedup_stream(spark, args.input, args.output, args.checkpoint,
                                         args.interval or 5, glob=args.glob,
                                         available_now=args.available_now,
                                         max_files_per_trigger=args.max_files, since=args.since)
    elif args.job == "ingest-events":
        query = ingest.start_event_ingest(
            envelope_stream(spark, args.input, args.glob, args.max_files, args.since), f"{args.output}/events",
            f"{args.output}/quarantine", args.checkpoint, available_now=args.available_now,
            interval_seconds=args.interval or 5)
    elif args.job in ("sessions", "attribution"):
        start = live_sessions.start_live_sessions if args.job == "sessions" else live_attribution.start_live_attribution
        query = start(envelope_stream(spark, args.input, args.glob, args.max_files, args.since), args.output, args.checkpoint,
                      available_now=args.available_now, interval_seconds=args.interval or 5)
    elif args.job == "totals":
        stored = spark.read.parquet(args.stored) if args.stored else spark.createDataFrame([], TOTALS)
        query = start_totals_stream(
            spark, envelope_stream(spark, args.input, args.glob, args.max_files, args.since), f"{args.output}/totals",
            f"{args.output}/quarantine", args.checkpoint, seed=stored, available_now=args.available_now,
            interval_seconds=args.interval or 5)
    else:
        lines = text_file_stream(spark, args.input, args.glob, args.max_files, since=args.since)
        if args.job == "json-counts":
            query = file_streams.start_json_field_count_stream(
                lines, args.output, args.checkpoint, args.interval or 1, args.field,
                available_now=args.available_now, strict=args.strict)
        elif args.job == "ingest-records":
            query = ingest.start_record_ingest(
                lines, f"{args.output}/records", f"{args.output}/quarantine", args.checkpoint,
                available_now=args.available_now, interval_seconds=args.interval or 1, strict=args.strict)
        else:
            query = file_streams.start_word_count_stream(
                lines, args.output, args.checkpoint, args.interval or 1,
                available_now=args.available_now)
    query.awaitTermination()


if __name__ == "__main__":
    main()
