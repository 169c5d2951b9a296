"""adtally: ad-event and landed-file analytics on Spark.

The library decodes advertising envelopes (impressions, clicks, bids, wins and
conversions) into per-creative counts, cost and revenue, counts JSON records by a
chosen field, and counts words in landed text.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same
code serves a stored table and a Structured Streaming micro-batch.

Layout:

* ``functions``  column expressions (header lookup, JSON decoding, amounts, tokens,
  Java-style number text, time buckets)
* ``operators``  DataFrame transformations (decode, measure, aggregate, dedup, ...)
* ``sources``    table and landing-folder readers, batch and streaming
* ``sinks``      idempotent per-batch writers, quarantine, console preview, SQL export
* ``streaming``  end-to-end stream jobs with checkpoints
* ``plans``      named queries over a folder of tables, ready to run
"""

from adtally.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
