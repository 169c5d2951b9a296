"""Redelivered envelopes: copies with the same headers and the same body bytes.

Header entries compare as a set (entry order never matters).  Finding copies is a
two-step plan so the wide shuffle carries 16-byte fingerprints, not bodies:

1. Every envelope gets a 128-bit fingerprint (two independent 64-bit hashes of
   the sorted headers and the body).  A grouped count by fingerprint finds the
   candidates, with map-side partial counts.
2. Only candidate envelopes (a semi-join on the fingerprint) are grouped by their
   full headers and body, so the result is exact even if two different envelopes
   ever shared a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators import ads


def sorted_headers(headers: Column | str = "headers") -> Column:
    """Header entries as an array sorted by key then value: order-free and groupable."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.array_sort(F.map_entries(h))


def fingerprint(df: DataFrame) -> DataFrame:
    """Add ``fp1``/``fp2``: two independent 64-bit hashes of headers and body."""
    entries = sorted_headers()
    return df.select("*", F.xxhash64(entries, F.col("body")).alias("fp1"),
                     F.xxhash64(F.lit("second-hash"), entries, F.col("body"),
                                F.lit(0x5bd1e995)).alias("fp2"))


def redelivered_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per group of copies: first delivery, count and arrival span."""
    candidates = _candidates(envelopes)
    return (candidates.groupBy("fp1", "fp2", sorted_headers().alias("_h"),
                               F.col("body").alias("_b"))
            .agg(F.min("delivery_id").alias("first_delivery_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts"))
            .where(F.col("copies") > 1).drop("fp1", "fp2", "_h", "_b"))


def _candidates(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose fingerprint occurs more than once (a small share of all)."""
    fp = fingerprint(envelopes.select("delivery_id", "arrival_ts", "headers", "body"))
    repeated = fp.groupBy("fp1", "fp2").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("fp1", "fp2")
    return fp.join(repeated, ["fp1", "fp2"], "left_semi")


def metrics_without_copies(envelopes: DataFrame) -> DataFrame:
    """Seven measures per creative, each group of copies counted once.

    Copies decode alike, so one row per 128-bit fingerprint is all that is kept of them: one scan,
    and no join.
    """
    decoded = ads.decode_envelopes(fingerprint(envelopes), "fp1", "fp2")
    once = ads.accepted(decoded).groupBy("fp1", "fp2", "type", "ccrid", "amount").agg(
        F.lit(None).cast("string").alias("reject_reason"))
    return ads.metrics_by(once, "ccrid")
