"""Landed files: re-landed copies and files a stopped stream never committed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_source(lines: DataFrame, source: str) -> DataFrame:
    return lines.select(F.lit(source).alias("source"), "file_name", "line_no", "landed_ts",
                        "value")


def landed_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """All landed lines of several sources, tagged with ``source``."""
    return reduce(DataFrame.unionByName,
                  [_with_source(df, name) for name, df in sources.items()])


def file_summaries(lines: DataFrame) -> DataFrame:
    """One row per (source, file): landed time, line count and a content fingerprint.

    The fingerprint is two independent 64-bit hashes of each (line_no, value),
    summed exactly as decimals: order-free, so it needs no per-file sort or list,
    and combined map-side, so a huge file never sits in one task.
    """
    h1 = F.xxhash64("line_no", "value").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second-hash"), "value", "line_no").cast("decimal(20,0)")
    return lines.groupBy("source", "file_name").agg(
        F.min("landed_ts").alias("landed_ts"), F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2"))


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files that are copies of a file landed earlier in the same source.

    Copies have the same number of lines and the same value at every line number.
    Files are grouped by fingerprint; in each group the first by (landed_ts,
    file_name) is the original.  Each later file is then checked line by line
    against its original (a join on line number), so a fingerprint collision can
    never make two different files copies.
    """
    files = file_summaries(lines)
    groups = Window.partitionBy("source", "lines", "fp1", "fp2")
    first = F.min(F.struct("landed_ts", "file_name")).over(groups)
    ranked = files.select("source", "file_name", "landed_ts", "lines",
                          first["file_name"].alias("original_file"))
    candidates = ranked.where(F.col("file_name") != F.col("original_file"))
    involved = candidates.select("source", F.explode(F.array("file_name", "original_file")).alias("file_name")).distinct()
    lines = lines.join(involved, ["source", "file_name"], "left_semi")
    copy_lines = lines.join(candidates.select("source", "file_name", "original_file", "lines"),
                            ["source", "file_name"], "inner")
    orig = lines.select("source", F.col("file_name").alias("original_file"), "line_no",
                        F.col("value").alias("_orig_value"))
    matched = copy_lines.join(orig, ["source", "original_file", "line_no"], "inner") \
        .where(F.col("value") == F.col("_orig_value"))
    confirmed = matched.groupBy("source", "file_name", "original_file", "lines") \
        .agg(F.count(F.lit(1)).alias("_same")).where(F.col("_same") == F.col("lines"))
    return candidates.join(confirmed.select("source", "file_name"), ["source", "file_name"],
                           "left_semi").select("source", "file_name", "landed_ts",
                                               "original_file")


def without_relanded(lines: DataFrame, relanded: DataFrame, source: str) -> DataFrame:
    """Lines of ``source`` minus the files listed as re-landed copies."""
    skip = relanded.where(F.col("source") == source).select("file_name")
    return lines.join(skip, "file_name", "left_anti")


def uncommitted_files(landed: DataFrame, committed: DataFrame) -> DataFrame:
    """Landed files with no commit row of the same source and exact file name.

    ``landed`` is the output of ``landed_lines``; repeated or dangling commit rows
    change nothing.  Both sides are one row per file before the anti-join.
    """
    files = landed.groupBy("source", "file_name").agg(
        F.min("landed_ts").alias("landed_ts"), F.count(F.lit(1)).alias("lines"))
    done = committed.select("source", "file_name").distinct()
    return files.join(done, ["source", "file_name"], "left_anti")


def lines_of_files(lines: DataFrame, files: DataFrame, source: str) -> DataFrame:
    """The lines of ``source`` whose file is listed in ``files``."""
    pick = files.where(F.col("source") == source).select("file_name")
    return lines.join(pick, "file_name", "left_semi")
