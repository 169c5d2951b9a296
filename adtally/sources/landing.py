"""Streaming readers for landed data, always with a fixed schema.

* Envelopes land as Parquet files of the ``ENVELOPE`` shape in a folder.
* Record and text files land as text files in a folder (local path or any
  distributed-filesystem URI); each line becomes a row with its file name and the
  file's modification time as ``landed_ts``.
* A stored table of landed lines can be replayed as a stream of its files.

New files are picked up by the file source's own log in the checkpoint, so a
restarted query reads only files it has not committed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.buckets import utc_instant
from adtally.schemas import ENVELOPE, LANDED_LINE

BLOCK_START = "_block_start"


def _opts(reader, glob: str | None, max_files: int | None):
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader


def _since(df: DataFrame, since: datetime | str | None) -> DataFrame:
    """Keep rows of files modified at or after ``since`` (file metadata, per file)."""
    if since is None:
        return df
    return df.where(F.col("_metadata.file_modification_time") >= utc_instant(since))


def envelope_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None,
                    since: datetime | str | None = None) -> DataFrame:
    """Landed envelopes in ``folder`` as a stream (Parquet, fixed schema).

    ``since`` skips files last modified before that time, for a stream that should
    ignore what had landed before it started.
    """
    reader = _opts(spark.readStream.schema(ENVELOPE), glob, max_files_per_trigger)
    return _since(reader.parquet(folder), since).select(*ENVELOPE.fieldNames())


def line_table_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table of landed lines (``LANDED_LINE`` Parquet files) as a stream."""
    reader = _opts(spark.readStream.schema(LANDED_LINE), glob, max_files_per_trigger)
    return reader.parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None,
                     recursive: bool = True, since: datetime | str | None = None) -> DataFrame:
    """Text files landing in ``folder`` as lines: file_name, landed_ts, value.

    ``file_name`` is the file's path and ``landed_ts`` its modification time, so a
    whole file belongs to one landing instant.  ``since`` skips files last modified
    before that time.  The text source does not number lines; the start offset of
    each line's file split is kept as ``_block_start`` so that a micro-batch can
    number them with :func:`number_lines`.
    """
    reader = _opts(spark.readStream.format("text"), glob, max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = _since(reader.load(folder), since)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("landed_ts"),
                        "value", F.col("_metadata.file_block_start").alias(BLOCK_START))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line of a static text-file DataFrame.

    A text scan reads each file split in order, and a split's rows are contiguous
    within its task, so a line's number is the line count of the file's earlier
    splits plus its position inside its own split.  Both come from one row per
    split (count and first row id), so no window ever holds more than one file's
    splits and no file is gathered into one task.  Needs ``file_name`` and
    ``_block_start`` (see :func:`text_file_stream`); drops ``_block_start``.
    """
    with_id = lines.withColumn("_row_id", F.monotonically_increasing_id())
    splits = with_id.groupBy("file_name", BLOCK_START).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
    earlier = Window.partitionBy("file_name").orderBy(BLOCK_START) \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", BLOCK_START, "_first_id",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = with_id.join(splits, ["file_name", BLOCK_START])
    line_no = F.col("_before") + F.col("_row_id") - F.col("_first_id") + F.lit(1)
    return numbered.select(*[c for c in lines.columns if c != BLOCK_START],
                           line_no.cast("bigint").alias("line_no"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``line_no``: kept if present, else numbered from file splits."""
    if "line_no" in lines.columns:
        return lines.drop(BLOCK_START) if BLOCK_START in lines.columns else lines
    return number_lines(lines)
