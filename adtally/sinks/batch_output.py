"""Idempotent per-batch outputs for ``foreachBatch`` stream jobs.

``foreachBatch`` is at-least-once: after a failure Spark re-runs a batch with the same id and
the same input.  Every writer here therefore overwrites the folder
``<table>/run=<run>/batch_id=<id>`` instead of appending, so a retried batch replaces its own
earlier rows and never adds them twice.  Batch ids start again at 0 with a new checkpoint; the
run is the query id that Spark keeps in the checkpoint, so a job that starts with a new one
leaves all earlier results in place.  Readers see ``run`` and ``batch_id`` as partition columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Partition columns of every per-batch table.
BATCH = [StructField("run", StringType()), StructField("batch_id", LongType())]
#: The run of batches that are written outside a stream.
NO_STREAM = "none"


def current_run(spark: SparkSession) -> str:
    """Id of the stream whose batch is being handled, the same for all runs of a checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or NO_STREAM


def batch_path(spark: SparkSession, table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/run={current_run(spark)}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Replace this batch's rows of ``table`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(df.sparkSession, table, batch_id))


def read_or_none(spark: SparkSession, path: str, schema: StructType | str | None = None
                 ) -> DataFrame | None:
    """A table, or None if nothing has been written to it yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batches of ``table`` with ``run`` and ``batch_id``; empty if there are none."""
    full = StructType([*schema.fields, *BATCH])
    rows = read_or_none(spark, table, full)
    return spark.createDataFrame([], full) if rows is None else rows


def preview(df: DataFrame, rows: int = 10, printer: Callable[[str], None] = print,
            banner: str | None = None, column: str = "line") -> None:
    """Print up to ``rows`` values of ``column``, in no particular order.

    Only ``rows`` rows ever reach the driver.  The cap is for display only and
    never applies to stored results.
    """
    if rows <= 0:
        return
    if banner:
        printer(banner)
    for row in df.select(column).limit(rows).collect():
        printer(str(row[0]))


def first_start(spark: SparkSession, checkpoint_dir: str, since: str | None) -> str | None:
    """The start time that the first run with this checkpoint was given; later runs keep it, whatever ``since`` says."""
    folder = f"{checkpoint_dir}/first_start"
    stored = read_or_none(spark, folder, "since STRING")
    first = stored.first() if stored is not None else None
    if first is None:
        spark.createDataFrame([(since,)], "since STRING").coalesce(1).write.mode("append").parquet(folder)
        return since
    return first.since
