"""Stored tables: one Parquet file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ad_envelopes", "record_lines", "text_lines", "nested_lines",
          "committed_files", "creative_daily_totals")


def _status(spark: SparkSession, path: str):
    """The file system's entry for ``path``, or None; works for any store Spark reads."""
    entry = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = entry.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(entry) if store.exists(entry) else None


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet`` if present, else ``<data_dir>/<name>``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if _status(spark, candidate) else f"{base}/{name}"


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder and file pattern by which a stream reads a stored table.

    A table stored as a folder of part files is that folder; a single file is matched by name.
    """
    path = table_path(spark, data_dir, name)
    status = _status(spark, path)
    if status is not None and status.isFile():
        return data_dir.rstrip("/"), path.rsplit("/", 1)[1]
    return path, None


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read a stored table; filters and column selections reach the Parquet scan.

    ``partitions`` deals the rows out anew, for a small table in few files whose rows are
    costly to decode.
    """
    table = spark.read.parquet(table_path(spark, data_dir, name))
    return table.repartition(partitions) if partitions else table
