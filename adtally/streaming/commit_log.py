"""Resuming file jobs from a commit log left by a stopped run.

The log lists files a run recorded as processed (``file_name``, ``source``,
``committed_ts``).  A resumed run:

1. reads the stopped run's log together with the commits of earlier resumed runs;
2. takes the landed files with no commit row of the same source and exact name
   (repeated or dangling commit rows change nothing);
3. processes only those files' lines and writes the result to
   ``<output>/run_id=<id>``;
4. then, as its commit point, appends one row per processed file to
   ``<appended>/run_id=<id>``.

Both writes overwrite their run folder, and a run ignores its own earlier commits
when choosing files, so re-running the same run id after a failure processes the
same files again and replaces its output: every file is processed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from adtally.operators import files

COMMIT = StructType([StructField("file_name", StringType()), StructField("source", StringType()),
                     StructField("committed_ts", TimestampType())])


def read_commits(spark: SparkSession, stopped_log: DataFrame, appended: str,
                 exclude_run: str | None = None) -> DataFrame:
    """The stopped run's commits plus those appended by resumed runs."""
    log = stopped_log.select("file_name", "source", "committed_ts")
    try:
        more = spark.read.schema(COMMIT.add("run_id", StringType())).option("basePath", appended) \
            .parquet(f"{appended}/run_id=*")
        if exclude_run is not None:
            more = more.where(F.col("run_id") != exclude_run)
        log = log.unionByName(more.drop("run_id"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    return log


def resume(spark: SparkSession, lines: DataFrame, source: str, stopped_log: DataFrame,
           appended: str, output: str, run_id: str,
           process: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Process the uncommitted files of ``source`` once; returns the run's result."""
    commits = read_commits(spark, stopped_log, appended, exclude_run=run_id)
    landed = files.landed_lines({source: lines})
    todo = files.uncommitted_files(landed, commits)
    todo_lines = files.lines_of_files(lines, todo, source)
    process(todo_lines).write.mode("overwrite").parquet(f"{output}/run_id={run_id}")
    todo.select("file_name", "source", F.current_timestamp().alias("committed_ts")) \
        .write.mode("overwrite").parquet(f"{appended}/run_id={run_id}")
    return spark.read.parquet(f"{output}/run_id={run_id}")
