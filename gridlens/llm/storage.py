"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the executors that computed it, and
    later passes over it do not repeat the work.
    """
    return written_for_now(df, purpose)[0]


def written_for_now(df: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`written`, with a function that deletes the new folder once no
    later step reads it."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path, compression="zstd")
    free_shuffles(spark)

    def delete() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished steps. They keep them
    until the driver's garbage collector runs, which can take it hours if it has
    much memory."""
    spark.sparkContext._jvm.System.gc()


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` texts at once to Python workers, for the rest of
    the session: texts can be long, and Spark's default of 10,000 would take
    hundreds of MB in every task. A smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "10000")) <= rows:
        spark.conf.set(setting, rows)
