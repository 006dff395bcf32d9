"""The observation store on disk: a Parquet table partitioned by metric,
with one row per key (timestamp, country_code, metric, source; null sources
equal) and first-wins appends.

An append is one Spark job, however many batches it carries:

1. keep the first arrival per key inside the incoming rows (partial
   aggregate, so replays collapse map-side);
2. drop keys already stored (null-safe anti join against the store's key
   columns only);
3. materialise the new rows once with ``checkpoint()`` in the shared
   checkpoint folder, so counting and writing see the same rows;
4. append them, clustered by (metric, country_code, timestamp) so that
   files hold narrow ranges and scans prune row groups.

Writes go through Spark's commit protocol: a failed or stopped job leaves no
partial files, and a rerun inserts only keys that are still missing. So
reloading the same batches inserts nothing and a restart after a stop ends
with the same store.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.observations import KEY, REQUIRED, first_per_key
from gridlens.session import checkpoint_root

#: Below a store's folder: its schema as JSON, and the partition column with what precedes
#: the metric in it.
SCHEMA = "_schema"
FOLDER, PREFIX = "metric_folder", "m-"


@dataclass
class AppendResult:
    """Rows offered, rows new to the store, and the per-batch breakdown."""

    attempted: int
    inserted: int
    per_batch: DataFrame


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class ObservationStore:
    """First-wins observation table at ``path``, partitioned by ``metric``.

    ``columns`` are the stored columns, in order; ``metric`` must be one of
    them. Columns outside ``columns`` (such as arrival-order helpers) are
    used for ordering and counting only.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/{SCHEMA}")

    def _schema(self) -> T.StructType:
        text = self.spark.read.text(f"{self.path}/{SCHEMA}").first()[0]
        return T.StructType.fromJson(json.loads(text))

    def read(self) -> DataFrame:
        """All stored rows; the declared schema also reads a store without rows.

        ``metric`` comes from the name of the folder, so a filter on it opens only
        the folders of those metrics.
        """
        schema = T.StructType([*self._schema().fields, T.StructField(FOLDER, T.StringType())])
        metric = F.substring(FOLDER, len(PREFIX) + 1, 1 << 30).alias("metric")
        return self.spark.read.schema(schema).parquet(self.path).select(*[metric if c == "metric" else c for c in self.columns])

    def keys(self, key: Sequence[str] = KEY) -> DataFrame | None:
        return self.read().select(*key) if self.exists() else None

    def _keys_in_reach(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """Stored keys that incoming ``rows`` could collide with.

        Only the incoming time span can match, which prunes row groups of the
        time-clustered files, and only the incoming metrics. An append of one
        day's batches then reads the keys of that day, not of the whole store.
        """
        # Metrics are as few as the store's folders.
        span = rows.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"), F.collect_set("metric").alias("metrics")).first()
        if span["lo"] is None:
            return stored.limit(0)
        return stored.filter(F.col("timestamp").between(F.lit(span["lo"]), F.lit(span["hi"])) & F.col("metric").isin(span["metrics"]))

    def append(self, rows: DataFrame, order: Sequence[str], batch_col: str | None = None,
               key: Sequence[str] = KEY) -> AppendResult:
        """Append ``rows`` first-wins in ``order``; report what was inserted.

        ``batch_col`` names the column that identifies a batch for the
        per-batch report (attempted and inserted rows per batch).
        """
        checkpoint_root(self.spark)
        candidates = first_per_key(rows, key, order)
        stored = self.keys(key)
        if stored is not None:
            stored = self._keys_in_reach(rows, stored)
            # Required key columns are never null; the others match null-safely.
            cond = [candidates[k] == stored[k] if k in REQUIRED else candidates[k].eqNullSafe(stored[k])
                    for k in key]
            candidates = candidates.join(stored, cond, "left_anti")
        new = candidates.checkpoint(eager=True)
        if not self.exists():
            schema = new.select(*self.columns).schema.json()
            self.spark.createDataFrame([(schema,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.path}/{SCHEMA}")
        # The folder name has a prefix: an empty metric would be read as null.
        (new.select(*self.columns, F.concat(F.lit(PREFIX), F.col("metric")).alias(FOLDER))
            .repartitionByRange("metric", "country_code", "timestamp")
            .sortWithinPartitions("metric", "country_code", "timestamp")
            .write.mode("append").partitionBy(FOLDER).parquet(self.path))
        if batch_col is None:
            attempted = rows.count()
            inserted = new.count()
            per_batch = self.spark.createDataFrame([(attempted, inserted)], "attempted_rows long, inserted_rows long")
            return AppendResult(attempted, inserted, per_batch)
        tried = rows.groupBy(batch_col).agg(F.count(F.lit(1)).alias("attempted_rows"))
        got = new.groupBy(batch_col).agg(F.count(F.lit(1)).alias("inserted_rows"))
        per_batch = (tried.join(got, tried[batch_col].eqNullSafe(got[batch_col]), "left")
                     .select(tried[batch_col], "attempted_rows",
                             F.coalesce("inserted_rows", F.lit(0)).alias("inserted_rows"))
                     .checkpoint(eager=True))
        totals = per_batch.agg(F.sum("attempted_rows"), F.sum("inserted_rows")).first()
        return AppendResult(int(totals[0] or 0), int(totals[1] or 0), per_batch)


def write_report(df: DataFrame, path: str) -> None:
    """Write an aggregate of bounded size as one file (overwrite)."""
    df.coalesce(1).write.mode("overwrite").parquet(path)


def write_rows(df: DataFrame, path: str) -> None:
    """Write a table that grows with the input, in as many tasks as it has
    (overwrite)."""
    df.write.mode("overwrite").parquet(path)
