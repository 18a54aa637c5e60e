"""A keyed table that a stream keeps current: snapshots and the changes since.

Every batch adds its changes; every so many batches they are merged into a new
snapshot.  Rows lie in buckets by the hash of their key, so a batch reads only the
buckets its own keys fall into, from one snapshot and a bounded number of changes,
however long the stream has run.  All files carry their batch's id: a batch that is
run again after a failure reads what it read before and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.streaming.runner import batch_path, committed_batches

BUCKETS = 256
#: Batches whose changes are merged into a snapshot.
MERGED_BATCHES = 16


class KeyedState:
    """``merge`` turns all rows of a key, from snapshot and changes, into those that count."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: list[str], initial: DataFrame | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark, self.root, self.schema, self.key = spark, root, schema, key
        self.initial, self.merge = initial, merge

    def _bucket(self, key: list[str]) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c).cast("bigint") for c in key]), F.lit(BUCKETS)).cast("int")

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        bucketed = rows.withColumn("bucket", self._bucket(self.key)).repartition("bucket")
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(batch_path(f"{self.root}/{kind}", batch_id))

    def _load(self, kind: str, batches: list[int]) -> DataFrame:
        names = [field.strip().split()[0] for field in self.schema.split(",")]
        if not batches:
            return self.spark.createDataFrame([], self.schema).withColumn("bucket", F.lit(0))
        base = f"{self.root}/{kind}"
        files = self.spark.read.schema(f"{self.schema}, batch_id BIGINT, bucket INT").option("basePath", base)
        return files.parquet(*[batch_path(base, b) for b in batches]).select(*names, "bucket")

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table as it was before a batch, or as it is; with ``keys``, only the buckets where those lie."""
        snapshots = [b for b in committed_batches(self.spark, f"{self.root}/snapshots") if before is None or b < before]
        if not snapshots and self.initial is not None:
            self._write(self.initial, "snapshots", -1)
            snapshots = [-1]
        since = snapshots[-1] if snapshots else -1
        changes = [
            b for b in committed_batches(self.spark, f"{self.root}/changes") if b > since and (before is None or b < before)
        ]
        rows = self._load("snapshots", snapshots[-1:]).unionByName(self._load("changes", changes))
        if keys is not None:
            touched = [r[0] for r in keys.select(self._bucket(self.key)).distinct().collect()]  # BUCKETS at most
            rows = rows.where(F.col("bucket").isin(touched))
        return self.merge(rows.drop("bucket"))

    def add(self, batch_id: int, changes: DataFrame) -> None:
        self._write(changes, "changes", batch_id)
        if (batch_id + 1) % MERGED_BATCHES == 0:
            self._write(self.read(batch_id + 1), "snapshots", batch_id)
