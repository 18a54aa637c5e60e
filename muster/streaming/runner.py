"""Shared pieces of the streaming jobs.

Every job reads its table as a file stream under the declared schema and does
its work in ``foreachBatch``.  Outputs are written under ``batch_id=<n>``
folders with overwrite, so a micro-batch replayed after a failure replaces its
own output instead of adding to it.  A batch writes only what it adds and reads
what earlier batches added beside the stored tables.  Progress lives in the
query's checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.checkpoints import ensure_checkpoint_dir
from muster.sources.schemas import SCHEMAS


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files at ``path`` (a file, folder or glob).

    A batch takes ``files_per_batch`` new files, or all there are if that is None.

    A plain path is turned into an equivalent glob, which the file source
    accepts for single files as well as folders.
    """
    if not any(ch in path for ch in "*?[{"):
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(stream: DataFrame, handle_batch, checkpoint: str, **trigger) -> StreamingQuery:
    """Start a query that saves its progress in ``checkpoint``.

    ``stop()`` ends it at any moment: a batch it cuts short runs again, and replaces its output, on the next start.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything available now, then stop (progress saved in ``checkpoint``)."""
    start(stream, handle_batch, checkpoint, availableNow=True).awaitTermination()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, inside the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete output under ``root`` (Spark's _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_state(spark: SparkSession, root: str, before: int, schema: str, initial: DataFrame) -> DataFrame:
    """The state written by the latest batch before ``before``, else ``initial``."""
    earlier = [b for b in committed_batches(spark, root) if b < before]
    if not earlier:
        return initial
    return spark.read.schema(schema).parquet(batch_path(root, earlier[-1]))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batch outputs under ``root``, or those before a batch, with their ``batch_id``."""
    from pyspark.sql import functions as F

    ids = [b for b in committed_batches(spark, root) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    paths = [batch_path(root, b) for b in ids]
    df = spark.read.option("basePath", root).parquet(*paths)
    names = [f.split()[0] for f in schema.split(", ")]
    return df.select(*names, F.col("batch_id").cast("bigint").alias("batch_id"))
