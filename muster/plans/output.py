"""Writing what a job decides and the tables it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from muster.streaming.runner import scratch_dir


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def stored(outcomes: DataFrame, out: str | None = None, **tables: DataFrame) -> DataFrame:
    """``outcomes`` as written to ``out``, beside the tables as they are after them.

    ``out`` is a new folder inside the checkpoint folder unless given; the outbox is partitioned by status.
    """
    out = out or scratch_dir(outcomes.sparkSession, "stored")
    write_table(outcomes, f"{out}/outcomes")
    for name, table in tables.items():
        write_table(table, f"{out}/{name}", "status" if name == "notifications" else None)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(f"{out}/outcomes")
