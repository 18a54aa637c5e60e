"""Where jobs cut lineage.

Jobs checkpoint into the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster).  Only a local-mode session with no such
setting gets a fresh temporary folder, since there the driver and the executors
share one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="muster-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc.getCheckpointDir()


def pinned(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and read it back.

    Used where two branches of a plan must see exactly the same partitions (row
    numbering by partition), and to cut the lineage of iterative jobs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
