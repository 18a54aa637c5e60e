"""The raw API request log.

Each row is one call: ``seq`` (arrival order), ``received_at``, ``op``, the
caller (``actor_id``, ``actor_role``), the id it acts on (``target_id``) and a
JSON ``body``.  Rows equal in ``seq`` are redeliveries of one call and are kept
once.  Jobs select their ops first, so the ``op`` filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions import jsonbody as J
from muster.sources.tables import read_table

REQUEST_COLUMNS = ["seq", "received_at", "op", "actor_id", "actor_role", "target_id", "body"]


def distinct_requests(requests: DataFrame, ops: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Requests of the given ops, one row per ``seq``."""
    if ops is not None:
        requests = requests.where(F.col("op").isin(*ops))
    return requests.dropDuplicates(["seq"])


def read_requests(spark: SparkSession, folder: str, *ops: str) -> DataFrame:
    return distinct_requests(read_table(spark, folder, "requests"), ops or None)


def with_body(requests: DataFrame) -> DataFrame:
    """Add ``_ok`` (body is a JSON object) and ``_v`` (the body as VARIANT, only when ok)."""
    ok = J.is_object(F.col("body"))
    return requests.withColumn("_ok", ok).withColumn(
        "_v", F.when(F.col("_ok"), J.parsed(F.col("body")))
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct seq: whether the body is a JSON object and its sorted keys."""
    r = distinct_requests(requests)
    ok = J.is_object(F.col("body"))
    return r.select(
        "seq",
        "received_at",
        "op",
        "actor_id",
        "target_id",
        ok.alias("ok"),
        F.when(~ok, F.lit("MALFORMED")).alias("reason"),
        J.object_keys(F.col("body")).alias("keys"),
    )
