"""Table checks and roster jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.checkpoints import pinned
from muster.operators import constraints as Q
from muster.operators import roster as W
from muster.sources.tables import Tables

CHECKED = ["users", "club_events", "user_events", "achievements", "user_achievements", "news", "notifications", "subscriptions"]


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {n: getattr(t, n) for n in CHECKED}


def check_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_rows(_tables(spark, folder)).select("table_name", "row_id", "column_name", "rule")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(_tables(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_references(_tables(spark, folder))


def bind_headers(spark: SparkSession, folder: str) -> DataFrame:
    return W.bind_headers(Tables(spark, folder).roster_rows).drop("cells")


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return W.import_summary(t.roster_rows, pinned(W.import_rosters(t.roster_rows, t.users)[0]))
