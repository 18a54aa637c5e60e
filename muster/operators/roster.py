"""Roster import: uploaded sheets of members become users rows.

Sheets arrive as rows ``(path, sheet_row, cells)``; row 1 of each workbook is
the header.  Columns are found by header name (trimmed, lower-cased; the
rightmost repeat wins): фио (name), тг (chat handle), телефон (phone) and the
optional пол (gender).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.text import utrim
from muster.operators.members import MEMBER_ROLE, max_id
from muster.operators.ranking import with_position

# Header names of the roster columns, in the order missing ones are reported.
HEADERS = {"full_name": "фио", "telegram": "тг", "phone_number": "телефон", "gender": "пол"}
REQUIRED = ("full_name", "telegram", "phone_number")
# Names used for blank required fields in import errors.
ERROR_FIELD = {"full_name": "fullname", "telegram": "telegram", "phone_number": "phonenumber"}


def header_positions(roster_rows: DataFrame) -> DataFrame:
    """Per workbook: the 0-based column of each field (NULL when absent) and the
    first missing required header."""
    header = roster_rows.where(F.col("sheet_row") == 1).dropDuplicates(["path", "sheet_row"])
    cells = header.select("path", F.posexplode("cells").alias("pos", "name")).withColumn(
        "name", F.lower(utrim(F.col("name")))
    )
    found = cells.groupBy("path").agg(
        *[F.max(F.when(F.col("name") == h, F.col("pos"))).alias("_pos_" + f) for f, h in HEADERS.items()]
    )
    paths = roster_rows.select("path").distinct()
    found = paths.join(found, "path", "left")
    missing = None
    for f in REQUIRED:
        cond = F.col("_pos_" + f).isNull()
        missing = F.when(cond, F.lit(HEADERS[f])) if missing is None else missing.when(cond, F.lit(HEADERS[f]))
    return found.withColumn("missing", missing)


def bind_headers(roster_rows: DataFrame) -> DataFrame:
    """Data rows with named, trimmed fields; a cell past the row's end is ''."""
    heads = header_positions(roster_rows)
    data = roster_rows.where(F.col("sheet_row") > 1).dropDuplicates(["path", "sheet_row"])
    joined = data.join(heads, "path")
    fields = [
        F.when(F.col("_pos_" + f).isNotNull(), utrim(F.coalesce(F.get(F.col("cells"), F.col("_pos_" + f)), F.lit("")))).alias(f)
        for f in HEADERS
    ]
    return joined.select("path", "sheet_row", *fields, "missing", "cells")


def import_rosters(roster_rows: DataFrame, users: DataFrame, run_time=None) -> tuple[DataFrame, DataFrame]:
    """One outcome per data row (plus one per workbook lacking a column) and the users created."""
    heads = header_positions(roster_rows)
    missing = heads.where(F.col("missing").isNotNull()).select(
        "path", F.lit(1).alias("sheet_row"), F.lit("MISSING_COLUMN").alias("outcome"),
        F.col("missing").alias("detail"), F.lit(None).cast("bigint").alias("user_id"),
    )
    rows = bind_headers(roster_rows).where(F.col("missing").isNull())
    every_blank = F.forall(F.col("cells"), lambda c: utrim(F.coalesce(c, F.lit(""))) == "")
    rows = rows.where(~every_blank)
    blanks = F.array_compact(
        F.array(*[F.when(F.col(f) == "", F.lit(ERROR_FIELD[f])) for f in REQUIRED])
    )
    rows = rows.withColumn("_blanks", blanks)
    blank_rows = rows.where(F.size("_blanks") > 0).select(
        "path", "sheet_row", F.lit("BLANK_FIELD").alias("outcome"),
        F.array_join("_blanks", ",").alias("detail"), F.lit(None).cast("bigint").alias("user_id"),
    )
    ok = rows.where(F.size("_blanks") == 0)
    first_in_book = ok.groupBy("path", "telegram").agg(F.min("sheet_row").alias("_first"))
    ok = ok.join(first_in_book, ["path", "telegram"])
    taken = users.select("telegram").distinct().withColumn("_taken", F.lit(True))
    ok = ok.join(taken, "telegram", "left")
    lead = ok.where((F.col("sheet_row") == F.col("_first")) & F.col("_taken").isNull())
    winners = lead.groupBy("telegram").agg(F.min(F.struct("path", "sheet_row")).alias("_w")).select(
        F.col("_w.path").alias("path"), F.col("_w.sheet_row").alias("sheet_row"), F.lit(True).alias("_win")
    )
    base = max_id(users)
    created_ids = with_position(winners.select("path", "sheet_row"), [F.col("path").asc(), F.col("sheet_row").asc()])
    created_ids = created_ids.select("path", "sheet_row", (F.lit(base) + F.col("position")).alias("user_id"))
    ok = ok.join(created_ids, ["path", "sheet_row"], "left")
    outcome = (
        F.when(F.col("sheet_row") != F.col("_first"), F.lit("DUPLICATE"))
        .when(F.col("user_id").isNotNull(), F.lit("CREATED"))
        .otherwise(F.lit("CONFLICT"))
    )
    ok = ok.withColumn("outcome", outcome)
    checked = ok.select("path", "sheet_row", "outcome", F.lit(None).cast("string").alias("detail"), "user_id")
    outcomes = missing.unionByName(blank_rows).unionByName(checked)
    when = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    new_users = ok.where(F.col("outcome") == "CREATED").select(
        F.col("user_id").alias("id"), "full_name",
        F.when(F.col("gender") != "", F.col("gender")).alias("gender"),
        F.lit(None).cast("string").alias("direction_vector"), F.lit(None).cast("string").alias("study_group"),
        F.lit(None).cast("int").alias("rating"), F.lit(None).cast("int").alias("visited_events_count"),
        "phone_number", "telegram", F.lit(None).cast("string").alias("avatar_url"),
        when.alias("join_date"), F.lit(MEMBER_ROLE).alias("role"), F.lit(None).cast("bigint").alias("telegram_id"),
    )
    return outcomes, new_users


def import_summary(roster_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per workbook: rows considered, created, failed and the error list (bounded by the
    workbook's rows, sorted inside the aggregate)."""
    o = outcomes
    blank_errors = o.where(F.col("outcome") == "BLANK_FIELD").select(
        "path", "sheet_row", F.posexplode(F.split("detail", ",")).alias("_i", "field")
    ).select("path", F.struct(
        F.lit(0).alias("g"), "sheet_row", "_i", "field", F.lit("BLANK").alias("reason")).alias("e"))
    dup_errors = o.where(F.col("outcome").isin("DUPLICATE", "CONFLICT")).select(
        "path", F.struct(F.lit(1).alias("g"), "sheet_row", F.lit(0).alias("_i"), F.lit("telegram").alias("field"),
                         F.col("outcome").alias("reason")).alias("e")
    )
    col_errors = o.where(F.col("outcome") == "MISSING_COLUMN").select(
        "path", F.struct(F.lit(0).alias("g"), "sheet_row", F.lit(0).alias("_i"), F.col("detail").alias("field"),
                         F.lit("MISSING_COLUMN").alias("reason")).alias("e")
    )
    errors = blank_errors.unionByName(dup_errors).unionByName(col_errors).groupBy("path").agg(
        F.array_sort(F.collect_list("e")).alias("_errs")
    )
    counts = o.groupBy("path").agg(
        F.count_if(F.col("outcome").isin("CREATED", "DUPLICATE", "CONFLICT")).alias("total_rows"),
        F.count_if(F.col("outcome") == "CREATED").alias("created"),
        F.count_if(F.col("outcome").isin("DUPLICATE", "CONFLICT")).alias("failed"),
    )
    paths = roster_rows.select("path").distinct()
    out = paths.join(counts, "path", "left").join(errors, "path", "left")
    err_type = "array<struct<sheet_row:int,field:string,reason:string>>"
    errs = F.transform(
        F.coalesce(F.col("_errs"), F.array()),
        lambda e: F.struct(e["sheet_row"].alias("sheet_row"), e["field"].alias("field"), e["reason"].alias("reason")),
    ).cast(err_type)
    return out.select(
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_rows", "created", "failed")],
        F.coalesce(errs, F.array().cast(err_type)).alias("errors"),
    )
