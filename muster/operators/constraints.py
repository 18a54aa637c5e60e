"""Declared constraints of the stored tables as data-quality checks.

Not-null, length (in characters) and check constraints, primary and unique
keys, and foreign keys.  Each check returns one row per violation; a clean
table contributes nothing.  NULL never violates a length, check or unique rule,
and a NULL foreign key passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "users": ["full_name", "phone_number", "telegram"],
    "club_events": ["event_date", "created_by"],
    "achievements": ["achivements_name", "icon_name", "description"],
    "news": ["title", "short_description", "full_description", "created_by"],
    "notifications": ["user_id", "notification_type", "message_text", "status", "retry_count", "created_at"],
}

MAX_LENGTH = {
    "users": {
        "full_name": 255, "gender": 50, "direction_vector": 255, "study_group": 100,
        "phone_number": 20, "telegram": 100, "role": 50,
    },
    "club_events": {"audience": 150},
    "achievements": {"achivements_name": 255, "icon_name": 255, "condition_type": 255},
    "news": {"title": 255, "short_description": 255},
    "notifications": {"notification_type": 50, "status": 20},
}

STATUSES = ("pending", "queued", "sent", "failed")

UNIQUE_KEYS = [
    ("users", ["id"]),
    ("users", ["telegram"]),
    ("users", ["telegram_id"]),
    ("club_events", ["id"]),
    ("achievements", ["id"]),
    ("news", ["id"]),
    ("notifications", ["id"]),
    ("subscriptions", ["tg_user_id"]),
    ("user_events", ["user_id", "event_id"]),
    ("user_achievements", ["user_id", "achievement_id"]),
]

# (child table, column, parent table); every parent key is ``id``.
REFERENCES = [
    ("news", "created_by", "users"),
    ("user_achievements", "user_id", "users"),
    ("user_achievements", "awarded_by", "users"),
    ("user_achievements", "achievement_id", "achievements"),
    ("club_events", "created_by", "users"),
    ("user_events", "user_id", "users"),
    ("user_events", "event_id", "club_events"),
    ("notifications", "user_id", "users"),
    ("notifications", "event_id", "club_events"),
]

PAIR_KEYS = {"user_events": ("user_id", "event_id"), "user_achievements": ("user_id", "achievement_id")}


def row_key(table: str) -> F.Column:
    """The id of a row as text, or 'user_id,other_id' for the two pair tables."""
    if table in PAIR_KEYS:
        a, b = PAIR_KEYS[table]
        return F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string"))
    if table == "subscriptions":
        return F.col("tg_user_id").cast("string")
    return F.col("id").cast("string")


def row_violations(table: str, df: DataFrame) -> DataFrame:
    """(table_name, row_id, column_name, rule) for one table, plus the row key as text."""
    checks = []
    for c in NOT_NULL.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("NOT_NULL").alias("rule"))))
    for c, n in MAX_LENGTH.get(table, {}).items():
        checks.append(F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit("TOO_LONG").alias("rule"))))
    if table == "notifications":
        checks.append(F.when(~F.col("status").isin(*STATUSES), F.struct(F.lit("status").alias("column_name"), F.lit("CHECK").alias("rule"))))
        checks.append(F.when(F.col("retry_count") < 0, F.struct(F.lit("retry_count").alias("column_name"), F.lit("CHECK").alias("rule"))))
    if not checks:
        return None
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), row_key(table).alias("row_key"),
        F.explode(F.array_compact(F.array(*checks))).alias("v"),
    ).select("table_name", "row_id", "row_key", "v.column_name", "v.rule")


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [row_violations(t, tables[t]) for t in NOT_NULL if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_name(table: str, cols: list[str]) -> str:
    return f"{table}.{cols[0]}" if len(cols) == 1 else f"{table}.({','.join(cols)})"


def key_text(cols: list[str]) -> F.Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def unique_clashes(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values held by two or more rows (partial aggregation handles hot values)."""
    notnull = F.lit(True)
    for c in cols:
        notnull = notnull & F.col(c).isNotNull()
    return (
        df.where(notnull)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(key_name(table, cols)).alias("key_name"), key_text(cols).alias("key_value"), "copies", *cols)
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        unique_clashes(t, tables[t], cols).select("key_name", "key_value", "copies")
        for t, cols in UNIQUE_KEYS
        if t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling(child: str, column: str, parent: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null key has no parent row (a left anti join)."""
    parents = tables[parent].select(F.col("id").alias(column))
    rows = tables[child].where(F.col(column).isNotNull())
    return rows.join(parents, column, "left_anti").select(
        F.lit(f"{child}.{column}").alias("fk"), row_key(child).alias("child_key"),
        F.col(column).alias("missing"), F.lit(child).alias("table_name"),
    )


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [dangling(c, col, p, tables) for c, col, p in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("fk", "child_key", "missing")


def findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Every finding of the three checks, one row per offending row and finding."""
    rows = None
    for t in NOT_NULL:
        part = row_violations(t, tables[t]).select(
            "table_name", "row_key", F.lit("ROW").alias("kind"),
            F.concat_ws(":", "column_name", "rule").alias("detail"),
        )
        rows = part if rows is None else rows.unionByName(part)
    for t, cols in UNIQUE_KEYS:
        clashes = unique_clashes(t, tables[t], cols).select(*cols, F.col("key_value").alias("detail"))
        part = tables[t].join(clashes, cols).select(
            F.lit(t).alias("table_name"), row_key(t).alias("row_key"), F.lit("UNIQUE").alias("kind"), "detail"
        )
        rows = rows.unionByName(part)
    for c, col, p in REFERENCES:
        part = dangling(c, col, p, tables).select(
            "table_name", F.col("child_key").alias("row_key"), F.lit("REFERENCE").alias("kind"),
            F.col("fk").alias("detail"),
        )
        rows = rows.unionByName(part)
    return rows.distinct()
