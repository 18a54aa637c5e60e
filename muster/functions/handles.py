"""Chat handle rules.

The API validates a handle after removing one leading '@': 5 to 32 bytes, not
starting with a digit or underscore, only ASCII letters, digits and underscores.
The chat bot normalises handles more loosely: every leading '@' goes, then the
surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.text import utrim


def strip_one_at(col: Column) -> Column:
    return F.regexp_replace(col, "^@", "")


def handle_reason(handle: Column) -> Column:
    """First failing handle rule for a handle already stripped of one '@'."""
    n = F.octet_length(handle)
    return (
        F.when(n < 5, F.lit("TOO_SHORT"))
        .when(n > 32, F.lit("TOO_LONG"))
        .when(handle.rlike("^[0-9_]"), F.lit("BAD_FIRST_CHAR"))
        .when(handle.rlike("[^A-Za-z0-9_]"), F.lit("INVALID_CHARS"))
    )


def bot_handle(username: Column) -> Column:
    """Drop all leading '@', then trim Unicode white space; NULL gives ''."""
    return utrim(F.regexp_replace(F.coalesce(username, F.lit("")), "^@+", ""))


def folded_handle(telegram: Column) -> Column:
    """Handle compared up to case and '@': trimmed, leading '@' removed, lower-cased."""
    return F.lower(F.regexp_replace(utrim(telegram), "^@+", ""))
