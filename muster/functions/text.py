"""Unicode-aware trimming and blank tests.

Spark's ``trim`` removes only ASCII spaces; member data carries no-break spaces,
tabs and other Unicode white space, so trimming goes through a regex with the
Unicode character classes switched on.  ``\\z`` is used instead of ``$`` because
``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def utrim(col: Column) -> Column:
    """Trim Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for NULL or a value made only of Unicode white space."""
    return col.isNull() | (utrim(col) == "")
