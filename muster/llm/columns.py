"""Keeping a table's own columns apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, **used: str) -> DataFrame:
    """``docs`` with the used columns under their new names and all others in the struct ``others``.

    However the others are called, they can't clash with what an operator adds.
    """
    named = {old.lower() for old in used.values()}
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in named]
    return docs.select(
        *[F.col(old).alias(new) for new, old in used.items()],
        (F.struct(*others) if others else F.lit(None).cast("int")).alias("others"),
    )


def restored(columns: list[str], **used: str) -> list[Column]:
    """The columns of the table that ``set_aside`` was given, in their order."""
    new_name = {old.lower(): new for new, old in used.items()}
    return [
        F.col(new_name[c.lower()]).alias(c) if c.lower() in new_name else F.col("others").getField(c).alias(c) for c in columns
    ]
