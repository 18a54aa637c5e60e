"""Adding columns to a DataFrame from a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MAX_SLICE_ROWS = 512


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null reads as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def with_arrow_columns(
    df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed batch by batch.

    ``compute`` sees every column of ``df``.  A column of ``df`` whose name equals
    an added one (letter case aside) is replaced.
    """
    new = StructType.fromDDL(added)
    replaced = {field.name.lower() for field in new}
    kept = [i for i, field in enumerate(df.schema) if field.name.lower() not in replaced]
    schema = StructType([df.schema[i] for i in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, MAX_SLICE_ROWS):
                part = batch.slice(start, MAX_SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + compute(part), names)

    return df.mapInArrow(run, schema)
