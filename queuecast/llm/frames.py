"""Small helpers for functions that read and write Arrow batches of a DataFrame."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def schema_with(df: DataFrame, added: str) -> StructType:
    """The columns of ``df`` followed by those ``added`` (DDL text), which replace any of the same name."""
    new = StructType.fromDDL(added)
    return StructType([field for field in df.schema if field.name not in new.names] + list(new))


def batch_with(batch: pa.RecordBatch, added: dict) -> pa.RecordBatch:
    """The batch with the arrays of ``added`` behind its other columns."""
    names = [name for name in batch.schema.names if name not in added]
    return pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *added.values()], [*names, *added])


def short_batches(batches, rows: int = 1000):
    """The same rows in batches of at most ``rows``, so that what a task derives from a batch stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
