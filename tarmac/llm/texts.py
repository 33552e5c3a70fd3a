"""Words, batches, names and stored steps: what the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from tarmac.sources.tables import scratch_path


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: A-Z lower-cased, cut at ASCII white space. None has none."""
    return text.lower().split() if text else []


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column of an Arrow batch as UTF-8 bytes, without decoding it."""
    column = batch.column(batch.schema.get_field_index(name))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    return column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def slices(batch: pa.RecordBatch, name: str, most_bytes: int = 8 << 20):
    """``batch`` in pieces of about ``most_bytes`` of the text column ``name``, one row at least,
    so that memory follows a piece and not the batch."""
    column = batch.column(batch.schema.get_field_index(name))
    start, size = 0, 0
    for i, n in enumerate(pa.compute.binary_length(column).to_pylist()):
        if size and size + (n or 0) > most_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared working folder and read again: computed once, and safe from the
    loss of the tasks that made it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
