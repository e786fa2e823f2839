"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playlake.llm.arrays import slice_by_size

# Processing uses tens of bytes of memory per byte of text. Oversized texts get their own batch.
BATCH_BYTES = 2 << 20

# Maps each of a task's text batches to one result batch, with one result per text.
TextFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def sanitized_text() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to about `BATCH_BYTES` of `text`."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in _slice_by_bytes(batch["text"], BATCH_BYTES)
        )


def apply_text_udf(
    func: TextFunction, return_type: pa.DataType, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Apply `func` to `sanitized_text` as an Arrow UDF. Other columns stay in the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts[chunk]
            for texts in batches
            for chunk in _slice_by_bytes(texts, batch_bytes)
        )

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(sanitized_text())


def with_struct_fields(
    docs: DataFrame, struct: Column, fields: pa.StructType
) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any columns with the same names."""
    return docs.withColumns({field.name: struct[field.name] for field in fields})


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
