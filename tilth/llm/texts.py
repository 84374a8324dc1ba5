"""Helpers for applying vectorized functions to a DataFrame's text column in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.llm.arrays import slice_by_budget

TEXT_BATCH_BYTES = 1 << 19

TextBatches = Iterable[Sequence[bytes]]


def encode_utf8(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def split_into_batches(texts: Sequence[bytes]) -> TextBatches:
    """Split texts into batches of about ``TEXT_BATCH_BYTES``, preserving order."""
    return (
        texts[batch_slice]
        for batch_slice in slice_by_budget(
            [len(text) + 1 for text in texts], TEXT_BATCH_BYTES
        )
    )


def annotate(
    df: DataFrame,
    schema: StructType,
    batch_fn: Callable[[TextBatches], Iterable[Sequence]],
    text_col: str = "text",
) -> DataFrame:
    """Add the columns of ``schema`` to every row, without a shuffle. Only the text leaves the JVM.

    Args:
        df: A DataFrame with a text column. Existing columns named in ``schema`` are replaced.
        schema: The columns to add.
        batch_fn: Called once per task with its text batches. For each batch, yields the values of each new column.
        text_col: Name of the text column.
    """
    fields = list(to_arrow_schema(schema))

    def split_batches(batches: Iterator[pa.Array]) -> TextBatches:
        for texts in batches:
            for batch_slice in slice_by_budget(
                pc.binary_length(texts).to_numpy() + 1, TEXT_BATCH_BYTES
            ):
                yield texts[batch_slice].to_pylist()

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(split_batches(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    results = arrow_udf(annotate_batches, schema)(encode_utf8(text_col))
    # The inline generator blocks filter pushdown on the results, which would evaluate the UDF twice.
    return df.drop(*schema.names).select("*", inline(array(results)))
