"""Helpers for applying NumPy functions to blocks of rows with array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum rows per block. Bounds a task's working memory regardless of the session's Arrow batch size.
BLOCK_ROWS = 2048


def append_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    added_schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns declared in the DDL string ``added_schema``, which ``compute`` returns in order for each block.

    A two-dimensional result becomes an array column. ``drop`` lists input columns to omit from the output.
    """
    added_fields = StructType.fromDDL(added_schema).fields
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    output_names = [field.name for field in passthrough_fields + added_fields]
    added_types = [to_arrow_type(field.dataType) for field in added_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                results = [
                    _to_arrow(values, arrow_type)
                    for values, arrow_type in zip(
                        compute(block), added_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*block.drop_columns(list(drop)).columns, *results],
                    names=output_names,
                )

    return df.mapInArrow(process_batches, StructType(passthrough_fields + added_fields))


def column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a two-dimensional NumPy array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, arrow_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets,
        _to_arrow(values.reshape(-1, *values.shape[2:]), arrow_type.value_type),
        arrow_type,
    )
