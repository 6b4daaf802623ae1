"""Running array code over a text column, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tableferry.functions.sql import quote_identifier
from tableferry.llm.arrays import lengths_to_offsets

SLICE_BYTES = 4 << 20
SLICE_ROWS = 10_000


def column(name: str) -> Column:
    """The column of exactly this name."""
    return col(quote_identifier(name))


def sanitize_text(name: str) -> Column:
    """A text column as tasks get it: never null and always well-formed."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart even if ids are null or repeat. It sorts by id, nulls first."""
    checksum = xxhash64(column(text_col).cast("string"))
    return struct(column(id_col).alias("id"), checksum.alias("checksum"))


def make_batched_udf(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Make a column function of ``compute``, which maps values to as many results."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in _iter_slices(values, max_bytes, max_rows):
                yield compute(values[part]).cast(arrow_type)

    return arrow_udf(over_slices, result_type)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    returns: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Let each task turn its slices of ``rows`` into any number of tuples of columns.

    Slices are measured by the first column.
    """
    schema = StructType.fromDDL(returns)
    arrow_schema = to_arrow_schema(schema)

    def over_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part]
            for batch in batches
            for part in _iter_slices(batch[0], max_bytes, SLICE_ROWS)
        )
        for columns in compute(slices):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return rows.mapInArrow(over_slices, schema)


def _iter_slices(values: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    bounds = lengths_to_offsets(measure(values).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end
