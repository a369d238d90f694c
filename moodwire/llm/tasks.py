"""Run vectorized functions over a DataFrame's text columns in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moodwire.llm.arrays import batches_by_size
from moodwire.sources.storage import materialize, scratch_scope

SLICE_BYTES = 2 << 20

# Fixed per-row overhead, so that a slice of empty texts is bounded too.
_ROW_BYTES = 64


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def iter_slices(column: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string, binary or list array at row boundaries into slices of about ``slice_size`` bytes or items.

    Structs are measured by their first field.
    """
    column = column.field(0) if pa.types.is_struct(column.type) else column
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return batches_by_size(
        length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES, slice_size
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[np.ndarray | pa.Array | list]],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the inputs as Arrow arrays.

    Only the inputs are serialized to Python, and slices are sized by the first input. Existing
    columns pass through, except those that share a name with an output column, which are replaced.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], slice_size):
                results = compute(*(column[row_slice] for column in columns))
                arrays = [
                    _as_arrow(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    nondeterministic_udf = compute_udf.asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return (
        df.withColumn(result_col, nondeterministic_udf(input_struct))
        .withColumns({name: F.col(result_col)[name] for name in result_type.names})
        .drop(result_col)
    )


def sum_matrices(
    df: DataFrame,
    compute: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
    slice_size: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum the matrices that ``compute`` returns for each slice of a single-column DataFrame.

    Each task emits one partial sum, and Spark aggregates these by matrix row, so only the total is collected.
    """
    value_cols = [f"column_{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_slices(batch[0], slice_size):
                matrix += compute(batch[0][row_slice])
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(matrix[nonzero_rows].T)],
            ["row", *value_cols],
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in value_cols)])
    # Materializing the sums releases their shuffle files, which would otherwise accumulate over many passes.
    with scratch_scope():
        sums = materialize(
            df.mapInArrow(sum_partition, schema).groupBy("row").sum(*value_cols)
        ).toArrow()
    total = np.zeros(shape)
    total[sums["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total


def _as_arrow(values: np.ndarray | pa.Array | list, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
