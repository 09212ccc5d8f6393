"""Helpers for large numeric arrays packed into binary columns, which the JVM stores and shuffles without decoding."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

# A packed column with this name holds doubles. All other packed columns hold 32-bit integers.
FLOAT64_FIELD = "amounts"


def _get_field_dtype(name: str) -> str:
    return "<f8" if name == FLOAT64_FIELD else "<i4"


def _unpack_value(name: str, value: pa.Scalar):
    if isinstance(value, pa.BinaryScalar):
        return np.require(
            np.frombuffer(value.as_buffer(), _get_field_dtype(name)), requirements="A"
        )
    return value.values if isinstance(value, pa.ListScalar) else value.as_py()


def _to_arrow_array(field: pa.Field, values: Sequence) -> pa.Array:
    if pa.types.is_binary(field.type):
        return pa.array(
            [
                np.asarray(value, _get_field_dtype(field.name)).tobytes()
                for value in values
            ],
            field.type,
        )
    if isinstance(values[0], pa.Array):
        offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(values))
    return pa.array(values, field.type)


def extend_schema(schema: str, **extra_fields: DataType) -> StructType:
    """Parse the DDL `schema` and append columns whose types are only known at runtime."""
    struct_type = StructType.fromDDL(schema)
    for name, data_type in extra_fields.items():
        struct_type.add(name, data_type)
    return struct_type


def to_packed_batches(
    records: Iterable[Sequence], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Yield `records`, if any, as a single Arrow batch, packing arrays in binary columns. Runs on executors."""
    arrow_schema = to_arrow_schema(schema)
    if columns := [
        _to_arrow_array(field, values)
        for field, values in zip(arrow_schema, zip(*records))
    ]:
        yield pa.record_batch(columns, names=arrow_schema.names)


def map_packed(
    df: DataFrame, func: Callable[..., Iterable[Sequence]], schema: StructType | str
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, passing the column values as positional arguments.

    Binary columns are passed as NumPy arrays, and array columns as Arrow arrays.
    """
    schema = extend_schema(schema) if isinstance(schema, str) else schema

    def map_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in zip(*batch.columns):
                yield from to_packed_batches(
                    func(*map(_unpack_value, batch.column_names, record)), schema
                )

    return df.mapInArrow(map_records, schema)


def concat_packed_field(structs: pa.StructArray, name: str) -> np.ndarray:
    """Concatenate the packed field `name` of all `structs` into one NumPy array. Runs on executors."""
    return np.frombuffer(
        b"".join(structs.field(name).to_pylist()), _get_field_dtype(name)
    )
