"""Helpers for passing texts and models to Python UDFs and adding their results to a DataFrame."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit


class _PickleByValue:
    """Serializes a value with cloudpickle to include its class definitions, which broadcasts omit."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def utf8(text: str | Column) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def split_batches_by_size(
    batches: Iterable[pa.Array], n_bytes: int = 2**20
) -> Iterator[pa.Array]:
    """Split batches into chunks of about `n_bytes` to bound memory use, keeping each text whole."""
    for texts in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        yield from (
            texts[start:end] for start, end in pairwise(boundaries) if start < end
        )


def each_value(values: pa.Array) -> Iterator[Any]:
    """Yield a batch's values as Python objects, converting in slices to avoid a full copy."""
    for start in range(0, len(values), 64):
        yield from values.slice(start, 64).to_pylist()


def iter_texts(encoded_texts: pa.Array) -> Iterator[str]:
    """Lazily decode a batch of `utf8` values, replacing invalid UTF-8 with U+FFFD."""
    return (value.decode(errors="replace") for value in each_value(encoded_texts))


def list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from one NumPy array per row."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *rows])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection where each bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
