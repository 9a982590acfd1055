"""Arrow helpers for passing text to NumPy code in Spark tasks, in batches of about 1 MB."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shelfmark.functions.columns import temp_column_name

Data = TypeVar("Data")
Built = TypeVar("Built")

# Intermediate arrays take about 20x the input size, so this bounds task memory unless a single text exceeds it.
SLICE_BYTES = 1 << 20

_RESULT = temp_column_name("result")


def encode_utf8(text_col: str = "text") -> Column:
    """Cast a string column to binary, mapping null to empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a binary array into slices of about `target_bytes` bytes. Individual values are never split."""
    lengths = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each `values[offsets[i]:offsets[i + 1]]` as a binary value, which Spark transfers far faster than arrays."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Unpack binary values produced by `pack` into one flat NumPy array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[list[bytes]], Sequence],
    ddl: str,
) -> DataFrame:
    """Add the columns declared in `ddl`. `batch_fn` maps a batch of `input_col` values to one array per column.

    `input_col` must be binary and non-null. It is the only column sent to Python; the rest stay in the JVM.
    """
    schema = DataType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_slices(values):
                yield pa.record_batch(
                    list(batch_fn(values[chunk].to_pylist())), schema=arrow_schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so a filter on a new column doesn't evaluate it again.
    result_df = df.withColumn(_RESULT, compute_udf.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: F.col(_RESULT)[name] for name in schema.names}
    ).drop(_RESULT)


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain arrays or lists, one per column in `ddl`."""
    schema = DataType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in map_fn(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    dfs: Sequence[DataFrame],
    by: str,
    num_groups: int,
    map_fn: Callable[..., Sequence],
    ddl: str,
) -> DataFrame:
    """Process each group in its own task. The column `by` holds group ids from 0 to `num_groups` - 1.

    Accepts one or two DataFrames. `map_fn` receives the group's rows from each and returns the columns in `ddl`.
    """
    schema = DataType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    first, *others = (df.repartitionById(num_groups, by).groupBy(by) for df in dfs)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.table(list(map_fn(*tables)), schema=arrow_schema)

    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: process_group(left, right), schema
        )
    return first.applyInArrow(lambda group: process_group(group), schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Return a getter that lazily calls `factory(data)` once per Python worker and caches the result across tasks.

    `data` is broadcast, so its size must not depend on the corpus. A worker retains the broadcast value and the
    cached object until it runs a task that doesn't use the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create
