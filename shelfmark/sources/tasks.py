"""Run file operations in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    ddl: str,
    batch_size: int = 4096,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of dicts, and stream the results back in Arrow batches."""
    schema = DataType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(record for batch in batches for record in batch.to_pylist())
        )
        while chunk := list(islice(results, batch_size)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)
