"""Stateful stream deduplication and state store configuration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import Names, as_list, temp_column_name
from shelfmark.session import parallelism

DEFAULT_STATE_PARTITIONS = 8

_MIN_KEYS_PER_PARTITION = 100_000
_PLACE = temp_column_name("place")

# Changelog checkpointing stays off: in Spark 4.1, a task killed midway can leave its state store unable to load.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, keys: Names) -> DataFrame:
    """Keep the first row per key, however late its duplicates arrive. Only keys are held in the state store."""
    return deduplicate_within_batches(stream_df, keys).dropDuplicates(as_list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Names) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle.

    Streaming dropDuplicates has no partial aggregation, so all rows of a hot key would be shuffled to one task.
    This map-side step limits that skew to at most one row per key from each batch of 10,000 rows.
    """
    keys = as_list(keys)

    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                _PLACE, pa.array(range(len(batch)), pa.int32())
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [(_PLACE, "min")]
            )
            yield batch.take(first_indices[f"{_PLACE}_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def rocksdb_state_conf(
    spark: SparkSession, num_partitions: int | None = None
) -> dict[str, str]:
    """Return settings that store query state off-heap in RocksDB, unless the session is configured otherwise."""
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    return defaults | state_partition_conf(num_partitions or parallelism(spark))


def state_partition_conf(num_partitions: int) -> dict[str, str]:
    """Return the state partition count setting. Each partition writes files in every batch, even if it is empty."""
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the number of state partitions needed to store one key per row of `df`."""
    return max(
        DEFAULT_STATE_PARTITIONS,
        min(df.count() // _MIN_KEYS_PER_PARTITION, parallelism(df.sparkSession)),
    )
