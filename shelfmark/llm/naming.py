"""Collision-free content ids for byte strings, using deterministic naming.

Based on Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns" (1972). Strings are split into
fixed-size blocks, which are sorted to give each distinct block an integer id (its `name`). Adjacent ids are then
paired, and the pairs sorted and assigned ids in turn, until each string has a single id. Hashes only determine the
bucket in which a value is sorted, so two values share an id only if they compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfmark.functions.columns import quoted
from shelfmark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from shelfmark.llm.batches import pack
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.workspace import eager_shuffle_cleanup, restage, stage

BLOCK_BYTES = 2048
BUCKETS = 1 << 22

_BLOCKS_SCHEMA = (
    "string long, place int, parts int, twin_string long, twin_place int, block binary"
)
_UNASSIGNED_ID = -1


def assign_content_ids(
    df: DataFrame, column: str, block_bytes: int = BLOCK_BYTES, buckets: int = BUCKETS
) -> DataFrame:
    """Replace a binary `column` with an integer `identity` that two rows share if and only if their bytes are equal.

    Also adds `row`, a unique row id. Both ids are only valid within one call, and null is treated as empty. The
    bytes are shuffled once, and each later step shuffles a few integers per block of the strings not yet reduced
    to a single id. The other columns are shuffled with each string's first block, so keep them narrow.
    """
    passthrough = F.struct(
        *(
            quoted(name)
            for name in df.columns
            if name not in (column, "identity", "row")
        )
    )
    # Sort so that a retried task assigns the same row ids.
    strings = (
        df.select(
            passthrough.alias("others"),
            F.coalesce(quoted(column), F.lit(b"")).alias("content"),
        )
        .sortWithinPartitions("others", "content")
        .withColumn("string", F.monotonically_increasing_id())
    )
    with eager_shuffle_cleanup(df.sparkSession):
        blocks = stage(
            _assign_first_block_ids(_split_into_blocks(strings, block_bytes), buckets)
        )
        levels = [stage(_propagate_duplicate_block_ids(blocks))]
        max_blocks = blocks.agg(F.max("parts")).first()[0] or 1
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(
                stage(_assign_pair_ids(levels[-1].filter("parts > 1"), buckets))
            )
        content_ids = union_all(
            block_ids.filter("parts = 1").select(
                "string", (F.col("name") * len(levels) + level).alias("identity")
            )
            for level, block_ids in enumerate(levels)
        )
        with_ids = blocks.filter("place = 0").join(content_ids, "string")
        return restage(
            with_ids.select("others.*", "identity", F.col("string").alias("row")),
            blocks,
            *levels,
        )


def _split_into_blocks(strings: DataFrame, block_bytes: int) -> DataFrame:
    """Split each string into one row per block (at least one), with the block index `place` and block count `parts`.

    Blocks are deduplicated within a batch: only the first occurrence keeps its bytes, and duplicates reference it by
    `twin_string` and `twin_place`. Even a very frequent block is therefore shuffled only once per batch.
    """
    schema = DataType.fromDDL(_BLOCKS_SCHEMA).add(
        "others", strings.schema["others"].dataType.toNullable()
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch["content"].to_pylist()
            offsets = lengths_to_offsets([len(content) for content in contents])
            block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
            parent_indices = lengths_to_parent_indices(block_counts)
            positions = concat_ranges(np.zeros_like(block_counts), block_counts)
            starts = offsets[parent_indices] + positions * block_bytes
            encoded = pack(
                np.frombuffer(b"".join(contents), np.uint8),
                np.append(starts, offsets[-1]),
            ).dictionary_encode()
            codes = encoded.indices.to_numpy()
            first_indices = np.unique(codes, return_index=True)[1][codes]
            string_ids = batch["string"].to_numpy()[parent_indices]
            positions = positions.astype(np.int32)
            blocks = encoded.dictionary.take(
                pa.array(codes, mask=first_indices != np.arange(len(codes)))
            )
            passthrough = batch["others"].take(
                pa.array(parent_indices, mask=positions > 0)
            )
            columns = [
                string_ids,
                positions,
                block_counts[parent_indices].astype(np.int32),
                string_ids[first_indices],
                positions[first_indices],
                blocks,
                passthrough,
            ]
            yield pa.record_batch(columns, schema.names)

    return strings.mapInArrow(split_batches, schema)


def _assign_first_block_ids(blocks: DataFrame, buckets: int) -> DataFrame:
    """Replace each block's bytes with its id (`name`). Rows without bytes are distributed evenly and get a null id."""
    has_bytes = F.col("block").isNotNull()
    bucket_hash = F.when(has_bytes, F.xxhash64("block")).otherwise(
        F.xxhash64("string", "place")
    )
    with_ids = _with_value_ids(
        blocks, bucket_hash, [F.asc_nulls_last("block")], buckets
    )
    return with_ids.withColumn("name", F.when(has_bytes, F.col("name"))).drop("block")


def _propagate_duplicate_block_ids(blocks: DataFrame) -> DataFrame:
    with_ids = blocks.filter(F.col("name").isNotNull())
    id_lookup = with_ids.select(
        F.col("string").alias("twin_string"), F.col("place").alias("twin_place"), "name"
    )
    duplicates = join_lookup(
        blocks.filter(F.col("name").isNull()).drop("name"),
        id_lookup,
        ["twin_string", "twin_place"],
    )
    return with_ids.unionByName(duplicates).select("string", "place", "parts", "name")


def _assign_pair_ids(block_ids: DataFrame, buckets: int) -> DataFrame:
    """Halve each string's sequence of ids by assigning one id to each adjacent pair."""

    def get_child_id(parity: int) -> Column:
        return F.max(
            F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(
                _UNASSIGNED_ID
            )
        )

    pairs = block_ids.groupBy(
        "string",
        F.shiftright("place", 1).alias("place"),
        F.shiftright(F.col("parts") + 1, 1).alias("parts"),
    ).agg(get_child_id(0).alias("left"), get_child_id(1).alias("right"))
    join_keys = ["left", "right"]
    id_lookup = _with_value_ids(
        pairs.select(join_keys).distinct(), F.xxhash64(*join_keys), join_keys, buckets
    )
    return join_skewed(pairs, id_lookup, join_keys).drop(*join_keys)


def _with_value_ids(
    values: DataFrame, bucket_hash: Column, order_by: list[Column | str], buckets: int
) -> DataFrame:
    """Add an id column, `name`, that combines a value's bucket with its dense rank within that bucket."""
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy(*order_by))
        .cast("long")
    )
    bucketed = values.withColumn("bucket", F.pmod(bucket_hash, F.lit(buckets)))
    return bucketed.withColumn("name", rank * buckets + F.col("bucket")).drop("bucket")
