"""Salted joins for skewed data, where a few keys account for many rows (e.g. annotations of a day-long video).

Adaptive query execution (AQE) splits a hot key only when its shuffle block is very large. Above 2,000 partitions,
Spark records most block sizes as an average, which can hide the skew, so the hottest keys are salted up front.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shelfmark.functions.columns import Names, as_list, temp_column_name, quoted
from shelfmark.operators.combining import join_lookup
from shelfmark.session import parallelism

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 100
MIN_ROWS_PER_PART = 10_000
# Salt buckets are hash-partitioned across tasks. Several small buckets per task keep the load balanced.
PARTS_PER_TASK = 8

_SALT = temp_column_name("salt")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run `join_lookup` with hot keys salted to spread them across tasks.

    Hot keys are detected by sampling, so `rows` should be cheap to read twice. Sampling affects load balance but
    never the result. Lookup rows are replicated only for hot keys, totalling PARTS_PER_TASK rows per task for a
    lookup with unique keys. The salt is derived from each row's values, so it is stable across task retries.
    Less skewed keys, and skew caused by identical rows, are left to AQE.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    on = as_list(on)
    # Equal keys of different types hash differently, so the two sides would disagree on which keys to salt.
    bucket_count = (
        _salt_bucket_count(rows, on)
        if rows.select(on).dtypes == lookup.select(on).dtypes
        else None
    )
    if bucket_count is None:
        return join_lookup(rows, lookup, on, how, nulls_match=nulls_match)
    hash_columns = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, StringType))
    )
    salted_df = rows.withColumn(
        _SALT,
        F.when(
            bucket_count > 1, F.pmod(F.hash(*on, *hash_columns), bucket_count)
        ).otherwise(0),
    )
    replicated_lookup_df = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return join_lookup(
        salted_df, replicated_lookup_df, [*on, _SALT], how, nulls_match=nulls_match
    ).drop(_SALT)


def _salt_bucket_count(rows: DataFrame, on: list[str]) -> Column | None:
    """Return the number of salt buckets for each row's key (1 unless it is hot), or None if there are no hot keys."""
    key_hash = F.xxhash64(*on)
    sample_df = rows.select(key_hash.alias("digest")).sample(
        fraction=SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sample_df.rollup("digest")
        .count()
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    sampled_rows_per_task = counts.pop(None, 0) / parallelism(rows.sparkSession)
    bucket_size = max(
        sampled_rows_per_task / PARTS_PER_TASK, MIN_ROWS_PER_PART * SAMPLE_FRACTION
    )
    hot_key_buckets = {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > 2 * bucket_size
    }
    if not hot_key_buckets:
        return None
    bucket_count_by_hash = F.map_from_arrays(
        F.lit(list(hot_key_buckets)).cast("array<bigint>"),
        F.lit(list(hot_key_buckets.values())),
    )
    return F.coalesce(F.try_element_at(bucket_count_by_hash, key_hash), F.lit(1))
