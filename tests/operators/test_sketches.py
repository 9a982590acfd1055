"""Tests for sketches that exceed their capacity and are merged across many tasks, checked against exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import sketches

ROWS = 600_000


@pytest.fixture
def numbers(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_INTERMEDIATE_SKETCHES", 5)
    return spark.range(0, ROWS, 1, 30)


def test_distinct_estimates_deduplicate_across_partitions(numbers):
    df = numbers.withColumns(
        {"repeating": F.col("id") % 50_000, "absent": F.lit(None).cast("string")}
    )
    report = sketches.estimate_distinct_counts(df, df.columns).collect()
    assert {row.column_name: row.value_count for row in report} == {
        "id": ROWS,
        "repeating": ROWS,
        "absent": 0,
    }
    estimates = {row.column_name: row.distinct_estimate for row in report}
    assert estimates == pytest.approx(
        {"id": ROWS, "repeating": 50_000, "absent": 0}, rel=0.03
    )


def test_finds_heavy_hitters_within_and_across_partitions(numbers):
    id_col = F.col("id")
    key = (
        F.when(id_col % 100 == 0, -1)
        .when(id_col < 6_100, -2)
        .when(id_col % 250 == 1, -3)
        .when(id_col % 3 > 0, id_col)
    )
    report_df = sketches.find_heavy_hitters(
        numbers.select(key.alias("key")), ["key"], share=0.01
    )
    assert dict(report_df.drop("column_name").collect()) == pytest.approx(
        {-1: 6_000, -2: 6_039}, abs=ROWS * 0.001
    )


def test_percentiles_are_accurate_across_partitions_and_ignore_null_and_nan(
    numbers, frame
):
    values_df = numbers.select(
        (F.col("id") % 2).alias("parity"), F.col("id").cast("double").alias("v")
    )
    missing_values_df = frame(
        "parity bigint, v double", (0, None), (1, float("nan")), (2, None)
    )
    report = sketches.estimate_percentiles(
        values_df.union(missing_values_df), "parity", "v", [10, 99]
    ).collect()
    assert sorted((row.parity, row["count"]) for row in report) == [
        (0, ROWS // 2),
        (1, ROWS // 2),
    ]
    for row in report:
        assert (row.v_p10 / ROWS, row.v_p99 / ROWS) == pytest.approx(
            (0.1, 0.99), abs=0.01
        )
