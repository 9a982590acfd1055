"""Tests that numbering, pagination, gap detection and bin packing match a global sort under any range partitioning."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.operators import ranges
from shelfmark.operators.gaps import find_gaps
from shelfmark.operators.numbering import assign_dense_ids, next_value, running_total
from shelfmark.operators.packing import assign_bins
from shelfmark.operators.paging import page_index, read_page, read_page_after
from shelfmark.sources.workspace import stage
from tests.awkward import DOUBLES, TEXTS, TIMES
from tests.support import (
    to_row_multiset,
    fail_first_task_attempt,
    frozen,
    max_task_row_fraction,
    explain_plan,
    to_records,
)

pytestmark = pytest.mark.usefixtures("tiny_ranges")


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@pytest.fixture
def skewed() -> list[tuple]:
    """Return shuffled (group, unique value) rows. One group has about half the rows, and some group keys are null."""
    rng = random.Random(7)
    return [
        (rng.choice([None, 5, 5, 5, 5, 1, 9, rng.randrange(40)]), n)
        for n in rng.sample(range(400), 400)
    ]


def test_ids_follow_sort_order_and_are_64_bit(frame, skewed):
    numbered_df = assign_dense_ids(frame("g int, n int", *skewed), 2**40, ["g", "n"])
    sorted_rows = sorted(skewed, key=nulls_first)
    assert to_row_multiset(numbered_df) == to_row_multiset(
        [(*row, 2**40 + position) for position, row in enumerate(sorted_rows, start=1)]
    )


@pytest.mark.parametrize(
    ("kind", "pool"), [("double", DOUBLES), ("string", TEXTS), ("timestamp", TIMES)]
)
def test_ids_match_spark_sort_order_for_special_values(frame, kind, pool):
    df = frame(f"value {kind}, n int", *[(pool[n % len(pool)], n) for n in range(240)])
    numbered_df = assign_dense_ids(df, 0, ["value", "n"]).orderBy("asset_id")
    assert (
        numbered_df.select("n").collect()
        == df.orderBy("value", "n").select("n").collect()
    )


def test_duplicate_rows_are_distributed_across_tasks(spark):
    df = spark.range(600).select(
        F.when(F.col("id") % 2 == 0, 300).otherwise(F.col("id")).alias("key")
    )
    numbered_df = assign_dense_ids(df, -1, "key")
    keys, ids = zip(*sorted(numbered_df.collect(), key=lambda row: row.asset_id))
    assert list(ids) == list(range(600))
    assert list(keys) == sorted(keys)
    assert max_task_row_fraction(numbered_df) < 0.1
    assert "SinglePartition" not in explain_plan(numbered_df)


def test_unordered_ids_are_dense_and_avoid_shuffle(spark):
    df = (
        spark.range(0, 900, 1, 9)
        .filter("id < 100 OR id > 450")
        .withColumn("asset_id", F.lit(7))
    )
    numbered_df = assign_dense_ids(df, 10)
    assert numbered_df.columns == ["id", "asset_id"]
    assert sorted(row.asset_id for row in numbered_df.collect()) == list(range(11, 560))
    assert "Exchange" not in explain_plan(numbered_df)


@pytest.mark.parametrize("order_by", ["id", ()])
def test_assign_dense_ids_handles_empty_input(spark, order_by):
    assert assign_dense_ids(spark.range(0), 5, order_by).collect() == []


@pytest.mark.parametrize("order_by", ["id", ()])
def test_ids_are_stable_across_task_retries(spark, order_by):
    numbered_df = assign_dense_ids(
        fail_first_task_attempt(spark.range(0, 60, 1, 2)), -1, order_by
    )
    assert to_row_multiset(numbered_df) == to_row_multiset(
        [(row_id, row_id) for row_id in range(60)]
    )


def test_thousands_of_ranges_stay_balanced(spark):
    partitioned = ranges.assign_ranges(spark.range(60_000), "id")
    sizes = [
        row["count"] for row in partitioned.rows.groupBy(ranges.RANGE).count().collect()
    ]
    assert len(sizes) == 3_000
    assert max(sizes) <= 22


def test_running_totals_restart_with_each_group(frame, skewed):
    totals_df = running_total(
        frame("g int, n int", *skewed), F.col("n"), "total", "g", "n"
    )
    expected = []
    for group, rows in groupby(sorted(skewed, key=nulls_first), key=lambda row: row[0]):
        values = [value for _, value in rows]
        expected += [
            (group, value, total) for value, total in zip(values, accumulate(values))
        ]
    assert to_row_multiset(totals_df) == to_row_multiset(expected)
    assert max_task_row_fraction(totals_df) < 0.1


def test_next_values_cross_ranges_but_not_groups(frame, skewed):
    expected = []
    for group, rows in groupby(sorted(skewed, key=nulls_first), key=lambda row: row[0]):
        values = [value for _, value in rows]
        expected += [
            (group, value, lead_value)
            for value, lead_value in zip(values, [*values[1:], None])
        ]
    assert to_row_multiset(
        next_value(frame("g int, n int", *skewed), "n", "following", "g")
    ) == to_row_multiset(expected)


@pytest.mark.parametrize("page", [1, 3, 4, 5, 6])
def test_reads_shallow_deep_partial_and_out_of_range_pages(frame, page):
    rows = [(None if n % 4 else n % 7, n) for n in range(1_400)]
    sorted_rows = [
        (position, *row)
        for position, row in enumerate(sorted(rows, key=nulls_first), start=1)
    ]
    page_df = read_page(frame("g int, n int", *rows), page, 300, ["g", "n"])
    assert to_row_multiset(page_df) == to_row_multiset(
        sorted_rows[(page - 1) * 300 : page * 300]
    )


def test_deep_pagination_pushes_down_range_filters(spark):
    plan = explain_plan(
        read_page(stage(spark.range(3_000)), 200, 10, "id"), "formatted"
    )
    assert "GreaterThanOrEqual(id," in plan
    assert "LessThanOrEqual(id," in plan


@pytest.mark.parametrize(("page", "page_size"), [(0, 10), (1, 0)])
def test_rejects_page_or_page_size_below_one(spark, page, page_size):
    with pytest.raises(ValueError, match="1 or more"):
        read_page(spark.range(5), page, page_size, "id")


def test_keyset_pagination_returns_every_row_once(frame, skewed):
    df = frame("g int, n int", *skewed)
    visited = [(None, -1)]
    for page_size in (10, 150, 150, 150):
        page_df = read_page_after(df, dict(zip("gn", visited[-1])), page_size)
        visited += [(row.g, row.n) for row in sorted(page_df.collect())]
    assert visited[1:] == sorted(skewed, key=nulls_first)


def test_page_index_allows_duplicate_keys_to_span_pages(frame):
    index_df = page_index(
        frame("key string", *[(letter,) for letter in "dbabbce"]), "key", 3
    )
    assert to_row_multiset(index_df) == to_row_multiset(
        [(1, "a", "b", 3), (2, "b", "d", 3), (3, "e", "e", 1)]
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    ids=st.lists(st.integers(-3, 90), max_size=60),
    pointers=st.lists(st.none() | st.integers(-3, 99), max_size=40),
)
def test_gaps_match_brute_force_scan(frame, ids, pointers):
    expected = []
    for exists, run in groupby(range(max(ids, default=0)), key=ids.__contains__):
        run = list(run)
        if not exists:
            expected.append(
                (run[0], run[-1], len(run), sum(pointer in run for pointer in pointers))
            )
    ids_df = frame("id bigint", *[(row_id,) for row_id in ids])
    weights_df = frame(
        "id bigint, weight bigint", *[(pointer, 1) for pointer in pointers]
    )
    assert to_row_multiset(
        find_gaps(ids_df, weights_df, "id", "weight")
    ) == to_row_multiset(expected)


def test_gap_can_span_positive_bigint_range(frame):
    gaps_df = find_gaps(
        frame("id bigint", (0,), (2**63 - 1,)),
        frame("id bigint, weight bigint"),
        "id",
        "weight",
    )
    assert to_row_multiset(gaps_df) == to_row_multiset([(1, 2**63 - 2, 2**63 - 2, 0)])


def test_only_single_item_bins_can_exceed_capacity(frame, skewed):
    rng = random.Random(3)
    items = [
        (*row, rng.choice([0, 1, 7, 20, 49, 50, 51, 100, 5_000])) for row in skewed
    ]
    packed_rows = to_records(
        assign_bins(
            frame("g int, n int, size bigint", *items), "g", "n", "size", 100, "bin"
        )
    )
    assert to_row_multiset([frozen(row)[:3] for row in packed_rows]) == to_row_multiset(
        items
    )
    bins_by_group = defaultdict(lambda: defaultdict(list))
    for row in packed_rows:
        bins_by_group[row["g"]][row["bin"]].append(row["size"])
    for bins in bins_by_group.values():
        assert all(sum(sizes) <= 100 or len(sizes) == 1 for sizes in bins.values())
        assert len(bins) <= 1 + sum(map(sum, bins.values())) // 50
