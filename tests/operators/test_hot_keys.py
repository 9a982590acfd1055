"""Tests that a hot key with a third of all rows is distributed across tasks, even without adaptive query execution."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators import graphs
from shelfmark.operators.retention import RetentionPolicy, mark_expired
from shelfmark.session import changed_settings
from tests.support import max_task_row_fraction

ROWS = 300_000


@pytest.fixture
def ids(like_a_cluster) -> Iterator[DataFrame]:
    with changed_settings(like_a_cluster, {"spark.sql.adaptive.enabled": "false"}):
        yield like_a_cluster.range(1, ROWS + 1, 1, 2).withColumn(
            "is_hot", F.col("id") % 3 == 0
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_mark_expired_avoids_skew_on_long_history(ids, hot_key):
    history_key = F.when(F.col("is_hot"), hot_key).otherwise(F.col("id"))
    versions_df = ids.withColumns(
        {"history": history_key, "committed_at": F.timestamp_seconds("id")}
    )
    marked_df = mark_expired(
        versions_df,
        "history",
        "committed_at",
        "id",
        RetentionPolicy(datetime(2025, 7, 1, tzinfo=UTC), 7, 5),
    )
    assert max_task_row_fraction(marked_df) < 0.2
    assert marked_df.filter("expired").count() == ROWS // 3 - 5


def test_pointer_jumping_avoids_skew_on_root_with_many_descendants(ids):
    # Each negative node is the child of a positive node whose root is already resolved.
    resolved_df = ids.selectExpr(
        "id AS node",
        "if(is_hot, 0, id + 1000000) AS ancestor",
        "1L AS depth",
        "true is_complete",
    )
    pending_df = ids.selectExpr(
        "-id AS node", "id AS ancestor", "1L AS depth", "boolean(NULL) AS is_complete"
    )
    result_df = graphs._jump_pointers(pending_df, resolved_df.union(pending_df))
    assert max_task_row_fraction(result_df) < 0.2
    assert (
        result_df.filter("ancestor = 0 AND depth = 2 AND is_complete").count()
        == ROWS // 3
    )


def test_link_by_shared_value_avoids_skew_on_frequent_value(ids):
    edges_df = graphs.link_by_shared_value(
        ids.selectExpr("id", "if(is_hot, -1, id DIV 30) AS value"), "id", "value"
    )
    assert max_task_row_fraction(edges_df) < 0.2
    assert edges_df.filter("b = 3").count() == ROWS // 3 - 1


def test_large_star_avoids_skew_on_high_degree_node(ids):
    edges_df = ids.selectExpr("id AS high", "if(is_hot AND id > 3, 3, id - 1) AS low")
    result_df = graphs._large_star(edges_df)
    assert max_task_row_fraction(result_df) < 0.2
    assert result_df.filter("high % 3 = 0 AND low = 2").count() == ROWS // 3 - 1
