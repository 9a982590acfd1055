"""Tests for deduplication, list aggregation, key validation and pruning of all-null columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.errors import KeyViolation
from shelfmark.operators import checks
from shelfmark.operators.collecting import (
    group_collect,
    group_collect_chunked,
    group_collect_ids,
)
from shelfmark.operators.dedup import deduplicate_with_counts, keep_one_per_key
from shelfmark.operators.pruning import drop_all_null_columns, profile_groups
from shelfmark.sources.workspace import stage
from tests.awkward import NAN
from tests.support import to_row_multiset, explain_plan, to_records


class TestOnePerKey:
    def test_groups_null_keys_and_keeps_rows_intact(self, frame):
        df = frame(
            "k int, rn int, v string",
            (None, 2, "a"),
            (None, 1, None),
            (1, 1, "c"),
            (1, 2, "b"),
            (2, 9, "d"),
        )
        assert to_row_multiset(keep_one_per_key(df, "k", ["rn"])) == to_row_multiset(
            [(None, 1, None), (1, 1, "c"), (2, 9, "d")]
        )

    def test_default_selection_is_independent_of_input_order(self, frame):
        rows = [(1, 1, "b"), (1, 1, "a"), (1, 2, "c")]
        deduped_dfs = [
            keep_one_per_key(
                frame("a int, b int, `v.w` string", *input_rows), ["a", "b"]
            )
            for input_rows in (rows, rows[::-1])
        ]
        assert (
            to_row_multiset(deduped_dfs[0])
            == to_row_multiset(deduped_dfs[1])
            == to_row_multiset([(1, 1, "a"), (1, 2, "c")])
        )

    def test_partially_deduplicates_before_shuffle(self, spark):
        plan = explain_plan(
            keep_one_per_key(spark.range(100).withColumn("k", F.col("id") % 2), "k")
        )
        assert "Partial" in plan.split("Exchange")[1]

    def test_keeps_lowest_id_and_counts_duplicates(self, frame):
        df = frame(
            "id string, note string, shape struct<x: double, points: array<double>>",
            ("b", "copy", {"x": 0.0, "points": [NAN]}),
            ("b", "copy", {"x": 0.0, "points": [NAN]}),
            ("a", "kept", {"x": -0.0, "points": [NAN]}),
            ("c", "no shape", None),
            ("d", "hollow", {}),
            ("e", "empty list", {"points": []}),
        )
        rows_by_id = {
            row["id"]: row
            for row in to_records(deduplicate_with_counts(df, ["shape"], "id"))
        }
        assert sorted(rows_by_id) == ["a", "c", "d", "e"]
        assert (
            rows_by_id["a"]["note"],
            rows_by_id["a"]["id_count"],
            rows_by_id["a"]["row_count"],
        ) == ("kept", 2, 3)
        assert str(rows_by_id["a"]["shape"]["x"]) == "-0.0"


class TestLists:
    def test_keeps_duplicates_and_drops_null_values(self, frame):
        df = frame(
            "g int, v string",
            (1, "b"),
            (1, "a"),
            (1, "b"),
            (1, None),
            (2, None),
            (None, "c"),
        )
        assert to_row_multiset(group_collect(df, "g", "v")) == to_row_multiset(
            [(1, ["a", "b", "b"], 3), (2, [], 0), (None, ["c"], 1)]
        )

    def test_ids_are_sorted_across_blocks(self, frame):
        ids = [2**62, -1, 16_384, 5, 16_383, -(2**40), 5]
        collected_df = group_collect_ids(
            frame("g int, id bigint", (2, None), *[(1, row_id) for row_id in ids]),
            "g",
            "id",
        )
        assert to_row_multiset(collected_df) == to_row_multiset(
            [(1, sorted(set(ids)), 6)]
        )

    @pytest.mark.parametrize("distinct", [True, False])
    def test_splits_sorted_values_into_ordered_chunks(
        self, frame, tiny_ranges, distinct
    ):
        groups = {
            None: [3, 1, 1],
            "big": [i % 170 for i in range(300)],
            "exact": list(range(25)),
        }
        df = frame(
            "g string, v int",
            ("big", None),
            *[(group, value) for group in groups for value in groups[group]],
        )
        expected = []
        for group, values in groups.items():
            sorted_values = sorted(set(values) if distinct else values)
            chunks = [
                sorted_values[start : start + 25]
                for start in range(0, len(sorted_values), 25)
            ]
            expected += [
                (group, i, chunk, len(chunk)) for i, chunk in enumerate(chunks, start=1)
            ]
        assert to_row_multiset(
            group_collect_chunked(df, "g", "v", 25, distinct=distinct)
        ) == to_row_multiset(expected)


class TestChecks:
    def test_repeated_null_keys_count_as_duplicates(self, frame):
        df = frame("a int, b int", (None, 1), (None, 2))
        assert checks.has_duplicates(df, "a").first().has_duplicates
        assert not checks.has_duplicates(df, ["a", "b"]).first().has_duplicates
        assert to_row_multiset(checks.duplicate_keys(df, "a")) == to_row_multiset(
            [(None, 2)]
        )

    def test_null_checks_count_fields_of_null_structs_but_not_nan(self, frame):
        df = frame(
            "s struct<x: int>, number double, list array<int>",
            (None, NAN, [None]),
            ({"x": 1}, 1.0, []),
        )
        null_flags_df = checks.has_null(df, ["s.x", "number", "list"])
        assert dict(null_flags_df.collect()) == {
            "s.x": True,
            "number": False,
            "list": False,
        }
        assert to_row_multiset(checks.null_counts(df)) == to_row_multiset(
            [("s.x", 2, 1), ("number", 2, 0), ("list", 2, 0)]
        )

    def test_has_null_uses_predicate_pushdown(self, spark):
        assert "PushedFilters: [IsNull(id)]" in explain_plan(
            checks.has_null(stage(spark.range(5)), "id"), "formatted"
        )

    @pytest.mark.parametrize(
        ("ids", "expected"),
        [
            ([], (None, 0)),
            ([None], (None, 0)),
            ([3, 2**53], (2**53, 2**53 + 1)),
            ([2**63 - 1], (2**63 - 1, None)),
        ],
    )
    def test_column_max_returns_max_and_next_id(self, frame, ids, expected):
        assert (
            checks.column_max(
                frame("id bigint", *[(row_id,) for row_id in ids]), "id"
            ).first()
            == expected
        )

    @pytest.mark.parametrize("ids", [[1, None], [1, 2, 2]])
    def test_rejects_null_or_duplicate_keys(self, frame, ids):
        with pytest.raises(KeyViolation):
            checks.require_unique_key(
                frame("id bigint", *[(row_id,) for row_id in ids]), "id"
            )


class TestPruning:
    def test_preserves_null_structs_and_drops_fully_pruned_structs(self, frame):
        df = frame(
            "id int, s struct<a: int, b: int>, deep struct<t: struct<z: double>>",
            (1, None, {"t": {}}),
            (2, {}, None),
            (3, {"a": 7}, {}),
        )
        expected = [
            {"id": 1, "s": None},
            {"id": 2, "s": {"a": None}},
            {"id": 3, "s": {"a": 7}},
        ]
        assert to_records(drop_all_null_columns(df)) == expected

    def test_handles_special_characters_in_column_names(self, frame):
        df = frame(
            "a struct<b: int>, a__b int, `a.b` int, `x``y` struct<`p.q`: int, r: int>",
            ({}, 1, 2, {"p.q": 3}),
        )
        assert to_records(drop_all_null_columns(df)) == [
            {"a__b": 1, "a.b": 2, "x`y": {"p.q": 3}}
        ]

    def test_treats_empty_arrays_empty_strings_and_nan_as_non_null(self, frame):
        df = frame(
            "list array<struct<a: int>>, text string, number double, gone int",
            ([], "", NAN, None),
        )
        assert drop_all_null_columns(df).columns == ["list", "text", "number"]
        assert drop_all_null_columns(df, keep=["gone"]).columns == df.columns

    def test_keeps_columns_for_empty_input_and_drops_them_for_all_null_input(
        self, frame
    ):
        assert drop_all_null_columns(frame("a int")).columns == ["a"]
        assert drop_all_null_columns(frame("a int", (None,))).columns == []

    def test_profiles_leaf_columns_per_group(self, frame):
        profiles = profile_groups(
            frame("kind string, a int, b int", ("x", 1, None), (None, None, 2)), "kind"
        )
        columns_by_kind = {
            kind: profile.describe()["kept_columns"]
            for kind, profile in profiles.items()
        }
        assert columns_by_kind == {"x": ["kind", "a"], None: ["b"]}
