"""Tests for lookup joins, updates and foreign key relationships."""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from shelfmark.errors import AmbiguousLookup
from shelfmark.operators import skew, vocabulary
from shelfmark.operators.combining import join_lookup
from shelfmark.operators.links import (
    ForeignKey,
    find_dangling_references,
    reference_closure,
    semi_extract,
    unreferenced_rows,
)
from shelfmark.operators.updating import find_rows_to_update, update_from_lookup
from shelfmark.session import changed_settings
from tests.support import (
    to_row_multiset,
    get_final_plan,
    max_task_row_fraction,
    explain_plan,
)


class TestLookupJoin:
    def test_preserves_column_order_and_matches_nulls_only_when_enabled(self, frame):
        df = frame("v string, k int", ("a", None), ("b", 1))
        lookup_df = frame("k int, w string", (None, "x"), (1, "y"))
        assert to_row_multiset(join_lookup(df, lookup_df, "k")) == to_row_multiset(
            [("a", None, None), ("b", 1, "y")]
        )
        assert to_row_multiset(
            join_lookup(df, lookup_df, "k", nulls_match=True)
        ) == to_row_multiset([("a", None, "x"), ("b", 1, "y")])

    @pytest.mark.parametrize("hot_key", [7, None])
    def test_splits_skewed_partition_with_aggregated_lookup(
        self, like_a_cluster, hot_key
    ):
        ids_df = like_a_cluster.range(0, 60_000, 1, 16)
        join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
        df = ids_df.select(
            join_key.alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")
        )
        joined_df = join_lookup(
            df, ids_df.groupBy((F.col("id") % 50_000).alias("k")).count(), "k"
        )
        assert "skew=true" in get_final_plan(joined_df)
        assert max_task_row_fraction(joined_df) < 0.1


class TestSkewedJoin:
    @pytest.fixture
    def small_parts(self, monkeypatch):
        """Configure skew detection so that a few dozen rows count as a hot key."""
        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "MIN_ROWS_PER_PART", 2)

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize("lookup_type", ["int", "bigint"])
    def test_salted_join_matches_regular_join(
        self, frame, small_parts, how, lookup_type
    ):
        keys = [1] * 40 + [2] * 30 + [None] * 20 + [3, 4]
        df = frame(
            "n int, k int, part string",
            *[(n // 2, key, "a") for n, key in enumerate(keys)],
            (0, 1, "b"),
        )
        lookup_rows = [
            (1, "a", "x"),
            (1, "a", "y"),
            (3, "a", None),
            (None, "a", "never"),
            (9, "a", "unused"),
        ]
        lookup_df = frame(f"k {lookup_type}, part string, v string", *lookup_rows)
        joined_df = skew.join_skewed(df, lookup_df, ["k", "part"], how)
        assert ("salt" in explain_plan(joined_df)) == (lookup_type == "int")
        assert to_row_multiset(joined_df) == to_row_multiset(
            df.join(lookup_df, ["k", "part"], how).select(joined_df.columns)
        )

    @pytest.mark.parametrize("hot_key", [7, None])
    def test_distributes_hot_key_without_aqe(self, like_a_cluster, hot_key):
        ids_df = like_a_cluster.range(0, 600_000, 1, 2)
        df = ids_df.withColumn(
            "k", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
        )
        with changed_settings(like_a_cluster, {"spark.sql.adaptive.enabled": "false"}):
            assert max_task_row_fraction(join_lookup(df, ids_df.toDF("k"), "k")) > 0.33
            assert (
                max_task_row_fraction(skew.join_skewed(df, ids_df.toDF("k"), "k"))
                < 0.13
            )

    def test_rejects_full_outer_join(self, frame):
        with pytest.raises(ValueError, match="repeated lookup rows"):
            skew.join_skewed(frame("k int"), frame("k int"), "k", "full")


class TestUpdate:
    ON, ASSIGN = {"k": "key"}, {"v": "value"}

    def test_null_values_overwrite_and_null_keys_never_match(self, frame):
        target_df = frame(
            "k int, v string",
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (None, "e"),
        )
        lookup_df = frame(
            "key int, value string",
            (1, "new"),
            (2, None),
            (4, "d"),
            (None, "never"),
            (9, "unused"),
        )
        updated_df = update_from_lookup(target_df, lookup_df, self.ON, self.ASSIGN)
        assert to_row_multiset(updated_df) == to_row_multiset(
            [(1, "new"), (1, "new"), (2, None), (3, "c"), (4, "d"), (None, "e")]
        )
        assert to_row_multiset(
            find_rows_to_update(target_df, lookup_df, self.ON, self.ASSIGN)
        ) == to_row_multiset([(1, "a"), (1, "a"), (2, "b")])

    def test_rejects_duplicate_lookup_keys_only_when_matched(self, frame):
        lookup_df = frame(
            "key int, value string", (2, "x"), (2, "x"), (None, "y"), (None, "z")
        )
        unmatched_df = frame("k int, v string", (1, "a"), (None, "b"))
        assert to_row_multiset(
            update_from_lookup(unmatched_df, lookup_df, self.ON, self.ASSIGN)
        ) == to_row_multiset(unmatched_df)
        with pytest.raises(AmbiguousLookup):
            update_from_lookup(
                frame("k int, v string", (2, "a")), lookup_df, self.ON, self.ASSIGN
            )

    def test_updates_multiple_columns_on_composite_key(self, frame):
        target_df = frame("a int, b int, v int, w int", (1, 1, 0, 0), (1, 2, 0, 0))
        lookup_df = frame("a int, b int, v int, w int", (1, 2, 5, 6))
        updated_df = update_from_lookup(
            target_df, lookup_df, {"a": "a", "b": "b"}, {"v": "w", "w": "v"}
        )
        assert to_row_multiset(updated_df) == to_row_multiset(
            [(1, 1, 0, 0), (1, 2, 6, 5)]
        )

    def test_raises_when_value_overflows_target_type(self, frame):
        target_df = frame("k int, v int", (1, 0))
        lookup_df = frame("key int, value bigint", (1, 2**40))
        with pytest.raises(ArithmeticException):
            update_from_lookup(target_df, lookup_df, self.ON, self.ASSIGN).collect()


@pytest.mark.parametrize("inlined_rows", [1_000, -1], ids=["inlined", "joined"])
class TestVocabulary:
    LISTS = (None, [], [None], [1, 2, 1, None], [1, 2, 1, None], [2, 1], [9, 1])

    @pytest.fixture(autouse=True)
    def limit(self, monkeypatch, inlined_rows):
        monkeypatch.setattr(vocabulary, "MAX_INLINED_ROWS", inlined_rows)

    @pytest.fixture
    def lists(self, frame):
        return frame("n int, ids array<bigint>", *enumerate(self.LISTS))

    @pytest.mark.parametrize("known", [[1, 1, 2, None], []])
    def test_flags_unknown_values_but_not_nulls(self, frame, lists, known):
        vocabulary_df = frame("id bigint", *[(known_id,) for known_id in known])
        flagged_df = vocabulary.flag_unknown(
            frame("v bigint", (1,), (9,), (9,), (None,)),
            "v",
            vocabulary_df,
            "id",
            "unknown",
        )
        assert to_row_multiset(flagged_df) == to_row_multiset(
            [(1, not known), (9, True), (9, True), (None, False)]
        )
        expected = [
            (n, ids, bool(set(ids or ()) - {None, *known}))
            for n, ids in enumerate(self.LISTS)
        ]
        assert to_row_multiset(
            vocabulary.flag_unknown_elements(
                lists, "ids", vocabulary_df, "id", "unknown"
            )
        ) == to_row_multiset(expected)

    @pytest.mark.parametrize(
        ("pairs", "keep"), [({1: 2, 2: 3}, True), ({1: 2, 2: 3}, False), ({}, False)]
    )
    def test_update_preserves_list_order_length_and_nulls(
        self, frame, lists, pairs, keep
    ):
        mapping_df = frame("old bigint, new bigint", *pairs.items())
        updated_df = vocabulary.update_list_elements(
            lists, "ids", mapping_df, "old", "new", keep_unmatched=keep
        )
        expected = [
            ids and [pairs.get(old_id, old_id if keep else None) for old_id in ids]
            for ids in self.LISTS
        ]
        assert to_row_multiset(updated_df) == to_row_multiset(list(enumerate(expected)))

    def test_uses_join_only_above_inline_threshold(self, frame, lists, inlined_rows):
        updated_df = vocabulary.update_list_elements(
            lists, "ids", frame("old bigint, new bigint", (1, 2)), "old", "new"
        )
        assert ("Join" in explain_plan(updated_df)) == (inlined_rows < 1)


class TestLinks:
    LINKS = (
        ForeignKey("books", "author", "people", "id"),
        ForeignKey("books", "publisher", "publishers", "id"),
        ForeignKey("publishers", "owners", "people", "id"),
    )

    @pytest.fixture
    def tables(self, frame):
        return {
            "books": frame(
                "shelf string, author int, publisher int",
                ("a", 1, 10),
                ("b", 9, None),
                ("b", 1, None),
            ),
            "publishers": frame(
                "id int, owners array<int>",
                (10, [1, 2, 2, None, 8, 8]),
                (11, [3]),
                (12, None),
            ),
            "people": frame(
                "name string, id int",
                ("p", 1),
                ("q", 2),
                ("q", 2),
                ("r", 3),
                ("s", 4),
                ("t", None),
            ),
        }

    def test_semi_extract_keeps_duplicates_and_follows_array_references(self, tables):
        owners_df = semi_extract(tables["people"], tables["publishers"], "id", "owners")
        assert to_row_multiset(owners_df) == to_row_multiset(
            [("p", 1), ("q", 2), ("q", 2), ("r", 3)]
        )

    def test_closure_does_not_duplicate_rows_reachable_by_multiple_paths(self, tables):
        closure = reference_closure("books", tables["books"], tables, self.LINKS)
        assert list(closure) == ["books", "people", "publishers"]
        assert to_row_multiset(closure["people"]) == to_row_multiset(
            [("p", 1), ("q", 2), ("q", 2)]
        )

    def test_closure_is_computed_per_scope(self, tables):
        closure = reference_closure(
            "books", tables["books"], tables, self.LINKS, scope=["shelf"]
        )
        assert to_row_multiset(closure["people"]) == to_row_multiset(
            [("p", 1, "a"), ("q", 2, "a"), ("q", 2, "a"), ("p", 1, "b")]
        )

    def test_rejects_cyclic_foreign_keys(self, tables):
        with pytest.raises(ValueError, match="cycle"):
            reference_closure(
                "books",
                tables["books"],
                tables,
                [*self.LINKS, ForeignKey("people", "id", "books", "author")],
            )

    def test_dangling_references_count_rows_not_elements(self, tables):
        assert to_row_multiset(
            find_dangling_references(tables, self.LINKS[2])
        ) == to_row_multiset([(8, 1)])

    def test_rows_with_null_keys_are_unreferenced(self, tables):
        assert to_row_multiset(
            unreferenced_rows(tables, "people", self.LINKS)
        ) == to_row_multiset([("s", 4), ("t", None)])
