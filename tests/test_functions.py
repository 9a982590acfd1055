"""Edge case tests for column expressions."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import addresses, annotations, json_text, values
from shelfmark.functions.columns import first_matching_rule
from shelfmark.functions.nested import leaf_paths, project_leaves
from tests.awkward import INFINITY, NAN


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression maps each input in `cases` to its expected output."""

    def assert_cases(expression, data_type: str, cases: dict) -> None:
        rows = (
            frame(f"value {data_type}", *[(value,) for value in cases])
            .select(expression(F.col("value")))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_cases


def test_is_address_requires_bucket_and_object_name(check):
    malformed = [None, "", "s3a://b", "s3a://b/", "s3a:///n", "S3A://b/n", " s3a://b/n"]
    check(
        addresses.is_address,
        "string",
        {"s3a://b/n": True, "s3a://b/\n": True} | dict.fromkeys(malformed, False),
    )


def test_extension_starts_at_last_dot_of_basename(check):
    check(
        addresses.extension,
        "string",
        {"a.b.c": ".c", "d.d/a": "", ".hidden": ".hidden", "a.": ".", "": ""},
    )
    check(
        addresses.without_extension,
        "string",
        {"a.b.c": "a.b", "d.d/a": "d.d/a", ".hidden": "", "😀.png": "😀"},
    )


def test_folder_paths_preserve_slashes(check):
    check(
        addresses.parent_folder,
        "string",
        {"a/b/c": "a/b/", "c": "", "a/": "a/", "/c": "/"},
    )
    check(
        addresses.enclosing_folders,
        "string",
        {"": [""], "a/b/": ["", "a/", "a/b/"], "a//": ["", "a/", "a//"]},
    )


def test_media_type_matches_extension_case_insensitively(check):
    cases = {
        "a.JPG": "image",
        "a.png": "image",
        "a.Mp4": "video",
        "a.pcd": "point_cloud",
        "a.jpeg": None,
        "jpg": None,
    }
    check(addresses.media_type, "string", cases)


def test_megabytes_rounds_half_to_even_at_any_magnitude(check):
    check(
        values.megabytes,
        "bigint",
        {0: 0.0, 65_536: 0.062, 196_608: 0.188, 2**55 + 65_536: 2**35 + 0.062},
    )


def test_normal_form_trims_only_spaces_and_skips_unicode_normalization(check):
    cases = {
        " CAR ": "car",
        "\tCar": "\tcar",
        "É": "é",
        "E\u0301": "e\u0301",
        " ": None,
        None: None,
    }
    check(values.normal_form, "string", cases)


def test_nan_and_infinity_are_not_finite_positive(check):
    cases = {5e-324: True, 0.0: False, NAN: False, INFINITY: False, None: None}
    check(values.is_finite_positive, "double", cases)


def test_day_and_month_are_computed_in_utc(check):
    just_after_midnight = datetime(2025, 1, 1, 0, 0, 1, tzinfo=UTC)
    check(
        values.utc_day, "timestamp", {just_after_midnight: date(2025, 1, 1), None: None}
    )
    check(values.utc_month, "timestamp", {just_after_midnight: "2025-01", None: None})


def test_split_names_are_mapped_between_tables(check):
    check(
        annotations.listed_split,
        "string",
        {"val": "valid", "valid": "valid", "Train": None, "undef": None},
    )
    check(
        annotations.annotated_split,
        "string",
        {"valid": "val", "Train": "Train", None: None},
    )


def test_first_matching_rule_respects_order_and_treats_null_as_no_match(check):
    def classify_size(value):
        return first_matching_rule(
            {"large": value > 10, "positive": value > 0}, "other"
        )

    check(classify_size, "int", {11: "large", 1: "positive", 0: "other", None: "other"})


def test_label_ids_merges_both_columns_without_nulls_or_duplicates(frame):
    df = frame(
        "category_id bigint, category_ids array<bigint>",
        (1, [2, None, 1]),
        (None, None),
        (3, None),
    )
    assert [row[0] for row in df.select(annotations.label_ids()).collect()] == [
        [1, 2],
        [],
        [3],
    ]


def test_uuids_are_valid_and_deterministic(spark):
    uuids_df = spark.range(500).select(
        values.name_based_uuid(F.lit("import"), F.col("id"))
    )
    ids = [uuid.UUID(row[0]) for row in uuids_df.collect()]
    assert len(set(ids)) == 500
    assert {(uid.version, uid.variant) for uid in ids} == {(8, uuid.RFC_4122)}
    assert [row[0] for row in uuids_df.collect()] == list(map(str, ids))


class TestJsonRecords:
    DDL = "text string, number double, at timestamp, inner struct<at: timestamp, list: array<double>, gone: int>"
    SKIPPED_BY_LOCAL_CLOCKS = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    ROWS = (
        ('[雾 "😀"]\n', NAN, SKIPPED_BY_LOCAL_CLOCKS, None),
        (
            "",
            1e308,
            None,
            {
                "at": SKIPPED_BY_LOCAL_CLOCKS.replace(microsecond=120_000),
                "list": [None, -INFINITY],
            },
        ),
    )

    def test_serializes_nulls_unicode_timestamps_and_non_finite_floats(self, frame):
        df = frame(self.DDL, *self.ROWS)
        first, second = (
            row[0] for row in df.select(json_text.json_record(df.schema)).collect()
        )
        assert '"[雾 \\"😀\\"]\\n"' in first
        assert json.loads(first) == {
            "text": '[雾 "😀"]\n',
            "number": "NaN",
            "at": "2024-03-10 02:30:00",
            "inner": None,
        }
        inner = {
            "at": "2024-03-10 02:30:00.120000",
            "list": [None, "-Infinity"],
            "gone": None,
        }
        assert json.loads(second) == {
            "text": "",
            "number": 1e308,
            "at": None,
            "inner": inner,
        }

    def test_partial_record_matches_record_of_projected_row(self, frame):
        df = frame(self.DDL, *self.ROWS)
        selected_paths = leaf_paths(df.schema)[:-1]
        projected_df = df.select(*project_leaves(selected_paths))
        partial_df = df.select(
            json_text.partial_json_record(
                df.schema, F.lit([1] * len(selected_paths) + [0])
            )
        )
        assert (
            partial_df.collect()
            == projected_df.select(json_text.json_record(projected_df.schema)).collect()
        )
