"""Test approximate aggregations against exact results, and models against held-out rows."""

from __future__ import annotations

import math
import statistics
from collections import ChainMap, Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.plans.models.durations import estimate_durations
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.locations import resolve_location
from shelfmark.sources.manifests import read_manifest
from tests.awkward import write_tables
from tests.support import (
    to_row_multiset,
    read_input_rows,
    read_input,
    read_stored_objects_by_uri,
)

parametrize_inputs = pytest.mark.parametrize(
    "data", ["sample", "awkward", "empty"], indirect=True
)


def all_positive_finite(*numbers: float | None) -> bool:
    return all(number is not None and 0 < number < math.inf for number in numbers)


def get_boxes_with_area(data: str) -> list[dict]:
    """Return annotations whose bounding box has a positive, finite size, with the box fields flattened."""
    boxes = (
        row | ((row["geometry"] or {}).get("bbox2d") or {})
        for row in read_input_rows(data, "annotations")
    )
    return [
        box for box in boxes if all_positive_finite(box.get("width"), box.get("height"))
    ]


@parametrize_inputs
def test_approx_distinct_counts_are_within_five_percent(spark, data):
    report = jobs.approx_distinct_keys(spark, data).collect()
    assert len(report) == 8
    for row in report:
        values = (
            read_input(data, row.table_name)[row.column_name].drop_null().to_pylist()
        )
        assert row.value_count == len(values)
        assert abs(row.distinct_estimate - len(set(values))) <= 0.05 * len(set(values))


@parametrize_inputs
def test_approx_heavy_keys_finds_all_heavy_hitters_and_no_rare_keys(spark, data):
    report = jobs.approx_heavy_keys(spark, data).collect()
    annotations = read_input(data, "annotations")
    one_percent = len(annotations) / 100
    for column in ("asset_id", "category_id"):
        counts = Counter(annotations[column].drop_null().to_pylist())
        estimates = {
            row.key_value: row.row_estimate
            for row in report
            if row.column_name == column
        }
        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= one_percent
        }
        for value, estimate in estimates.items():
            assert abs(estimate - counts[value]) <= one_percent / 2 <= counts[value]


@parametrize_inputs
def test_approx_quantile_rank_error_is_within_one_percent(spark, data):
    areas_by_category = defaultdict(list)
    for box in get_boxes_with_area(data):
        if box["category_id"] is not None and box["coord_sys"] == "pixel":
            areas_by_category[box["category_id"]].append(box["width"] * box["height"])
    for category_id, box_count, *estimates in jobs.approx_size_quantiles(
        spark, data
    ).collect():
        areas = areas_by_category.pop(category_id)
        assert box_count == len(areas)
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((10, 50, 90, 99), estimates, strict=True):
            assert estimate in areas
            assert 100 * sum(area <= estimate for area in areas) >= (
                percentile - 1
            ) * len(areas)
            assert 100 * sum(area < estimate for area in areas) <= (
                percentile + 1
            ) * len(areas)
    assert not areas_by_category


class TestCategories:
    @staticmethod
    def boxes_by_role(data: str) -> dict[str, dict[str, dict]]:
        dataset_by_asset = {
            row["asset_id"]: row["data_name"] for row in read_input_rows(data, "assets")
        }
        known_category_ids = {
            row["category_id"] for row in read_input_rows(data, "categories")
        }
        splits = defaultdict(dict)
        for box in get_boxes_with_area(data):
            if (
                box["annotation_type"] == "bbox2d"
                and box["asset_id"] in dataset_by_asset
            ):
                box["data_name"] = dataset_by_asset[box["asset_id"]]
                if box["category_id"] is None:
                    splits["unlabelled"][box["annotation_id"]] = box
                elif box["category_id"] in known_category_ids:
                    splits["held_out" if box["annotation_id"][-1] in "01" else "learn"][
                        box["annotation_id"]
                    ] = box
        return splits

    @parametrize_inputs
    def test_held_out_and_unlabelled_boxes_get_category_from_training_set(
        self, spark, data
    ):
        splits = self.boxes_by_role(data)
        report = jobs.suggest_missing_category(spark, data).collect()
        expected = [
            (key, split == "held_out")
            for split in ("held_out", "unlabelled")
            for key in splits[split]
        ]
        assert to_row_multiset([row[:2] for row in report]) == to_row_multiset(expected)
        assert {row.suggested_category_id for row in report} <= {
            box["category_id"] for box in splits["learn"].values()
        }

    def test_accuracy_exceeds_per_dataset_majority_class_baseline(
        self, spark, sample, output
    ):
        splits = self.boxes_by_role(sample)
        labels_by_dataset = defaultdict(list)
        for box in splits["learn"].values():
            labels_by_dataset[box["data_name"]].append(box["category_id"])
        majority_class = {
            name: statistics.mode(labels) for name, labels in labels_by_dataset.items()
        }
        suggestions = dict(
            jobs.suggest_missing_category(spark, sample, output=output)
            .drop("is_held_out")
            .collect()
        )
        held_out = splits["held_out"].values()
        accuracy = statistics.mean(
            suggestions[box["annotation_id"]] == box["category_id"] for box in held_out
        )
        baseline = statistics.mean(
            majority_class.get(box["data_name"]) == box["category_id"]
            for box in held_out
        )
        assert len(held_out) >= 500
        assert accuracy >= baseline + 0.05
        assert read_manifest(resolve_location(spark, output) / "scores", 1)[
            "accuracy"
        ] == pytest.approx(accuracy)

    def test_held_out_labels_do_not_leak_into_suggestions(self, spark, sample):
        inputs = InputFolder(spark, sample)
        is_held_out = F.col("annotation_id").isin(
            *self.boxes_by_role(sample)["held_out"]
        )
        new_label = F.when(
            is_held_out, inputs["categories"].first().category_id
        ).otherwise(F.col("category_id"))
        relabelled = ChainMap(
            {"annotations": inputs["annotations"].withColumn("category_id", new_label)},
            inputs,
        )
        suggestions = to_row_multiset(jobs.suggest_missing_category(spark, inputs))
        assert (
            to_row_multiset(jobs.suggest_missing_category(spark, relabelled))
            == suggestions
        )

    def test_suggestion_is_null_without_training_data(self, spark, tmp_path):
        geometry = {"bbox2d": {"width": 1.0, "height": 1.0}}
        box = {
            "annotation_id": "a",
            "annotation_type": "bbox2d",
            "asset_id": 1,
            "geometry": geometry,
        }
        data = write_tables(
            tmp_path, {"annotations": [box], "assets": [{"asset_id": 1}]}
        )
        assert jobs.suggest_missing_category(spark, data).collect() == [
            ("a", False, None)
        ]


class TestDurations:
    @parametrize_inputs
    def test_held_out_and_missing_durations_get_finite_positive_estimates(
        self, spark, data
    ):
        files = read_stored_objects_by_uri(data)
        videos = [
            asset
            for asset in read_input_rows(data, "assets", "asset_id")
            if asset["source_type"] == "video" and asset["uri"] in files
            if all_positive_finite(
                asset["width"],
                asset["height"],
                asset["frame_rate"],
                files[asset["uri"]]["size_bytes"],
            )
        ]
        expected = [
            video
            for video in videos
            if video["asset_id"] % 5 == 0 or not all_positive_finite(video["duration"])
        ]
        report = jobs.estimate_missing_duration(spark, data).collect()
        assert to_row_multiset([row[:2] for row in report]) == to_row_multiset(
            [
                (video["asset_id"], all_positive_finite(video["duration"]))
                for video in expected
            ]
        )
        assert all_positive_finite(*(row.estimated_duration for row in report))

    def test_held_out_estimates_are_accurate_without_target_leakage(
        self, spark, data_root
    ):
        inputs = InputFolder(spark, data_root / "sf0.1")
        durations = dict(inputs["assets"].select("asset_id", "duration").collect())
        report = jobs.estimate_missing_duration(spark, inputs).collect()
        relative_errors = [
            abs(row.estimated_duration / durations[row.asset_id] - 1)
            for row in report
            if row.is_held_out
        ]
        assert len(relative_errors) >= 15
        assert statistics.median(relative_errors) <= 0.25

        scaled_assets = inputs["assets"].withColumn(
            "duration", F.expr("duration * if(asset_id % 5 = 0, 100, 1)")
        )
        assert to_row_multiset(
            jobs.estimate_missing_duration(
                spark, ChainMap({"assets": scaled_assets}, inputs)
            )
        ) == to_row_multiset(report)

    def test_resolution_weight_increases_with_sample_count(self, frame):
        schema = "width int, height int, frame_rate double, size_bytes bigint, duration double"
        baseline_rows = [(1, 1, 1.0, 1, 1.0)] * 200
        low_bitrate_rows = [
            (count, 1, 1.0, count, math.e)
            for count in (10, 29, 30)
            for _ in range(count)
        ]
        videos = frame(
            schema, *((width, 1, 1.0, width, None) for width in (2, 10, 29, 30))
        )
        estimates = (
            estimate_durations(videos, frame(schema, *baseline_rows, *low_bitrate_rows))
            .orderBy("width")
            .collect()
        )
        assert [math.log(row.estimated_duration) for row in estimates] == pytest.approx(
            [0, 10 / 20, 29 / 39, 30 / 40]
        )
