"""Test query plan properties that don't matter for small tables but are essential at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfmark import jobs
from shelfmark.operators import vocabulary
from shelfmark.operators.dedup import deduplicate_with_counts
from shelfmark.plans import samples
from shelfmark.plans.browsing.narrowing import write_narrow_tables
from shelfmark.plans.exporting import selections
from shelfmark.plans.exporting.bundles import plan_mask_archives
from shelfmark.sources import archives, objects
from shelfmark.sources.inputs import InputFolder
from shelfmark.sources.locations import resolve_location
from shelfmark.sources.workspace import release_staged, restage, stage
from tests.support import get_final_plan, explain_plan


def test_branch_diff_deduplicates_only_edited_assets(like_a_cluster, sample):
    above_join, _, join_inputs = explain_plan(
        jobs.branch_diff(like_a_cluster, sample)
    ).partition("LeftSemi")
    assert "Window" in above_join and not re.search("Window|SortAggregate", join_inputs)


def test_distinct_page_limit_is_applied_before_shuffle(spark, sample):
    plan = explain_plan(samples.read_page_after(spark, sample))
    assert re.search("WindowGroupLimit.*100, Partial", plan.rpartition("Exchange")[2])


def test_checks_short_circuit_on_first_violation(spark, sample):
    assert (
        explain_plan(
            jobs.has_null(spark, sample, columns=["assets.uri", "assets.width"])
        ).count("LocalLimit 1")
        == 2
    )
    assert "LocalLimit 1" in explain_plan(
        jobs.has_duplicates(spark, sample, keys="assets.uri")
    )


def test_deduplication_shuffles_full_rows_once(like_a_cluster, sample):
    df = InputFolder(like_a_cluster, sample)["categories"]
    plan = get_final_plan(deduplicate_with_counts(df, ["name"], "category_id"))
    assert "ReusedExchange" in plan and "min_by" not in plan


def test_rows_without_array_elements_bypass_join(like_a_cluster, sample, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_INLINED_ROWS", 1)
    inputs = InputFolder(like_a_cluster, sample)
    df = inputs["annotations"].select("category_ids")
    flagged_df = vocabulary.flag_unknown_elements(
        df, "category_ids", inputs["categories"], "category_id", "odd"
    )
    assert re.search(
        r"Union.*Exchange.*Filter [^\n]*size\(category_ids",
        explain_plan(flagged_df),
        re.DOTALL,
    )


def test_write_narrow_tables_scans_input_twice_regardless_of_table_count(spark, output):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = (
        spark.range(0, 50, 1, 1)
        .mapInArrow(count_scans, "id long")
        .withColumn("kind", F.col("id") % 5)
    )
    assert len(write_narrow_tables(df, "kind", output)) == 5
    assert scan_count.value == 2


def test_write_narrow_tables_rejects_high_cardinality_column(spark, output):
    with pytest.raises(ValueError, match="more than 1000 values"):
        write_narrow_tables(spark.range(5_000), "id", output)


def test_archiving_pushes_down_bucket_filter_and_scales_partitions_by_size(
    spark, sample, monkeypatch
):
    inputs = InputFolder(spark, sample)
    planned_entries, _ = plan_mask_archives(
        inputs["annotations"], inputs["stored_objects"].filter("bucket = 'masks'")
    )
    planned_entries = planned_entries.withColumn("archive_name", F.col("entry_name"))
    monkeypatch.setattr(
        archives,
        "_BYTES_PER_TASK",
        planned_entries.agg(F.sum("size_bytes")).first()[0] / 8.5,
    )
    with archives.entries_by_archive(
        planned_entries, inputs["stored_objects"]
    ) as entries:
        plan = explain_plan(entries, "formatted")
    assert re.search(
        r"PushedFilters:.*EqualTo\(bucket,masks\).*GreaterThanOrEqual\(object_name",
        plan,
    )
    assert re.search(r"hashpartitioning\(archive_name#\d+, 9\)", plan)


def test_delivery_report_shuffles_annotation_keys_once(like_a_cluster, awkward):
    report = jobs.deliver_selection(
        like_a_cluster, awkward, annotation_ids="annotations"
    )
    assert (
        explain_plan(report.filter("table_name = 'annotations'")).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    ("listed", "every", "join"),
    [(5_000_000, 500_000, "BroadcastHashJoin"), (150_000, 1, "SortMergeJoin")],
)
def test_join_strategy_depends_on_id_count_not_source_size(
    spark, monkeypatch, listed, every, join
):
    monkeypatch.setattr(selections, "stage", lambda df, **_: df)
    id_col = F.col("id").cast("string").alias("annotation_id")
    ids = spark.range(listed).filter(F.col("id") % every == 0).select(id_col)
    selected_df = selections.get_related_rows(
        {"annotations": spark.range(10).select(id_col)}, ids, links=()
    )["annotations"]
    assert join in explain_plan(selected_df)
    assert selected_df.count() == len(range(0, 10, every))


def test_folder_listing_is_parallelized_across_tasks(spark, tmp_path):
    for i in range(45):
        (tmp_path / f"set{i}").mkdir()
        (tmp_path / f"set{i}" / "a.jpg").touch()
    # Each listing task writes one file: one task for the root folder and four for its subfolders.
    assert len(objects.list_folder(spark, tmp_path, "media").inputFiles()) == 1 + 4


def test_restage_deletes_superseded_staging_files_and_preserves_external_tables(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    external_df = spark.read.parquet(f"{tmp_path}/theirs")
    staged_df = stage(external_df)
    staged_files = staged_df.inputFiles()
    restaged_df = restage(staged_df, staged_df, external_df)
    release_staged(staged_df)
    assert not any(resolve_location(spark, file).exists() for file in staged_files)
    assert restaged_df.count() == external_df.count() == 3
