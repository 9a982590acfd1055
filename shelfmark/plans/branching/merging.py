"""Atomic multi-table branch merges: a target receives either all of the source's changes or none.

A row conflicts if its source, target and base versions all differ. A merge appends only the changes missing from
the target to the stored edit logs, so its cost scales with those changes, and merges are cumulative and idempotent.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import KeyViolation
from shelfmark.functions.columns import Names, as_list
from shelfmark.operators.combining import union_all
from shelfmark.operators.dedup import keep_one_per_key
from shelfmark.operators.links import semi_extract
from shelfmark.operators.versions import (
    changes_to_edits,
    find_overlapping_changes,
    compute_net_changes,
)
from shelfmark.plans.branching.logs import (
    Branch,
    list_edited_branches,
    get_identity_column,
    build_edit_log_changes,
    get_edit_log_tables,
    filter_by_branches,
    read_edit_log,
    with_identity_column,
)
from shelfmark.plans.common import (
    MAIN,
    build_asset_lookup,
    prepend_literal_columns,
    load_catalogue,
)
from shelfmark.session import run_in_parallel, map_in_parallel
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, create_small_dataframe
from shelfmark.sources.schemas import ASSETS, BRANCH_EDITS, CATALOGUE_TABLES, Table
from shelfmark.sources.workspace import short_lived_scratch, stage

logger = logging.getLogger(__name__)

# Lineage of merged asset changes: the source branch and the catalogue version of each merge.
TAKEN_ASSETS = Table(
    "taken_assets", "branch string, asset_id bigint, taken_from string, version bigint"
)

_MERGE_REPORT_SCHEMA = """target_branch string, table_name string, outcome string, conflicts bigint, changes_taken bigint,
    row_count bigint"""


class MergeOutcome(NamedTuple):
    """Merge result for one table of a target branch. `growth` is its post-merge row count minus the base's."""

    outcome: str
    conflicts: int
    changes_taken: int
    growth: int


def merge_into(
    catalogue: Catalogue,
    base_dfs: Mapping[Table, DataFrame],
    source: str,
    targets: Sequence[str],
) -> dict[tuple[str, Table], MergeOutcome]:
    """Merge `source` into each target in one commit. `base_dfs` must include the rows these branches edit.

    Each merge is dry-run first. A target with a conflict in any table is skipped and left unchanged. Any
    other error fails the job.
    """

    def stage_net_changes(table: Table) -> DataFrame:
        edit_log = filter_by_branches(read_edit_log(catalogue, table), source, *targets)
        return stage(
            compute_net_changes(
                with_identity_column(table, base_dfs[table]),
                with_identity_column(table, edit_log),
                get_identity_column(table),
            )
        )

    with short_lived_scratch():
        changes_by_table = dict(
            zip(base_dfs, map_in_parallel(catalogue.spark, stage_net_changes, base_dfs))
        )
        outcomes = _dry_run_merges(changes_by_table, source, targets)
        edits_by_table = {
            table: _get_unmerged_edits(
                changes, get_identity_column(table), source, targets_to_update
            )
            for table, changes in changes_by_table.items()
            if (
                targets_to_update := [
                    target
                    for target in targets
                    if outcomes[target, table].changes_taken
                ]
            )
        }
        writes = build_edit_log_changes(catalogue, edits_by_table)
        if ASSETS in edits_by_table:
            lineage = edits_by_table[ASSETS].withColumns(
                {"taken_from": F.lit(source), "version": F.lit(catalogue.version + 1)}
            )
            writes.append(
                catalogue.appending(TAKEN_ASSETS, TAKEN_ASSETS.complete(lineage))
            )
        catalogue.commit(*writes)
    return outcomes


def merge_to_all(
    catalogue: Catalogue, tables: Sequence[Table], source: str
) -> DataFrame:
    """Merge `source` into every other branch that has edited one of the tables.

    Returns one row per target_branch and table_name, with the outcome ('merged' or 'skipped'), conflicts,
    changes_taken from the source, and the target table's post-merge row_count.
    """
    spark = catalogue.spark
    base_dfs = {table: catalogue.read(table) for table in tables}
    targets = [
        branch for branch in list_edited_branches(catalogue, tables) if branch != source
    ]

    def count_base_rows(table: Table) -> int:
        return base_dfs[table].select(table.key or "*").distinct().count()

    outcomes, base_counts = run_in_parallel(
        spark,
        lambda: merge_into(catalogue, base_dfs, source, targets),
        lambda: dict(zip(tables, map_in_parallel(spark, count_base_rows, tables))),
    )
    report_rows = [
        (
            target,
            table.name,
            result.outcome,
            result.conflicts,
            result.changes_taken,
            base_counts[table] + result.growth,
        )
        for (target, table), result in outcomes.items()
    ]
    return create_small_dataframe(spark, report_rows, _MERGE_REPORT_SCHEMA)


def merge_sequentially(
    catalogue: Catalogue, sources: Sequence[str], target: str
) -> dict[str, MergeOutcome]:
    """Merge each source's asset changes into `target` in order, committing each merge before starting the next."""
    outcomes = {}
    with short_lived_scratch():
        base_assets = stage(
            semi_extract(
                catalogue.read(ASSETS),
                catalogue.read(BRANCH_EDITS),
                "asset_id",
                even=True,
            )
        )
        for source in sources:
            outcomes[source] = merge_into(
                catalogue, {ASSETS: base_assets}, source, [target]
            )[target, ASSETS]
            level = logging.WARNING if outcomes[source].conflicts else logging.INFO
            logger.log(
                level,
                "%r into %r: %s, %d conflicts, %d changes taken",
                source,
                target,
                *outcomes[source][:3],
            )
    return outcomes


def merge_branch_to_all(
    spark: SparkSession, data: Source, *, source: str = MAIN, output: str | None = None
) -> DataFrame:
    """Merge a branch's assets into every other branch, skipping targets with conflicts; report per target."""
    return merge_to_all(
        load_catalogue(spark, data, output, ASSETS, BRANCH_EDITS), [ASSETS], source
    ).drop("table_name")


def merge_whole_catalogue(
    spark: SparkSession, data: Source, *, source: str = MAIN, output: str | None = None
) -> DataFrame:
    """Atomically merge a branch into every other branch across all nine tables; report per target and table."""
    catalogue = load_catalogue(
        spark, data, output, *CATALOGUE_TABLES, *get_edit_log_tables(CATALOGUE_TABLES)
    )
    return merge_to_all(catalogue, CATALOGUE_TABLES, source)


def integrate_branches(
    spark: SparkSession,
    data: Source,
    *,
    target: str = "integrated-assets",
    sources: Names | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge asset changes from several branches into `target`, skipping branches that conflict with its current state.

    `sources` are merged in order: by default main, then all other branches by name. Each outcome is logged.
    Returns every asset in the base or the target, with is_present (whether it exists in the target), taken_from
    (its source branch) and its column values in the target.
    """
    catalogue = load_catalogue(spark, data, output, ASSETS, BRANCH_EDITS).create(
        {TAKEN_ASSETS: None}
    )
    if sources is None:
        sources = sorted(
            list_edited_branches(catalogue, [ASSETS]), key=lambda branch: branch != MAIN
        )
    merge_sequentially(
        catalogue, [source for source in as_list(sources) if source != target], target
    )

    merged_assets = Branch(catalogue, target)[ASSETS.name].withColumn(
        "is_present", F.lit(True)
    )
    lineage = keep_one_per_key(
        filter_by_branches(catalogue.read(TAKEN_ASSETS), target),
        "asset_id",
        [F.desc("version")],
    )
    return (
        merged_assets.join(
            build_asset_lookup(catalogue.read(ASSETS)), "asset_id", "full"
        )
        .join(lineage.select("asset_id", "taken_from"), "asset_id", "left")
        .select(
            "asset_id",
            F.col("is_present").isNotNull().alias("is_present"),
            "taken_from",
            *ASSETS.columns[1:],
        )
    )


def _dry_run_merges(
    changes_by_table: Mapping[Table, DataFrame], source: str, targets: Sequence[str]
) -> dict[tuple[str, Table], MergeOutcome]:
    stats = _compute_merge_stats(changes_by_table, source)
    if null_key_tables := [
        table_name for (_, table_name), counts in stats.items() if counts["keyless"]
    ]:
        raise KeyViolation(
            f"the key of an edit to {null_key_tables[0]} must not be null"
        )
    outcomes = {}
    for target in targets:
        has_conflicts = any(
            stats[target, table.name]["conflicts"] for table in changes_by_table
        )
        for table in changes_by_table:
            target_stats, source_stats = (
                stats[target, table.name],
                stats[source, table.name],
            )
            change_count, row_delta = (
                source_stats[metric] - target_stats[f"shared_{metric}"]
                for metric in ("changes", "growth")
            )
            merged = MergeOutcome(
                "merged", 0, change_count, target_stats["growth"] + row_delta
            )
            outcomes[target, table] = (
                MergeOutcome(
                    "skipped", target_stats["conflicts"], 0, target_stats["growth"]
                )
                if has_conflicts
                else merged
            )
    return outcomes


def _compute_merge_stats(
    changes_by_table: Mapping[Table, DataFrame], source: str
) -> dict[tuple[str, str], Counter]:
    """Count changes, net added rows, their overlap with `source`, conflicts and null keys per branch and table."""
    metric_dfs = []
    for table, changes in changes_by_table.items():
        key = get_identity_column(table)
        branch_metrics = changes.selectExpr(
            "branch", "1 AS changes", "growth", f"int({key} IS NULL) AS keyless"
        )
        overlap_metrics = find_overlapping_changes(changes, key, source).selectExpr(
            "branch",
            "1 AS shared_changes",
            "growth AS shared_growth",
            "int(is_conflict) AS conflicts",
        )
        metric_dfs.append(
            prepend_literal_columns(
                union_all([branch_metrics, overlap_metrics]), table_name=table.name
            )
        )
    metric_columns = metric_dfs[0].drop("branch", "table_name").columns
    totals = (
        union_all(metric_dfs)
        .groupBy("branch", "table_name")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    stats = defaultdict(Counter)
    for row in totals.fillna(0).collect():
        stats[row.branch, row.table_name].update(
            {name: row[name] for name in metric_columns}
        )
    return stats


def _get_unmerged_edits(
    changes: DataFrame, key: str, source: str, targets: Sequence[str]
) -> DataFrame:
    """Convert the source's changes into edits for each target, excluding rows that target has already changed."""
    candidates = filter_by_branches(changes, source).withColumn(
        "branch", F.explode(F.lit(list(targets)))
    )
    return changes_to_edits(
        candidates.join(changes.select("branch", key), ["branch", key], "left_anti"),
        key,
    )
