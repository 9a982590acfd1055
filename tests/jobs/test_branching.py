"""Test branch merges against a pure-Python reference implementation that merges full table snapshots."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from shelfmark import jobs
from shelfmark.errors import KeyViolation
from shelfmark.plans.branching.logs import Branch, get_identity_column
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.schemas import (
    ASSETS,
    BRANCH_EDITS,
    CATALOGUE_TABLES,
    EDIT_LOGS,
    LICENSES,
    Table,
)
from tests.awkward import write_tables
from tests.support import to_row_multiset, frozen, read_input_rows


def version(
    data: str, branch: str | None, table: Table = ASSETS
) -> dict[object, tuple]:
    """Return a branch's rows indexed by key, or the base table's rows if `branch` is None."""

    def to_keyed_row(row: dict) -> tuple:
        values = frozen([row[name] for name in table.columns])
        return row.get(get_identity_column(table), values), (
            None if row.get("is_delete") else values
        )

    edit_log = read_input_rows(data, EDIT_LOGS[table].name)
    edits = [
        edit
        for edit in edit_log
        if (edit["branch"], edit.get("table_name", table.name)) == (branch, table.name)
    ]
    edits.sort(key=lambda edit: (edit["committed_at"], edit["edit_id"]))
    rows = dict(map(to_keyed_row, read_input_rows(data, table.name) + edits))
    return {key: row for key, row in rows.items() if row and key is not None}


def expected_merge(base: dict, source: dict, target: dict) -> tuple[dict, set, int]:
    """Run a three-way merge and return the merged rows, the keys of applied changes and the conflict count."""
    changed_keys = [
        key for key in base.keys() | source.keys() if source.get(key) != base.get(key)
    ]
    applied_keys = {key for key in changed_keys if target.get(key) == base.get(key)}
    conflict_count = sum(
        target.get(key) not in (base.get(key), source.get(key)) for key in changed_keys
    )
    rows = target | {key: source.get(key) for key in applied_keys}
    return {key: row for key, row in rows.items() if row}, applied_keys, conflict_count


def write_tables_with_edits(
    folder, tables: dict[str, list[dict]], *edits: tuple[str, Table, dict]
) -> str:
    edit_logs = defaultdict(list)
    for edit_id, (branch, table, row) in enumerate(edits):
        header = {
            "edit_id": edit_id,
            "committed_at": datetime(2025, 6, 1, tzinfo=UTC),
            "is_delete": False,
        }
        edit_logs[EDIT_LOGS[table].name].append(
            header | {"branch": branch, "table_name": table.name} | row
        )
    return write_tables(folder, tables | edit_logs)


def make_location_edit(asset_id: int, branch: str) -> tuple[str, Table, dict]:
    """Build an edit that sets the asset's location to the branch name."""
    return branch, ASSETS, {"asset_id": asset_id, "location": branch}


def read_asset_locations(spark, output: str, branch: str) -> dict[int, str]:
    return dict(
        Branch(Catalogue(spark, output), branch)["assets"]
        .select("asset_id", "location")
        .collect()
    )


@pytest.mark.parametrize("data", ["sample", "awkward"], indirect=True)
def test_merge_updates_merged_targets_and_leaves_skipped_targets_unchanged(
    spark, data, output
):
    report = jobs.merge_branch_to_all(spark, data, output=output).collect()
    catalogue = Catalogue(spark, output)
    assert {row.outcome for row in report} == {"merged", "skipped"}
    appended_counts = dict(
        catalogue.added_since(1, BRANCH_EDITS).groupBy("branch").count().collect()
    )
    assert appended_counts == {
        row.target_branch: row.changes_taken for row in report if row.changes_taken
    }

    base = version(data, None)
    main = version(data, "main")
    assert to_row_multiset(catalogue.read(ASSETS)) == to_row_multiset(
        read_input_rows(data, "assets")
    )
    for target in (row.target_branch for row in report if row.outcome == "merged"):
        rows, _, _ = expected_merge(base, main, version(data, target))
        assert to_row_multiset(Branch(catalogue, target)["assets"]) == to_row_multiset(
            list(rows.values())
        )


def test_merges_are_cumulative_and_idempotent(spark, tmp_path, output):
    edits = [
        make_location_edit(1, "main"),
        make_location_edit(2, "fix"),
        make_location_edit(3, "dev"),
    ]
    data = write_tables_with_edits(
        tmp_path, {"assets": [{"asset_id": n} for n in (1, 1, 2, 3, 4, 4)]}, *edits
    )
    jobs.merge_branch_to_all(spark, data, output=output)
    jobs.merge_branch_to_all(spark, data, source="fix", output=output)
    assert read_asset_locations(spark, output, "dev") == {
        1: "main",
        2: "fix",
        3: "dev",
        4: None,
    }
    version_before_rerun = Catalogue(spark, output).version
    rerun_df = jobs.merge_branch_to_all(spark, data, source="fix", output=output)
    assert to_row_multiset(rerun_df) == to_row_multiset(
        [("dev", "merged", 0, 0, 4), ("main", "merged", 0, 0, 4)]
    )
    assert Catalogue(spark, output).version == version_before_rerun


def test_conflict_in_licenses_skips_merge_for_all_tables(spark, tmp_path, output):
    def make_row(table: Table, key: int) -> dict:
        return {
            table.columns[0]: (
                str(key) if table.ddl.split()[1].startswith("string") else key
            )
        }

    edits = [
        ("clashing", LICENSES, make_row(LICENSES, 1) | {"name": "mine"}),
        ("clean", LICENSES, make_row(LICENSES, 3)),
    ]
    edits += [("no branch at all", LICENSES, {"name": "without a key"})]
    for table in CATALOGUE_TABLES:
        edits += [
            ("main", table, make_row(table, 1) | {"is_delete": True}),
            ("main", table, make_row(table, 2)),
        ]
    data = write_tables_with_edits(
        tmp_path,
        {table.name: [make_row(table, 1)] * 2 for table in CATALOGUE_TABLES},
        *edits,
    )

    assert to_row_multiset(
        jobs.merge_whole_catalogue(spark, data, output=output)
    ) == to_row_multiset(
        [
            ("clashing", table.name, "skipped", int(table == LICENSES), 0, 1)
            for table in CATALOGUE_TABLES
        ]
        + [
            ("clean", table.name, "merged", 0, 2, 1 + (table == LICENSES))
            for table in CATALOGUE_TABLES
        ]
    )
    catalogue = Catalogue(spark, output)
    assert catalogue.version == 2
    for table in CATALOGUE_TABLES:
        for branch, expected_keys in (
            ("clashing", [1]),
            ("clean", [2, 3] if table == LICENSES else [2]),
        ):
            assert (
                sorted(
                    int(row[0])
                    for row in Branch(catalogue, branch)[table.name].collect()
                )
                == expected_keys
            )


def test_whole_catalogue_merge_matches_reference_implementation(spark, sample):
    report = jobs.merge_whole_catalogue(spark, sample).collect()
    base_and_source = {
        table: (version(sample, None, table), version(sample, "main", table))
        for table in CATALOGUE_TABLES
    }
    expected = []
    for target in {row.target_branch for row in report}:
        target_rows = {
            table: version(sample, target, table) for table in base_and_source
        }
        merge_results = {
            table: expected_merge(*base_and_source[table], target_rows[table])
            for table in base_and_source
        }
        is_skipped = any(
            conflict_count for _, _, conflict_count in merge_results.values()
        )
        for table, (rows, applied_keys, conflict_count) in merge_results.items():
            outcome = (
                ("skipped", conflict_count, 0, len(target_rows[table]))
                if is_skipped
                else ("merged", 0, len(applied_keys), len(rows))
            )
            expected.append((target, table.name, *outcome))
    assert {row.outcome for row in report} == {"merged", "skipped"}
    assert to_row_multiset(report) == to_row_multiset(expected)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
def test_integrate_branches_merges_sources_sequentially(spark, data, output):
    base = merged = version(data, None)
    source_by_key = {}
    for source in sorted(
        {edit["branch"] for edit in read_input_rows(data, "branch_edits")},
        key=lambda b: (b != "main", b),
    ):
        rows, applied_keys, conflict_count = expected_merge(
            base, version(data, source), merged
        )
        if not conflict_count:
            merged, source_by_key = rows, source_by_key | dict.fromkeys(
                applied_keys, source
            )
    null_row = (None,) * len(ASSETS.columns)
    expected = [
        (key, key in merged, source_by_key.get(key), *merged.get(key, null_row)[1:])
        for key in base | merged
    ]
    assert to_row_multiset(
        jobs.integrate_branches(spark, data, output=output)
    ) == to_row_multiset(expected)


def test_integrate_branches_respects_source_order_and_is_idempotent(
    spark, tmp_path, output, caplog
):
    edits = [
        make_location_edit(1, "a"),
        make_location_edit(2, "a"),
        make_location_edit(1, "b"),
        make_location_edit(3, "c"),
    ]
    data = write_tables_with_edits(tmp_path, {}, *edits)
    options = {"target": "all", "sources": ["b", "a", "c"], "output": output}
    first_result = to_row_multiset(jobs.integrate_branches(spark, data, **options))
    first_version = Catalogue(spark, output).version
    assert read_asset_locations(spark, output, "all") == {1: "b", 3: "c"}
    assert "'a' into 'all': skipped, 1 conflicts" in caplog.text
    assert (
        to_row_multiset(jobs.integrate_branches(spark, data, **options)),
        Catalogue(spark, output).version,
    ) == (first_result, first_version)


def test_non_conflict_error_aborts_merge(spark, tmp_path, output):
    data = write_tables_with_edits(
        tmp_path,
        {},
        ("main", ASSETS, {"location": "no id"}),
        ("other", ASSETS, {"asset_id": 1}),
    )
    with pytest.raises(KeyViolation, match="must not be null"):
        jobs.merge_branch_to_all(spark, data, output=output)
    assert Catalogue(spark, output).read(BRANCH_EDITS).count() == 2


def test_renumbering_persists_new_ids_and_resolves_insert_conflicts(
    spark, awkward, output
):
    id_mapping = dict(
        jobs.renumber_clashing_inserts(spark, awkward, output=output)
        .drop("data_name", "uri")
        .collect()
    )
    expected = [
        (id_mapping.get(key, key), *row[1:])
        for key, row in version(awkward, "review").items()
    ]
    catalogue = Catalogue(spark, output)
    assert id_mapping
    assert to_row_multiset(Branch(catalogue, "review")["assets"]) == to_row_multiset(
        expected
    )
    assert (
        jobs.merge_dry_run(spark, catalogue)
        .filter("target_branch = 'review' AND kind = 'both_added'")
        .isEmpty()
    )


def test_assets_as_of_matches_history_validity_intervals(spark, sample):
    as_of = datetime(2025, 6, 20, 12, tzinfo=UTC)
    history_df = jobs.asset_history(spark, sample)
    has_started = history_df.valid_from.isNull() | (history_df.valid_from <= as_of)
    valid_df = history_df.filter(
        has_started & (history_df.valid_to.isNull() | (history_df.valid_to > as_of))
    )
    columns = ["asset_id", "data_name", "uri", "location"]
    assert to_row_multiset(
        jobs.assets_as_of(spark, sample, moment=as_of).select(columns)
    ) == to_row_multiset(valid_df.select(columns))
