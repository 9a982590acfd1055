"""Re-exports all jobs in one namespace. Each takes `(spark, data)` and returns its report as a DataFrame."""

from shelfmark.plans.audits.geometry import geometry_audit
from shelfmark.plans.audits.keys import (
    asset_id_gaps,
    column_max,
    duplicate_keys,
    has_duplicates,
    has_null,
    lookup_cardinality_check,
    null_counts,
)
from shelfmark.plans.audits.references import dangling_references, unreferenced_rows
from shelfmark.plans.audits.splits import assets_in_several_splits, splits_audit
from shelfmark.plans.branching.conflicts import (
    merge_by_column,
    merge_dry_run,
    merge_versions,
    renumber_clashing_inserts,
)
from shelfmark.plans.branching.edits import (
    apply_branch_edits,
    branch_broken_references,
    branch_diff,
)
from shelfmark.plans.branching.listing import branch_tables, list_branches
from shelfmark.plans.branching.merging import (
    integrate_branches,
    merge_branch_to_all,
    merge_whole_catalogue,
)
from shelfmark.plans.browsing.extracts import (
    reference_closure,
    semi_extract,
    semi_extract_list_key,
)
from shelfmark.plans.browsing.lists import group_collect, group_collect_chunked
from shelfmark.plans.browsing.narrowing import drop_all_null_columns
from shelfmark.plans.browsing.pages import (
    assign_dense_ids,
    page_index,
    read_deep_page,
    read_page,
    read_page_after,
)
from shelfmark.plans.drills.recovery import bundle_resume, import_restart
from shelfmark.plans.exporting.bundles import (
    bundle_assets,
    bundle_masks,
    export_with_files,
)
from shelfmark.plans.exporting.changes import export_branch_changes
from shelfmark.plans.exporting.deliveries import deliver_selection
from shelfmark.plans.exporting.per_dataset import export_per_dataset
from shelfmark.plans.exporting.selections import (
    export_json_document,
    export_json_rows,
    export_selection,
    restore_export,
)
from shelfmark.plans.history.expiry import (
    expire_row_versions,
    expire_snapshots,
    expired_data_files,
    retention_summary,
)
from shelfmark.plans.history.lineage import (
    asset_history,
    assets_as_of,
    snapshot_changes,
    snapshot_lineage,
)
from shelfmark.plans.importing.datasets import import_dataset
from shelfmark.plans.importing.labels import import_annotations, import_categories
from shelfmark.plans.importing.uploads import import_assets, import_uploads
from shelfmark.plans.inventory.files import (
    file_inventory,
    folder_sizes,
    store_reconciliation,
)
from shelfmark.plans.loading.creation import create_catalogue
from shelfmark.plans.loading.quarantine import retry_quarantined
from shelfmark.plans.loading.screening import (
    load_annotations_checked,
    load_assets_checked,
)
from shelfmark.plans.models.categories import suggest_missing_category
from shelfmark.plans.models.durations import estimate_missing_duration
from shelfmark.plans.repairs.annotations import boxes_to_pixels, unify_categories
from shelfmark.plans.repairs.assets import relink_moved_files, renumber_assets
from shelfmark.plans.repairs.curation import curate_catalogue
from shelfmark.plans.repairs.datasets import (
    fix_dataset_names,
    refresh_import_log,
    withdraw_datasets,
)
from shelfmark.plans.repairs.duplicates import (
    keep_one_per_key,
    keep_one_per_shape,
    merge_duplicate_assets,
    same_asset_groups,
)
from shelfmark.plans.repairs.lookups import update_from_lookup
from shelfmark.plans.repairs.splits import (
    clean_split_lists,
    rebuild_splits,
    rebuild_splits_chunked,
)
from shelfmark.plans.reports.categories import category_counts, category_tree_counts
from shelfmark.plans.reports.estimates import (
    approx_distinct_keys,
    approx_heavy_keys,
    approx_size_quantiles,
)
from shelfmark.plans.reports.usage import dataset_summary, import_activity, sensor_usage
from shelfmark.streaming.annotations import stream_load_annotations, stream_split_counts
from shelfmark.streaming.edits import stream_apply_edits
from shelfmark.streaming.uploads import stream_register_assets, stream_upload_volume

__all__ = [
    "apply_branch_edits",
    "approx_distinct_keys",
    "approx_heavy_keys",
    "approx_size_quantiles",
    "asset_history",
    "asset_id_gaps",
    "assets_as_of",
    "assets_in_several_splits",
    "assign_dense_ids",
    "boxes_to_pixels",
    "branch_broken_references",
    "branch_diff",
    "branch_tables",
    "bundle_assets",
    "bundle_masks",
    "bundle_resume",
    "category_counts",
    "category_tree_counts",
    "clean_split_lists",
    "column_max",
    "create_catalogue",
    "curate_catalogue",
    "dangling_references",
    "dataset_summary",
    "deliver_selection",
    "drop_all_null_columns",
    "duplicate_keys",
    "estimate_missing_duration",
    "expire_row_versions",
    "expire_snapshots",
    "expired_data_files",
    "export_branch_changes",
    "export_json_document",
    "export_json_rows",
    "export_per_dataset",
    "export_selection",
    "export_with_files",
    "file_inventory",
    "fix_dataset_names",
    "folder_sizes",
    "geometry_audit",
    "group_collect",
    "group_collect_chunked",
    "has_duplicates",
    "has_null",
    "import_activity",
    "import_annotations",
    "import_assets",
    "import_categories",
    "import_dataset",
    "import_restart",
    "import_uploads",
    "integrate_branches",
    "keep_one_per_key",
    "keep_one_per_shape",
    "list_branches",
    "load_annotations_checked",
    "load_assets_checked",
    "lookup_cardinality_check",
    "merge_branch_to_all",
    "merge_by_column",
    "merge_dry_run",
    "merge_duplicate_assets",
    "merge_versions",
    "merge_whole_catalogue",
    "null_counts",
    "page_index",
    "read_deep_page",
    "read_page",
    "read_page_after",
    "rebuild_splits",
    "rebuild_splits_chunked",
    "reference_closure",
    "refresh_import_log",
    "relink_moved_files",
    "renumber_assets",
    "renumber_clashing_inserts",
    "restore_export",
    "retention_summary",
    "retry_quarantined",
    "same_asset_groups",
    "semi_extract",
    "semi_extract_list_key",
    "sensor_usage",
    "snapshot_changes",
    "snapshot_lineage",
    "splits_audit",
    "store_reconciliation",
    "stream_apply_edits",
    "stream_load_annotations",
    "stream_register_assets",
    "stream_split_counts",
    "stream_upload_volume",
    "suggest_missing_category",
    "unify_categories",
    "unreferenced_rows",
    "update_from_lookup",
    "withdraw_datasets",
]
