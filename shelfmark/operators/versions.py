"""Diff and merge versions of a table whose `key` is unique and non-null.

A row's state is a struct of its non-key columns, or null if the row is absent, which distinguishes a deleted row
from a row of nulls. States are compared column by column, with null equal to null and NaN equal to NaN.

Branches are represented as changes against the base rather than full copies, so the cost of conflict detection
scales with the number of edits, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import first_matching_rule, quoted
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.dedup import deduplicate_by_key, keep_one_per_key


def merge_versions(
    base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: list[str]
) -> DataFrame:
    """Three-way merge two full versions against their base, returning one row per key in any of them.

    `side` is 'same', 'theirs', 'ours' or 'conflict'. is_present indicates whether the merged row exists, and is
    null for a conflict. The merged row's columns follow, and are null if the row is absent or in conflict.
    """
    state = _non_key_struct(base, *keys)
    versions = {"base": base, "ours": ours, "theirs": theirs}
    unioned = union_all(
        df.select(*keys, state.alias(name)) for name, df in versions.items()
    )
    return _resolve_merge(_align_versions(unioned, keys), keys)


def merge_edited_versions(
    base: DataFrame, edits: DataFrame, key: str, ours: str, theirs: str
) -> DataFrame:
    """Like `merge_versions`, but take two branches' latest edits and shuffle the base once, not three times."""
    state = _non_key_struct(base, key)
    edit = F.struct(F.when(~F.col("is_delete"), state).alias("state"))
    sides = {"ours": ours, "theirs": theirs}
    edited = edits.select(
        key,
        *(
            F.when(F.col("branch") == branch, edit).alias(side)
            for side, branch in sides.items()
        ),
    )
    aligned = _align_versions(
        union_all([base.select(key, state.alias("base")), edited]), [key]
    )
    states = {
        side: F.when(F.col(side).isNull(), F.col("base")).otherwise(
            F.col(side)["state"]
        )
        for side in sides
    }
    return _resolve_merge(
        aligned.withColumns(states).filter(F.coalesce("base", *sides).isNotNull()),
        [key],
    )


def get_latest_edits(edits: DataFrame, key: str) -> DataFrame:
    """Return the latest edit per branch and key by committed_at, breaking ties by highest edit_id."""
    return keep_one_per_key(
        edits, [key, "branch"], [F.desc("committed_at"), F.desc("edit_id")]
    )


def apply_edits(base: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes. `edits` must have is_delete and the table's columns, and at most one row per key."""
    upserts = edits.filter(~F.col("is_delete")).select(*map(quoted, base.columns))
    return join_lookup(
        base, edits.select(key), key, "left_anti", even=True
    ).unionByName(upserts)


def compute_net_changes(base: DataFrame, edit_log: DataFrame, key: str) -> DataFrame:
    """Return each branch's net changes: branch, key, the differing `old` and `new` states, and `growth`.

    The log contains edit_id, branch, committed_at, is_delete and the table's columns. Edits and base rows are
    deduplicated. `growth` is the row count delta: 1 for an insert, -1 for a delete, and 0 for an update.
    """
    state = _non_key_struct(base, key)
    old_rows = deduplicate_by_key(
        base.join(edit_log.select(key).distinct(), key, "left_semi"), key
    )
    new_states = get_latest_edits(edit_log, key).select(
        "branch", key, F.when(~F.col("is_delete"), state).alias("new")
    )
    changes = new_states.join(
        old_rows.select(key, state.alias("old")), key, "left"
    ).filter(~F.equal_null("old", "new"))
    row_delta = F.col("new").isNotNull().cast("int") - F.col("old").isNotNull().cast(
        "int"
    )
    return changes.select("branch", key, "old", "new", row_delta.alias("growth"))


def changes_to_edits(changes: DataFrame, key: str) -> DataFrame:
    """Convert net changes to the format `apply_edits` expects. Deletes carry the deleted row's values."""
    with_state = changes.withColumn("state", F.coalesce("new", "old"))
    return with_state.select(
        "branch", F.col("new").isNull().alias("is_delete"), key, "state.*"
    )


def describe_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return branch, key, `change` ('added', 'deleted' or 'changed') and changed_columns for each change."""
    old, new = F.col("old"), F.col("new")
    columns = changes.schema["new"].dataType.names
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in columns)
    )
    return changes.select(
        "branch",
        key,
        first_matching_rule(
            {"added": old.isNull(), "deleted": new.isNull()}, "changed"
        ).alias("change"),
        F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )


def find_overlapping_changes(changes: DataFrame, key: str, source: str) -> DataFrame:
    """Return other branches' changes to keys that `source` also changed, with the source state as `incoming`.

    is_conflict is true unless both branches made the same change.
    """
    source_changes = changes.filter(F.col("branch") == source).select(
        key, F.col("new").alias("incoming")
    )
    target_changes = changes.filter(F.col("branch") != source)
    return target_changes.join(source_changes, key).withColumn(
        "is_conflict", ~F.equal_null("new", "incoming")
    )


def merge_by_column(overlaps: DataFrame, key: str) -> DataFrame:
    """Attempt a column-level merge of the update/update conflicts from `find_overlapping_changes`.

    A column conflicts if the two sides changed it to different values. Returns branch, key, is_resolved,
    clashing_columns, and the merged row's columns, which are all null if any column conflicts.
    """
    old = F.col("old")
    target = F.col("new")
    incoming = F.col("incoming")
    conflicts, merged_values = [], []
    for name in overlaps.schema["new"].dataType.names:
        is_changed = ~target[name].eqNullSafe(old[name])
        is_compatible = incoming[name].eqNullSafe(old[name]) | incoming[
            name
        ].eqNullSafe(target[name])
        conflicts.append(F.when(is_changed & ~is_compatible, name))
        merged_values.append(
            F.when(is_changed, target[name]).otherwise(incoming[name]).alias(name)
        )
    is_resolved = F.col("clashing_columns") == ""
    return (
        overlaps.filter(
            F.col("is_conflict")
            & old.isNotNull()
            & target.isNotNull()
            & incoming.isNotNull()
        )
        .withColumn(
            "clashing_columns", F.array_join(F.array_compact(F.array(*conflicts)), ",")
        )
        .withColumn("merged", F.when(is_resolved, F.struct(*merged_values)))
        .select(
            "branch",
            key,
            is_resolved.alias("is_resolved"),
            "clashing_columns",
            "merged.*",
        )
    )


def _non_key_struct(df: DataFrame, *keys: str) -> Column:
    return F.struct(*(quoted(name) for name in df.columns if name not in keys))


def _align_versions(unioned: DataFrame, keys: list[str]) -> DataFrame:
    return unioned.groupBy(*keys).agg(
        *(F.first(name, True).alias(name) for name in ("base", "ours", "theirs"))
    )


def _resolve_merge(aligned: DataFrame, keys: list[str]) -> DataFrame:
    rules = {
        "same": F.equal_null("ours", "theirs"),
        "theirs": F.equal_null("ours", "base"),
        "ours": F.equal_null("theirs", "base"),
    }
    side = F.col("side")
    merged = F.when(side == "theirs", F.col("theirs")).when(
        side != "conflict", F.col("ours")
    )
    resolved = aligned.withColumn(
        "side", first_matching_rule(rules, "conflict")
    ).withColumn("merged", merged)
    is_present = F.when(side != "conflict", F.col("merged").isNotNull())
    return resolved.select(*keys, "side", is_present.alias("is_present"), "merged.*")
