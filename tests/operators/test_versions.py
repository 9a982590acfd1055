"""Tests for three-way merges and version retention."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from itertools import product

import pytest

from shelfmark.operators import versions
from shelfmark.operators.retention import RetentionPolicy, mark_expired
from tests.awkward import NAN
from tests.support import to_row_multiset, frozen

ABSENT = "absent"
NOW = datetime(2025, 7, 1, 9, 30, tzinfo=UTC)
EDIT_LOG_SCHEMA = "edit_id bigint, branch string, committed_at timestamp, is_delete boolean, k int, v double"

# Every combination of (base, ours, theirs) row states, indexed by row key.
MERGE_CASES = dict(enumerate(product([ABSENT, None, NAN, 1.0], repeat=3)))


def version(frame, side: int):
    return frame(
        "k int, v double",
        *[
            (key, case[side])
            for key, case in MERGE_CASES.items()
            if case[side] != ABSENT
        ],
    )


def build_edit_log(frame):
    """Build an edit log in which each branch's row state supersedes an older edit."""
    edits = []
    for key, (_, *states) in MERGE_CASES.items():
        for branch, state in zip(("ours", "theirs"), states):
            edits.append((2, branch, NOW - timedelta(days=1), False, key, 99.0))
            edits.append(
                (
                    1,
                    branch,
                    NOW,
                    state == ABSENT,
                    key,
                    None if state == ABSENT else state,
                )
            )
    return frame(EDIT_LOG_SCHEMA, *edits)


def expected_merge() -> list[tuple]:
    rows = []
    for key, (base, ours, theirs) in zip(
        MERGE_CASES, map(frozen, MERGE_CASES.values())
    ):
        if len({base, ours, theirs}) == 3:
            rows.append((key, "conflict", None, None))
        elif {base, ours, theirs} != {ABSENT}:
            side = "same" if ours == theirs else "theirs" if ours == base else "ours"
            merged = theirs if side == "theirs" else ours
            rows.append(
                (key, side, merged != ABSENT, None if merged == ABSENT else merged)
            )
    return rows


def test_merge_versions_handles_all_state_combinations(frame):
    merged_df = versions.merge_versions(
        *(version(frame, side) for side in range(3)), ["k"]
    )
    assert to_row_multiset(merged_df) == to_row_multiset(expected_merge())


def test_merging_edits_matches_merging_full_versions(frame):
    latest_edits_df = versions.get_latest_edits(build_edit_log(frame), "k")
    merged_df = versions.merge_edited_versions(
        version(frame, 0), latest_edits_df, "k", "ours", "theirs"
    )
    assert to_row_multiset(merged_df) == to_row_multiset(expected_merge())


def test_net_changes_reproduce_version_and_merge_conflicts(frame):
    base_df = version(frame, 0)
    changes_df = versions.compute_net_changes(
        base_df.union(base_df), build_edit_log(frame), "k"
    )
    our_edits_df = versions.changes_to_edits(changes_df.filter("branch = 'ours'"), "k")
    assert to_row_multiset(
        versions.apply_edits(base_df, our_edits_df, "k")
    ) == to_row_multiset(version(frame, 1))
    conflicts_df = versions.find_overlapping_changes(changes_df, "k", "ours").filter(
        "is_conflict"
    )
    assert to_row_multiset(conflicts_df.select("k")) == to_row_multiset(
        [row[:1] for row in expected_merge() if row[1] == "conflict"]
    )


def test_highest_edit_id_breaks_timestamp_ties(frame):
    edit_log_df = frame(
        EDIT_LOG_SCHEMA,
        (1, "b", NOW, False, 1, 1.0),
        (2, "b", NOW, True, 1, None),
        (2, "b", NOW, True, 1, None),
    )
    assert to_row_multiset(
        versions.get_latest_edits(edit_log_df, "k").select("edit_id")
    ) == to_row_multiset([(2,)])


def test_changes_to_different_columns_are_resolved(frame):
    base_df = frame(
        "k int, v double, w string", (1, 0.0, "old"), (2, 0.0, "old"), (3, 0.0, "old")
    )
    edits = {
        "ours": [
            (False, 1, None, "old"),
            (False, 2, 1.0, "same"),
            (True, 3, None, None),
        ],
        "theirs": [
            (False, 1, 0.0, "new"),
            (False, 2, 2.0, "same"),
            (False, 3, 1.0, "old"),
        ],
    }
    edit_log_df = frame(
        f"{EDIT_LOG_SCHEMA}, w string",
        *[(0, branch, NOW, *edit) for branch in edits for edit in edits[branch]],
    )
    overlapping_df = versions.find_overlapping_changes(
        versions.compute_net_changes(base_df, edit_log_df, "k"), "k", "ours"
    )
    expected = [
        ("theirs", 1, True, "", None, "new"),
        ("theirs", 2, False, "v", None, None),
    ]
    assert to_row_multiset(
        versions.merge_by_column(overlapping_df, "k")
    ) == to_row_multiset(expected)


def test_retention_cutoff_is_4am_in_job_timezone():
    utc_plus_8 = timezone(timedelta(hours=8))
    assert RetentionPolicy(NOW).cutoff == datetime(2025, 6, 24, 4, tzinfo=UTC)
    assert RetentionPolicy(datetime(2025, 7, 1, 1), days=0).cutoff == datetime(
        2025, 7, 1, 4, tzinfo=UTC
    )
    assert RetentionPolicy(
        datetime(2025, 7, 1, 1, tzinfo=utc_plus_8)
    ).cutoff == datetime(2025, 6, 23, 20, tzinfo=UTC)


@pytest.mark.parametrize("limits", [{"days": -1}, {"last": 0}])
def test_retention_policy_rejects_invalid_limits(limits):
    with pytest.raises(ValueError, match="retention"):
        RetentionPolicy(NOW, **limits)


def test_expires_only_versions_before_cutoff_and_outside_latest_n(frame):
    policy = RetentionPolicy(NOW, last=2)
    before_cutoff = policy.cutoff - timedelta(microseconds=1)
    histories = {
        "idle": {1: before_cutoff, 2: before_cutoff},
        "busy": {3: before_cutoff, 4: policy.cutoff, 5: NOW, 6: NOW},
        None: {7: before_cutoff, 8: before_cutoff, 9: before_cutoff},
    }
    rows = [
        (name, *entry)
        for name, history in histories.items()
        for entry in history.items()
    ]
    marked_df = mark_expired(
        frame("name string, id bigint, at timestamp", *rows), "name", "at", "id", policy
    )
    assert {row.id: row.expired for row in marked_df.collect()} == {
        version_id: version_id in (3, 7) for version_id in range(1, 10)
    }
