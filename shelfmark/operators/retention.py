"""Retention policies for expiring entries in a version log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list, temp_column_name
from shelfmark.operators.dedup import nth_per_key
from shelfmark.operators.skew import join_skewed

# Defaults: retention period in days, minimum number of versions to retain, and cutoff time of day.
RETAIN_DAYS = 7
RETAIN_LAST = 5
CUTOFF_TIME = time(4, 0)

_OLDEST_RETAINED = temp_column_name("oldest_kept")


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain versions from the past `days` days, and always retain each entity's `last` most recent versions."""

    now: datetime
    days: int = RETAIN_DAYS
    last: int = RETAIN_LAST

    def __post_init__(self) -> None:
        if self.days < 0 or self.last < 1:
            raise ValueError(
                "retention needs 0 or more days, and must keep at least the latest version"
            )

    @property
    def cutoff(self) -> datetime:
        """04:00 on the date `days` days before `now`, in the time zone of `now` (UTC if naive)."""
        return datetime.combine(
            self.now.date() - timedelta(days=self.days),
            CUTOFF_TIME,
            self.now.tzinfo or UTC,
        )


def mark_expired(
    versions_df: DataFrame,
    entity_keys: Names,
    timestamp_column: str,
    version_column: str,
    policy: RetentionPolicy,
) -> DataFrame:
    """Add an `expired` flag for versions that are older than the cutoff and not among their entity's most recent.

    `entity_keys` identifies the versioned entity. On timestamp ties, the higher `version_column` value is newer.
    The input must already be deduplicated. Instead of ranking every version, this compares each one with the
    oldest version its entity must retain, so a long history can be split across tasks.
    """
    entity_keys = as_list(entity_keys)
    sort_key = F.struct(timestamp_column, version_column)
    newest_first = [F.desc(timestamp_column), F.desc(version_column)]
    oldest_retained_df = nth_per_key(
        versions_df.select(*entity_keys, timestamp_column, version_column),
        entity_keys,
        newest_first,
        policy.last,
    )
    is_expired = (F.col(timestamp_column) < F.lit(policy.cutoff)) & (
        sort_key < F.col(_OLDEST_RETAINED)
    )
    return (
        join_skewed(
            versions_df,
            oldest_retained_df.select(*entity_keys, sort_key.alias(_OLDEST_RETAINED)),
            entity_keys,
            nulls_match=True,
        )
        .withColumn("expired", F.coalesce(is_expired, F.lit(False)))
        .drop(_OLDEST_RETAINED)
    )
