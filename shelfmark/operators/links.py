"""Foreign key traversal and referential integrity checks. Null foreign keys are ignored."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.inputs import Tables


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a scalar or array `column` in table `source` to `key` in table `target`.

    is_to_many indicates that the target may have any number of rows per key.
    """

    source: str
    column: str
    target: str
    key: str
    is_to_many: bool = False


def explode_references(
    df: DataFrame, column: str, output_column: str, *passthrough_columns: str
) -> DataFrame:
    """Return one row per non-null value in `column`, deduplicating values within each array."""
    references_df = df.select(F.col(column).alias(output_column), *passthrough_columns)
    if isinstance(references_df.schema[output_column].dataType, ArrayType):
        references_df = references_df.withColumn(
            output_column, F.explode(F.array_distinct(output_column))
        )
    return references_df.filter(F.col(output_column).isNotNull())


def semi_extract(
    df: DataFrame,
    selection_df: DataFrame,
    key: str,
    column: str | None = None,
    *,
    even: bool = False,
) -> DataFrame:
    """Return the rows of `df` whose `key` appears in `column` (default: `key`) of `selection_df`.

    Set `even` to save a shuffle when the keys of `df` are not skewed.
    """
    return join_lookup(
        df,
        explode_references(selection_df, column or key, key).distinct(),
        key,
        "left_semi",
        even=even,
    )


def reference_closure(
    root_table: str,
    selection_df: DataFrame,
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    *,
    scope: Sequence[str] = (),
    hold: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return the selected rows of `root_table` and all rows reachable from them via foreign keys, by table name.

    Tables are returned in the order they appear in `foreign_keys`. References may fan out and converge on the
    same key of a table, but must not form a cycle.

    `scope` lists extra columns that split the selection into independent groups. Each reachable row is returned
    once per group that reaches it, with these columns added. `hold` (e.g. `stage`) is applied to each reached
    table that has outgoing foreign keys, so callers that run several actions on the result can materialize it.
    """
    dependencies = {
        fk.target: {other.source for other in foreign_keys if other.target == fk.target}
        for fk in foreign_keys
    }
    reachable = {root_table: selection_df}
    for name in TopologicalSorter(dependencies).static_order():
        incoming_fks = [
            fk for fk in foreign_keys if fk.target == name and fk.source in reachable
        ]
        if not incoming_fks:
            continue
        key = incoming_fks[0].key
        if any(fk.key != key for fk in incoming_fks):
            raise ValueError(f"all links to {name} must name the same key")
        references_df = union_all(
            explode_references(reachable[fk.source], fk.column, key, *scope)
            for fk in incoming_fks
        )
        join_fn = (
            join_skewed
            if any(fk.is_to_many for fk in incoming_fks)
            else partial(join_lookup, even=True)
        )
        matched_df = join_fn(
            tables[name],
            references_df.distinct(),
            key,
            "inner" if scope else "left_semi",
        )
        reachable[name] = (
            hold(matched_df)
            if hold and any(fk.source == name for fk in foreign_keys)
            else matched_df
        )
    return {
        name: reachable[name]
        for name in (root_table, *(fk.target for fk in foreign_keys))
        if name in reachable
    }


def find_dangling_references(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return each foreign key `value` missing from the target table, with the row_count of rows referencing it."""
    grouped_references = explode_references(
        tables[foreign_key.source], foreign_key.column, "value"
    ).groupBy("value")
    target_keys_df = (
        tables[foreign_key.target]
        .select(F.col(foreign_key.key).alias("value"))
        .distinct()
    )
    return grouped_references.agg(F.count("*").alias("row_count")).join(
        target_keys_df, "value", "left_anti"
    )


def unreferenced_rows(
    tables: Tables, target_table: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the rows of `target_table` that are not referenced through any of the foreign keys."""
    df = tables[target_table]
    for key in dict.fromkeys(
        fk.key for fk in foreign_keys if fk.target == target_table
    ):
        incoming_fks = (
            fk for fk in foreign_keys if (fk.target, fk.key) == (target_table, key)
        )
        references_df = union_all(
            explode_references(tables[fk.source], fk.column, key) for fk in incoming_fks
        )
        df = join_lookup(df, references_df.distinct(), key, "left_anti")
    return df
