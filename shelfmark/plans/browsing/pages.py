"""Row numbering and pagination for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import Names, as_list
from shelfmark.operators import numbering, paging
from shelfmark.plans.common import get_tie_breakers
from shelfmark.sources.inputs import Source, open_tables

_BY_ASSET = ("asset_id", "annotation_id")


def assign_dense_ids(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "annotations",
    order_by: Names = (),
    columns: Names = "*",
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row_id values after `start`, sorted by `order_by` with the table's key as tie-breaker."""
    df, sort_keys = _select_with_sort_keys(spark, data, table, order_by, columns)
    return numbering.assign_dense_ids(df, start, sort_keys, "row_id").select(
        "row_id", *df.drop("row_id").columns
    )


def read_page(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "assets",
    page: int = 1,
    page_size: int = 50,
    order_by: str = "filename",
) -> DataFrame:
    """Return one page of a table, sorted by `order_by` with the table's key as tie-breaker."""
    df = open_tables(spark, data)[table]
    return paging.read_page(
        df, page, page_size, [order_by, *get_tie_breakers(table, df)]
    )


def read_deep_page(
    spark: SparkSession, data: Source, *, page_size: int = 500
) -> DataFrame:
    """Return the middle page of the annotations, ordered by asset, without a global sort."""
    annotations = open_tables(spark, data)["annotations"]
    df = annotations.select(
        "annotation_id", "asset_id", "annotation_type", "split_name", "category_id"
    )
    return paging.read_page(df, df.count() // (2 * page_size) + 1, page_size, _BY_ASSET)


def read_page_after(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "assets",
    order_by: Names = (),
    after: Names | None = None,
    columns: Names = "*",
    page_size: int = 100,
) -> DataFrame:
    """Return the next page of distinct rows using keyset pagination, whose cost is independent of page depth.

    `after` is the cursor: the last seen row's `order_by` values, then its key, as strings. Omit it for the first page.
    """
    df, sort_keys = _select_with_sort_keys(spark, data, table, order_by, columns)
    if after is None:
        page = paging.read_page(df.distinct(), 1, page_size, sort_keys)
    elif len(as_list(after)) == len(sort_keys):
        cursor_fields = zip(sort_keys, as_list(after), df.select(sort_keys).schema)
        cursor = {
            name: None if value is None else F.lit(value).cast(field.dataType)
            for name, value, field in cursor_fields
        }
        page = paging.read_page_after(df, cursor, page_size, distinct=True)
    else:
        raise ValueError(
            f"`after` must have a value for each of {', '.join(sort_keys)}"
        )
    return page.withColumn("position", F.col("position").cast("int"))


def page_index(
    spark: SparkSession,
    data: Source,
    *,
    table: str = "annotations",
    key: str | None = None,
    page_size: int = 500,
) -> DataFrame:
    """List the first and last key of every page of a table, so that a reader can fetch any page directly."""
    df = open_tables(spark, data)[table]
    return paging.page_index(df, key or get_tie_breakers(table, df)[0], page_size)


def _select_with_sort_keys(
    spark: SparkSession, data: Source, table: str, order_by: Names, columns: Names
) -> tuple[DataFrame, list[str]]:
    """Return the projected table and deterministic sort keys. `columns` must include the table's key and `order_by`."""
    df, order_by = open_tables(spark, data)[table].select(as_list(columns)), as_list(
        order_by
    )
    return df, [
        *order_by,
        *(
            name
            for name in get_tie_breakers(table, df)
            if name.strip("`") not in order_by
        ),
    ]
