"""Foreign key definitions and catalogue helpers shared across jobs."""

from __future__ import annotations

from collections import ChainMap, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.addresses import build_object_uri
from shelfmark.functions.columns import Names, as_list, quoted
from shelfmark.operators.combining import union_all
from shelfmark.operators.dedup import keep_one_per_key
from shelfmark.operators.links import ForeignKey
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import Source, Tables, open_tables
from shelfmark.sources.schemas import TABLES, Table
from shelfmark.sources.workspace import output_folder

MAIN = "main"
# Default maximum number of members per split row; larger splits span multiple rows.
MEMBERS_PER_LIST = 100_000

ANNOTATION_CATEGORY = ForeignKey(
    "annotations", "category_id", "categories", "category_id"
)
ANNOTATION_CATEGORIES = ForeignKey(
    "annotations", "category_ids", "categories", "category_id"
)
ANNOTATION_ASSET = ForeignKey("annotations", "asset_id", "assets", "asset_id")

# Foreign keys to an asset's metadata: its sensors, its dataset and that dataset's licence.
ASSET_LINKS = (
    ForeignKey("assets", "sensor_id", "sensors", "sensor_id"),
    ForeignKey("assets", "data_name", "dataset_info", "data_name"),
    ForeignKey("dataset_info", "license_id", "licenses", "license_id"),
)
# Foreign keys traversed by an export, in table write order.
EXPORT_LINKS = (ANNOTATION_CATEGORY, ANNOTATION_ASSET, *ASSET_LINKS)
# Foreign keys covering all of an annotation's dependencies.
DEPENDENCY_LINKS = (*EXPORT_LINKS, ANNOTATION_CATEGORIES)
ALL_LINKS = (
    *DEPENDENCY_LINKS,
    ForeignKey("splits", "asset_ids", "assets", "asset_id"),
    ForeignKey("splits", "dataset_id", "dataset_info", "dataset_id"),
    ForeignKey("import_user", "dataset_name", "dataset_info", "data_name"),
    ForeignKey("import_user", "username", "annotate_user", "username"),
)


def open_catalogue(spark: SparkSession, output: str | None) -> Catalogue:
    """Open the catalogue at `output`, or a new one in scratch space for a dry run."""
    return Catalogue(spark, output_folder(spark, output, "catalogue"))


def load_catalogue(
    spark: SparkSession, data: Source, output: str | None, *tables: Table
) -> Catalogue:
    """Open the catalogue at `output` and load any missing `tables` from the input."""
    inputs = open_tables(spark, data)
    catalogue = open_catalogue(spark, output)
    return catalogue.create(
        {table: inputs[table.name] for table in catalogue.lacking(tables)}
    )


def get_current_tables(catalogue: Catalogue, data: Source) -> Tables:
    """Return the catalogue's tables, falling back to the input, for lookups in jobs that modify the catalogue."""
    return ChainMap(catalogue, open_tables(catalogue.spark, data))


def get_latest_datasets(dataset_info: DataFrame) -> DataFrame:
    """Return the latest version (highest dataset_id) for each dataset name."""
    named_datasets = dataset_info.filter(F.col("data_name").isNotNull())
    return keep_one_per_key(named_datasets, "data_name", [F.desc("dataset_id")])


def build_asset_lookup(assets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per asset_id, with the given columns."""
    return assets.select("asset_id", *columns).distinct()


def build_file_lookup(objects: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stored object, with its `uri` and the given columns."""
    return objects.select(build_object_uri().alias("uri"), *columns)


def count_annotations(annotations: DataFrame, *group_by: str) -> DataFrame:
    """Count distinct annotations per group as annotation_count. Pre-aggregating avoids a row-level join."""
    distinct_annotations = annotations.select("annotation_id", *group_by).distinct()
    return distinct_annotations.groupBy(*group_by).agg(
        F.count("*").alias("annotation_count")
    )


def get_row_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's distinct keys as table_name and row_key (cast to string)."""
    return union_all(
        df.select(TABLES[name].key)
        .distinct()
        .select(
            F.lit(name).alias("table_name"),
            F.col(TABLES[name].key).cast("string").alias("row_key"),
        )
        for name, df in tables.items()
    )


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns to label the sections of a report."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def group_columns_by_table(columns: Names) -> dict[str, list[str]]:
    """Group qualified column names (table.column) by table."""
    columns_by_table = defaultdict(list)
    for qualified_name in as_list(columns):
        table, _, column = qualified_name.partition(".")
        if not column:
            raise ValueError(f"{qualified_name!r} must be written as table.column")
        columns_by_table[table].append(column)
    return dict(columns_by_table)


def get_tie_breakers(table: str, df: DataFrame) -> list[str]:
    """Return the columns that make a sort deterministic: the table's key, or all columns if it has no key."""
    key = TABLES[table].key if table in TABLES else None
    return [key] if key else [quoted(name) for name in df.columns]
