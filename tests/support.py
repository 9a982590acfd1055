"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.sources.inputs import create_small_dataframe
from shelfmark.sources.schemas import TABLES, Table


def read_input(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def read_input_rows(data_dir: str, name: str, key: str | None = None) -> list[dict]:
    """Read a table as a list of dicts, deduplicated by `key` if given."""
    rows = read_input(data_dir, name).to_pylist()
    return list({row[key]: row for row in rows}.values()) if key else rows


def read_stored_objects_by_uri(data_dir: str) -> dict[str, dict]:
    return {
        f"s3a://{row['bucket']}/{row['object_name']}": row
        for row in read_input_rows(data_dir, "stored_objects")
    }


def create_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return create_small_dataframe(
        spark, [[row.get(name) for name in table.columns] for row in rows], table.ddl
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, read_input(data_dir, name))
        return pa.table(conn.sql(sql))


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def frozen(value):
    """Convert a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple(frozen(field_value) for field_value in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(frozen(element) for element in value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_row_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(frozen(row) for row in to_records(rows))


def drop_all_null_fields(values: list) -> list | None:
    """Recursively drop fields that are null in every value. Return None if nothing remains."""
    non_null = [value for value in values if value is not None]
    if not non_null or not isinstance(non_null[0], dict):
        return values if non_null else None
    fields = {
        name: drop_all_null_fields([value and value[name] for value in values])
        for name in non_null[0]
    }
    populated_fields = {name: column for name, column in fields.items() if column}
    if not populated_fields:
        return None
    return [
        value and {name: populated_fields[name][i] for name in populated_fields}
        for i, value in enumerate(values)
    ]


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first schema or row differences, or return an empty string if the tables match."""
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    )
    if actual_schema != expected_schema:
        return f"columns {actual_schema}, expected {expected_schema}"
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if not extra and not missing:
        return ""
    return f"{extra.total()} surplus rows {list(extra)[:3]}, {missing.total()} lacking {list(missing)[:3]}"


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    row_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("this attempt is lost on purpose")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return explain_plan(df).split("== Initial Plan ==")[0]


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
