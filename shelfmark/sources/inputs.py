"""Input table sources for jobs."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shelfmark.errors import MissingTable
from shelfmark.sources.schemas import TABLES, conform_if_declared


class Tables(Protocol):
    """Protocol for looking up a DataFrame by table name.

    Satisfied by an `InputFolder`, a `Catalogue`, a `Namespace`, a dict of DataFrames, or a `ChainMap` of these.
    """

    def __getitem__(self, name: str, /) -> DataFrame: ...


# The input accepted by every job: a collection of tables or the path to an input folder.
Source = str | os.PathLike | Tables


class InputFolder:
    """A folder containing one `NAME.parquet` file or folder per table.

    Tables are read with their declared schema. With `check_schemas`, the file schema is validated first
    and incompatible tables are rejected. Undeclared tables are read as is.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        check_schemas: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._check_schemas = check_schemas

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        try:
            if self._check_schemas or name not in TABLES:
                return conform_if_declared(name, self._spark.read.parquet(path))
            return self._spark.read.schema(TABLES[name].ddl).parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTable(f"there is no {path}") from error
            raise


def open_tables(
    spark: SparkSession, source: Source, check_schemas: bool = False
) -> Tables:
    return (
        InputFolder(spark, source, check_schemas)
        if isinstance(source, (str, os.PathLike))
        else source
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow, so that reading it launches no Python tasks."""
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
