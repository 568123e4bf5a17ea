"""Read input tables and enforce their declared schemas."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from meritflow.errors import InputError, MissingTableError
from meritflow.schemas import TABLES, schema_ddl
from meritflow.storage.files import Folder

CATALOG_SCHEME = "catalog:"
FILE_COLUMNS = ("file_path", "file_size", "file_modification_time")

# Source data types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "bigint": IntegralType,
    "int": IntegralType,
    "double": NumericType,
    "string": (StringType, VarcharType, CharType),
    "boolean": BooleanType,
    "timestamp_ntz": (TimestampNTZType, TimestampType),
}


class Source(ABC):
    """A data source for an exam's input tables."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its source schema."""

    def files(self, spark: SparkSession, table: str) -> DataFrame | None:
        """Return ``FILE_COLUMNS`` for the table's files, or None if they cannot detect changes."""
        return None

    def read_stream(
        self, spark: SparkSession, table: str, options: Mapping
    ) -> DataFrame:
        """Read the table's existing and future rows as a streaming DataFrame."""
        raise InputError(
            f"{type(self).__name__} cannot deliver table {table!r} as a stream"
        )


@dataclass(frozen=True)
class FolderSource(Source):
    """A folder with a Parquet file or folder ``<table>.parquet`` for each table."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return spark.read.parquet(f"{self.folder}/{table}.parquet")
        except AnalysisException as error:
            raise MissingTableError(
                f"no table {table!r} in {self.folder}: {error}"
            ) from error

    def files(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        try:
            files_df = reader.load(f"{self.folder}/{table}.parquet")
        except AnalysisException as error:
            raise MissingTableError(
                f"no table {table!r} in {self.folder}: {error}"
            ) from error
        return files_df.select(*(f"_metadata.{column}" for column in FILE_COLUMNS))

    def read_stream(
        self, spark: SparkSession, table: str, options: Mapping
    ) -> DataFrame:
        if not Folder(spark, self.folder).exists(f"{table}.parquet"):
            raise MissingTableError(f"no table {table!r} in {self.folder}")
        # The source folder may start out empty. Any existing files must match the schema.
        with suppress(MissingTableError):
            conform_to_schema(self.read(spark, table), table)
        # File streams treat a plain path as a folder; a glob can also match a single file.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        return (
            spark.readStream.schema(schema_ddl(table))
            .options(**options)
            .parquet(pattern)
        )


@dataclass(frozen=True)
class CatalogSource(Source):
    """Tables named ``<database>.<prefix><table>`` in the session's catalog."""

    database: str
    prefix: str = ""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return spark.table(self._qualified(table))
        except AnalysisException as error:
            raise MissingTableError(
                f"no table {table!r} in {self.database}: {error}"
            ) from error

    def read_stream(
        self, spark: SparkSession, table: str, options: Mapping
    ) -> DataFrame:
        return conform_to_schema(
            spark.readStream.options(**options).table(self._qualified(table)), table
        )

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{self.prefix}{table}"


@dataclass(frozen=True)
class DataFrameSource(Source):
    """Caller-provided DataFrames, with an optional fallback source for other tables."""

    frames: Mapping[str, DataFrame]
    otherwise: Source | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table in self.frames:
            return self.frames[table]
        return self._fallback(table).read(spark, table)

    def files(self, spark: SparkSession, table: str) -> DataFrame | None:
        return (
            None if table in self.frames else self._fallback(table).files(spark, table)
        )

    def read_stream(
        self, spark: SparkSession, table: str, options: Mapping
    ) -> DataFrame:
        if table not in self.frames:
            return self._fallback(table).read_stream(spark, table, options)
        if not self.frames[table].isStreaming:
            return super().read_stream(spark, table, options)
        return conform_to_schema(self.frames[table], table)

    def _fallback(self, table: str) -> Source:
        if self.otherwise is None:
            raise MissingTableError(f"no table {table!r} among {sorted(self.frames)}")
        return self.otherwise


def resolve_source(
    location: str | os.PathLike | Mapping[str, DataFrame] | Source,
) -> Source:
    """Resolve a caller-provided input location to a :class:`Source`."""
    if isinstance(location, Source):
        return location
    if isinstance(location, Mapping):
        return DataFrameSource(location)
    uri = os.fspath(location or "")
    if not uri.removeprefix(CATALOG_SCHEME):
        raise InputError(
            f"no input location is set; give a folder or {CATALOG_SCHEME}<database>"
        )
    if uri.startswith(CATALOG_SCHEME):
        return CatalogSource(uri.removeprefix(CATALOG_SCHEME))
    return FolderSource(uri.rstrip("/"))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns, raising an error if any is missing or incompatible.

    Setting the schema on the reader instead would silently fill a misnamed column with nulls,
    marking a subject's candidates as absent.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    declared_types = TABLES[table]
    missing_columns = [
        column for column in declared_types if column not in actual_types
    ]
    if missing_columns:
        raise InputError(f"table {table!r} lacks the columns {missing_columns}")
    for column, dtype in declared_types.items():
        if not _is_compatible_type(actual_types[column], dtype):
            raise InputError(
                f"column {table}.{column} is {actual_types[column].simpleString()}, unfit for {dtype}"
            )
    return df.selectExpr(
        *(
            f"CAST({name} AS {declared_types[name]}) AS {name}"
            for name in declared_types
        )
    )


def _is_compatible_type(actual_type: DataType, declared_type: str) -> bool:
    if isinstance(actual_type, DecimalType) and actual_type.scale == 0:
        actual_type = LongType()
    return isinstance(actual_type, (_COMPATIBLE_TYPES[declared_type], NullType))
