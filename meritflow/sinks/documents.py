"""JSON output for stage exports (one document per row) and run logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meritflow.storage.files import Folder, unique_name


def new_export_path(output: str, label: str) -> str:
    """Return a unique timestamped export path under ``<output>/json``."""
    return f"{output}/json/{unique_name(label)}"


def write_documents(df: DataFrame, output: str, label: str) -> str:
    """Write ``df`` to a new timestamped folder and return its path. Earlier exports are kept."""
    path = new_export_path(output, label)
    write_documents_to(df, path)
    return path


def write_documents_to(df: DataFrame, path: str) -> None:
    """Write one JSON document per row to a new folder at ``path``.

    Nulls are written explicitly, so every document has the same fields. If ``df`` is sorted,
    reading the files in name order preserves the sort order.
    """
    df.write.json(path, ignoreNullFields=False)


def read_documents(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read JSON documents with an explicit schema, failing on any malformed record."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_log(spark: SparkSession, output: str, label: str, record: dict) -> None:
    """Write a small run record to a timestamped JSON file in ``<output>/logs``."""
    Folder(spark, output).write_json(f"logs/{unique_name(label)}.json", record)
