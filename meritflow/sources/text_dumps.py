"""Read dump files as numbered lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import InputError, MissingTableError
from meritflow.operators.joins import lookup_join
from meritflow.sources.tables import Source
from meritflow.storage.scratch import materialize


@dataclass(frozen=True)
class TextDumpSource(Source):
    """A source that exposes dumps (files, folders or globs) as the ``dump_lines`` table.

    Dumps are identified by file name. Other tables are read from the ``otherwise`` fallback.
    """

    path: str | list[str]
    otherwise: Source | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table == "dump_lines":
            return read_numbered_lines(spark, self.path)
        if self.otherwise is None:
            raise MissingTableError(
                f"no table {table!r} beside the dump files {self.path}"
            )
        return self.otherwise.read(spark, table)


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each ``line`` of the text files at ``path``, with its ``dump_file`` and ``line_no``.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by
    the line counts of the file's preceding blocks. The lines are materialized between these steps,
    since Spark might split the files differently on a second read.
    """
    try:
        raw_df = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        raise MissingTableError(f"no dump files at {path}: {error}") from error
    lines = materialize(
        raw_df.selectExpr(
            "_metadata.file_path AS file",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS dump_file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "if(endswith(value, char(13)), left(value, length(value) - 1), value) AS line",
        )
    )
    cumulative_lines = "sum(lines) OVER (PARTITION BY file ORDER BY block)"
    blocks = materialize(
        lines.groupBy("file", "dump_file", "block")
        .agg(F.expr("count(1) AS lines"), F.expr("min(serial) AS first_serial"))
        .selectExpr(
            "file",
            "dump_file",
            "block",
            f"{cumulative_lines} - lines - first_serial AS shift",
        )
    )
    file_names = blocks.groupBy("dump_file").agg(
        F.expr("min(file) != max(file) AS shared")
    )
    if duplicate := file_names.filter("shared").first():
        raise InputError(
            f"more than one dump file at {path} is named {duplicate.dump_file}"
        )
    block_offsets = blocks.drop("file")
    return lookup_join(
        lines.drop("file"), block_offsets, ["dump_file", "block"]
    ).selectExpr("dump_file", "serial + shift + 1 AS line_no", "line")
