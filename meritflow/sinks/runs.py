"""Write text documents to a run folder, storing each line exactly once across job restarts.

Before any document is written, a *write plan* is committed under ``_manifests``. It lists every
expected file with its row count, size and checksum, and fixes the split points of large documents.
File names and contents therefore depend only on the rows and the plan, never on the attempt. A
restart loads the plan, verifies that the rows are unchanged, and writes only the missing files.

Storage is reconciled with the write plans in both directions. Missing files are written. Corrupt
or unexpected files fail the run and are left in place for manual inspection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import IncompleteRunError, InputError
from meritflow.functions.checksums import merged_checksum, partial_checksum
from meritflow.functions.constants import constant_table
from meritflow.operators.joins import lookup_join
from meritflow.operators.skew import TASK, SlicePlan, target_piece_rows
from meritflow.settings import SINGLE_FILE_ROWS
from meritflow.sinks.delivery import deliver
from meritflow.sinks.names import SheetPath
from meritflow.storage.files import Folder, timestamp
from meritflow.storage.scratch import materialize, resolve_output_folder
from meritflow.storage.versions import Version, Versions

_MANIFESTS_DIR = "_manifests"
_MANIFEST_COLUMNS = ("path", "file", "n_rows", "checksum")

# A document's location is a single file, or a folder of part files if the document is split.
_FILES_SCHEMA = f"""
    _document bigint, {TASK} int, path string, location string, checksum string, heading string,
    file string, n_rows bigint, n_bytes bigint, line_hash bigint
"""
_FAULT_EXPR = """file || CASE
    WHEN n_bytes IS NULL THEN ' is in no manifest of the run; move it away'
    WHEN bytes_found IS NULL THEN ' is missing; start the job that writes it again'
    WHEN bytes_found != n_bytes OR hash_found != line_hash
    THEN ' is damaged; move it away and start again' END"""


@dataclass(frozen=True)
class _WritePlan:
    """The path to a write's table of expected ``files``, and how it splits ``large`` documents."""

    files: str
    large: list[int]
    slicing: SlicePlan

    @classmethod
    def of(cls, version: Version, record: dict) -> _WritePlan:
        table = "parts" if record["large"] else "documents"
        return cls(
            f"{version.path}/{table}",
            record["large"],
            SlicePlan.from_record(record["cuts"]),
        )

    def with_task(self, lines: DataFrame) -> DataFrame:
        if self.large:
            # A generator starts a new method in generated code. A single method for rendering
            # and slicing would be too large to JIT-compile, and run several times slower.
            lines = lines.selectExpr("inline(array(struct(*)))")
        sliced_df = self.slicing.apply(
            _flag_large_documents(lines, self.large), "if(_is_large, line, NULL)"
        )
        return sliced_df.select(*lines.columns, TASK)


class RunFolder:
    """A run's output folder, ``<output>/<run id>``. The run id defaults to the start time.

    Documents are immutable within a run: republishing one with different content is rejected.
    """

    def __init__(
        self, spark: SparkSession, output: str | None, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.run_id = run_id or timestamp()
        if self.run_id.startswith((".", "_")):
            raise InputError(f"run id {run_id!r} would hide its folder")
        self.folder = Folder(spark, f"{self.output}/{quote(self.run_id, safe=' ()')}")

    def publish(
        self,
        rows: DataFrame,
        place: SheetPath,
        *,
        line: Column,
        heading: Column,
        order: Sequence[str],
        labels: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write or resume one document per distinct path in ``rows`` and return their manifest.

        Args:
            rows: input rows. They are read more than once, so they should be materialized.
            line: expression that renders a row as text.
            heading: header of each file. It may depend on the fields of ``place``.
            order: SQL expressions that sort a document ascending, nulls first.
            labels: constant values for fields of ``place``. If no fields remain, exactly one
                document is written, even if it contains only the header.
        """
        label_columns = {field: F.lit(label) for field, label in (labels or {}).items()}
        document_key = F.xxhash64(
            F.lit(0), *(label_columns.get(field, field) for field in place.fields)
        )
        sort_keys = [
            F.expr(sort_expr).alias(f"_order{i}") for i, sort_expr in enumerate(order)
        ]
        fields = [field for field in place.fields if field not in label_columns]
        keyed_df = rows.select(
            *fields, document_key.alias("_document"), *sort_keys, line.alias("line")
        )
        lines = keyed_df.drop(*fields)
        location = place.location(self.folder.takes_unicode_names())

        def build_metadata(partial_stats: DataFrame) -> DataFrame:
            return (
                _merge_partial_stats(partial_stats, fields)
                .withColumns(label_columns)
                .withColumns(
                    {
                        "_document": document_key,
                        "heading": heading,
                        "path": place.spelt_out(),
                    }
                )
                .withColumns({"location": location, "file": location, TASK: F.lit(0)})
                .transform(_add_header_stats)
            )

        versions = Versions(
            self.spark, self.folder.path(f"{_MANIFESTS_DIR}/{place.slug}")
        )
        commit_plan = partial(
            self._record, versions, fields, build_metadata, place.extension
        )
        if versions.latest():
            requested_docs = materialize(
                build_metadata(_compute_partial_stats(keyed_df, fields))
            )
            new_docs = self._unrecorded(versions, requested_docs)
            if not new_docs.isEmpty():
                commit_plan(
                    lookup_join(keyed_df, materialize(new_docs), ["_document"], "semi")
                )
            self._complete(versions, requested_docs, lines, place)
            return requested_docs.select(*_MANIFEST_COLUMNS)
        documents, plan = commit_plan(keyed_df)
        if plan:
            self._deliver(plan, self._files([plan]), plan.with_task(lines))
        return documents.select(*_MANIFEST_COLUMNS)

    def manifest(self) -> DataFrame:
        """List complete documents: ``path``, ``file`` (or folder), ``n_rows`` and ``checksum``."""
        return (
            self.reconcile()
            .groupBy("path", F.col("location").alias("file"), "checksum")
            .agg(F.sum("n_rows").alias("n_rows"), F.count("fault").alias("faults"))
            .filter("faults = 0")
            .select(*_MANIFEST_COLUMNS)
        )

    def reconcile(self, subpath: str = "") -> DataFrame:
        """Return each expected or stored ``file`` with its ``fault`` or null, without opening it.

        ``subpath`` restricts the check to one folder or document of the run.
        """
        return self._held_against_intents(self._listing(subpath), subpath)

    def _unrecorded(self, versions: Versions, requested_docs: DataFrame) -> DataFrame:
        """Return the keys of requested documents not yet planned. Fail if a planned one changed."""
        recorded_checksums = self._files(_load_write_plans(versions)).selectExpr(
            "_document", "checksum AS recorded"
        )
        if (
            changed_doc := requested_docs.join(recorded_checksums, "_document")
            .filter("checksum != recorded")
            .first()
        ):
            raise InputError(
                f"run {self.run_id} already has {changed_doc.path} with other rows or columns; "
                "use a new run id"
            )
        return requested_docs.join(recorded_checksums, "_document", "anti").select(
            "_document"
        )

    def _complete(
        self,
        versions: Versions,
        requested_docs: DataFrame,
        lines: DataFrame,
        place: SheetPath,
    ) -> None:
        """Write any planned files of ``requested_docs`` that are missing."""
        actual_files = self._listing(place.root)
        for plan in _load_write_plans(versions):
            expected_files = self._files([plan]).join(
                requested_docs, "_document", "semi"
            )
            pending_files = materialize(
                _reconcile_files(expected_files, actual_files, "left").filter(
                    "fault IS NOT NULL"
                )
            )
            if not pending_files.isEmpty():
                require_no_faults(pending_files.filter("bytes_found IS NOT NULL"))
                join_keys = ["_document", TASK]
                missing_lines = lookup_join(
                    plan.with_task(lines),
                    pending_files.select(join_keys),
                    join_keys,
                    "semi",
                )
                self._deliver(plan, pending_files, missing_lines)

    def _record(
        self,
        versions: Versions,
        fields: Sequence[str],
        build_metadata: Callable[[DataFrame], DataFrame],
        extension: str,
        lines: DataFrame,
    ) -> tuple[DataFrame, _WritePlan | None]:
        """Store document metadata and commit a write plan, unless there are no documents.

        Lines are rendered once for this step: a split document's stats are merged from its parts.
        """
        version = versions.begin()
        total_rows, record = self._plan_cuts(version, lines)
        plan = _WritePlan.of(version, record)
        if plan.large:
            file_stats = _compute_partial_stats(
                plan.with_task(lines), ["_document", TASK, *fields]
            )
            partial_stats = version.store("tallies", file_stats)
            documents = build_metadata(partial_stats)
            version.store("parts", _parts(documents, partial_stats, extension))
        else:
            documents = version.store(
                "documents", build_metadata(_compute_partial_stats(lines, fields))
            )
        if fields and not total_rows:
            return documents, None
        versions.commit(version, record)
        return documents, plan

    def _plan_cuts(self, version: Version, lines: DataFrame) -> tuple[int, dict]:
        """Count the lines and choose split points for large documents, without rendering lines."""
        counts_df = lines.groupBy("_document").count()
        observation = Observation()
        metrics = F.sum("count").alias("total"), F.max("count").alias("most")
        counts_df = version.store("sizes", counts_df.observe(observation, *metrics))
        total_rows = observation.get["total"] or 0
        max_rows = observation.get["most"] or 0
        rows_per_file = max(
            SINGLE_FILE_ROWS.of(self.spark), target_piece_rows(self.spark, total_rows)
        )
        large_keys = []
        slice_plan = SlicePlan(["_document"], [], [], {})
        if max_rows > rows_per_file:
            # Safe to collect: each large document fills a task, so there are fewer than tasks.
            oversized_df = counts_df.filter(F.col("count") > rows_per_file).select(
                "_document"
            )
            large_keys = [key for (key,) in oversized_df.collect()]
            sort_keys = [
                f"if(_is_large, {column}, NULL)" for column in _get_order_columns(lines)
            ]
            size_options = {"total_rows": total_rows, "piece_rows": rows_per_file}
            slice_plan = SlicePlan.plan(
                _flag_large_documents(lines, large_keys),
                ["_document"],
                sort_keys,
                **size_options,
            )
        return total_rows, {"large": large_keys, "cuts": slice_plan.to_record()}

    def _deliver(self, plan: _WritePlan, files: DataFrame, lines: DataFrame) -> None:
        """Shuffle each file's lines to one task and write them after its header/metadata row."""
        headers_df = files.selectExpr(
            "_document", TASK, "heading AS line", "file", "n_bytes"
        )
        file_key = {"file_key": F.xxhash64("_document", TASK)}
        sorted_df = (
            plan.slicing.shuffle(
                lines.unionByName(headers_df, allowMissingColumns=True)
            )
            .withColumns(file_key)
            .sortWithinPartitions(
                "file_key", F.isnull("file"), *_get_order_columns(lines), "line"
            )
        )
        deliver(
            sorted_df,
            files.withColumns(file_key),
            self.folder,
            Folder(self.spark, self.output),
        )

    def _files(self, plans: Sequence[_WritePlan]) -> DataFrame:
        if not plans:
            return constant_table(self.spark, [], _FILES_SCHEMA)
        return self.spark.read.schema(_FILES_SCHEMA).parquet(
            *(plan.files for plan in plans)
        )

    def _held_against_intents(self, actual_files: DataFrame, subpath: str) -> DataFrame:
        manifest_roots = map(self.folder.path, self.folder.glob(f"{_MANIFESTS_DIR}/*"))
        expected_files = self._files(
            [
                plan
                for root in manifest_roots
                for plan in _load_write_plans(Versions(self.spark, root))
            ]
        )
        if subpath:
            expected_files = expected_files.filter(
                F.concat("file", F.lit("/")).startswith(f"{subpath}/")
            )
        return _reconcile_files(expected_files, actual_files, "full")

    def _listing(self, subpath: str) -> DataFrame:
        files = self._scan("binaryFile", subpath)
        return files.select(
            self._file_name(), "bytes_found", F.lit(None).alias("hash_found")
        )

    def _scan(self, file_format: str, subpath: str) -> DataFrame:
        """Read the files under ``subpath``, adding ``uri``, ``bytes_found`` and ``block``."""
        if not self.folder.exists(subpath):
            schema = "value string, uri string, bytes_found bigint, block bigint"
            return constant_table(self.spark, [], schema)
        reader = self.spark.read.options(lineSep="\n", recursiveFileLookup=True)
        return reader.load(self.folder.path(subpath), file_format).selectExpr(
            "*",
            "_metadata.file_path AS uri",
            "_metadata.file_size AS bytes_found",
            "_metadata.file_block_start AS block",
        )

    def _file_name(self) -> Column:
        """Convert ``uri`` to a ``file`` path relative to the run folder."""
        encoded_path = F.regexp_replace("uri", r"\A[^:/]+:(//[^/]*)?", "")
        absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.substr(
            absolute_path, F.lit(len(self.folder.absolute_path()) + 2)
        ).alias("file")


def require_no_faults(files: DataFrame) -> None:
    """Fail the run if any of these reconciled files has a ``fault``."""
    if fault := files.selectExpr("min(fault)").first()[0]:
        raise IncompleteRunError(fault)


def _load_write_plans(versions: Versions) -> list[_WritePlan]:
    return [
        _WritePlan.of(version, versions.record(version))
        for version in versions.committed()
    ]


def _reconcile_files(
    expected_files: DataFrame, actual_files: DataFrame, how: str
) -> DataFrame:
    return (
        expected_files.join(actual_files, "file", how)
        .withColumn("fault", F.expr(_FAULT_EXPR))
        .drop("hash_found")
    )


def _get_order_columns(lines: DataFrame) -> list[str]:
    return [column for column in lines.columns if column.startswith("_order")]


def _flag_large_documents(lines: DataFrame, large: list[int]) -> DataFrame:
    return lines.withColumn("_is_large", F.col("_document").isin(large))


def _compute_partial_stats(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate line statistics by ``keys``, for merging with :func:`_merge_partial_stats`."""
    agg_exprs = {
        "n_rows": "count(1)",
        "n_bytes": "sum(octet_length(line) + 1)",
        "line_hash": "bit_xor(xxhash64(line))",
        **partial_checksum(["line"], "_line"),
    }
    return lines.groupBy(*keys).agg(
        *(F.expr(agg_exprs[name]).alias(name) for name in agg_exprs)
    )


def _merge_partial_stats(partial_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return partial_stats.groupBy(*keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
        F.expr("coalesce(bit_xor(line_hash), 0) AS line_hash"),
        merged_checksum("_line").alias("checksum"),
    )


def _add_header_stats(measured: DataFrame) -> DataFrame:
    return measured.selectExpr(
        "* EXCEPT (n_bytes, line_hash, checksum)",
        "n_bytes + octet_length(heading) + 1 AS n_bytes",
        "line_hash ^ xxhash64(heading) AS line_hash",
        "concat_ws(' ', checksum, hex(xxhash64(heading))) AS checksum",
    )


def _parts(documents: DataFrame, partial_stats: DataFrame, extension: str) -> DataFrame:
    """Build per-file metadata when some documents are split. Part names include the part count."""
    part_number = F.expr(f"row_number() OVER (PARTITION BY _document ORDER BY {TASK})")
    part_count = F.expr("count(1) OVER (PARTITION BY _document)")
    part_path = F.format_string(
        f"%s/part-%06d-of-%06d{extension}", "location", part_number, part_count
    )
    metadata_df = documents.selectExpr(
        "_document", "path", "location", "heading", "checksum AS whole"
    )
    return (
        _add_header_stats(
            _merge_partial_stats(partial_stats, ["_document", TASK]).join(
                metadata_df, "_document"
            )
        )
        .withColumn(
            "file", F.when(part_count > 1, part_path).otherwise(F.col("location"))
        )
        .selectExpr("* EXCEPT (checksum, whole)", "whole AS checksum")
    )
