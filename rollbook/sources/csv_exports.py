"""Read CSV exports, resolving columns by name against each file's own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.csv_text import first_record, split_cells, split_records
from rollbook.functions.numbers import NUMBER_PATTERN, normalize_number
from rollbook.functions.text import (
    column_named,
    file_name,
    null_string,
    string_array_literal,
)
from rollbook.operators.columns import with_column_evaluated_once
from rollbook.operators.joins import lookup_join
from rollbook.session import run_concurrently, repartition_if_small
from rollbook.sources.folders import assemble_csv_records, read_lines, resolve_school_id
from rollbook.sources.listing import list_files
from rollbook.sources.tables import SchoolIds, read_table
from rollbook.storage.filesystem import qualify_path
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import (
    materialize,
    materialize_partitioned,
    with_size_stats,
)

# Cell values that are read as null.
NULL_VALUES = ("", "NA", "N/A", "NULL")

# Column types from narrowest to widest, each mapped to the regex its values must match.
CELL_TYPES = {"bigint": r"^[+-]?\d{1,18}\z", "double": NUMBER_PATTERN, "string": ""}

# Headerless files can produce millions of distinct "column names". Only a sparse table can hold them all.
MAX_COLUMNS = 10_000

# Lineage columns. Files may have their own School_id column, so the source school is stored as school_key.
SCHOOL_KEY = "school_key"
SOURCE_FILE = "_file_path"
SOURCE_RECORD = "_record_no"
# Metadata column listing the columns inferred as numeric for the row's school.
NUMBER_COLUMNS = "_number_columns"


@dataclass(frozen=True)
class CsvExports:
    """A set of CSV files.

    ``files`` has ``file_path``, ``school_id`` and ``header``, which is null for an empty file. ``chunks`` adds
    ``lines``, the raw text of consecutive records, and ``first_no``, the first record's number; the header
    is record 0. File-level expressions are evaluated once per chunk, before it is exploded into records.
    A record is ragged if it has more or fewer cells than its header.
    """

    files: DataFrame
    chunks: DataFrame

    @classmethod
    def parse(cls, files_df: DataFrame) -> CsvExports:
        """Parse rows that each hold a whole file in ``file_text``, preserving their other columns."""
        return cls(_parse_file_headers(files_df), _split_into_chunks(files_df))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        schools: SchoolIds = None,
        table: str = "export_files",
    ) -> CsvExports:
        """Read exports from a stored table of files."""
        files_df = read_table(spark, data_dir, table, schools).drop("landed_at")
        return cls(
            _parse_file_headers(files_df),
            _split_into_chunks(repartition_if_small(files_df)),
        )

    @classmethod
    def from_paths(
        cls, spark: SparkSession, paths: Sequence[str], school_id: int | None = None
    ) -> CsvExports:
        """Read ``*.csv`` files from file or directory paths. Large files are split across tasks."""
        lines_df = read_lines(spark, paths, "*.csv")
        records_df, listing_df = run_concurrently(
            spark,
            lambda: materialize(assemble_csv_records(lines_df)),
            lambda: list_files(spark, paths, "*.csv"),
        )
        headers_df = records_df.where(F.col("record_no") == 0).select(
            "file_path", split_cells("record").alias("header")
        )
        record_chunks_df = records_df.select(
            "file_path",
            F.array("record").alias("lines"),
            F.col("record_no").alias("first_no"),
        )
        chunks_df = record_chunks_df.join(headers_df, "file_path")

        school_id_col = resolve_school_id(
            [qualify_path(spark, path) for path in paths], school_id
        )
        files_df = listing_df.select("file_path").join(headers_df, "file_path", "left")
        return cls(files_df, chunks_df).with_columns(school_id=school_id_col)

    def with_columns(self, **columns: Column) -> CsvExports:
        """Add or replace file-level columns."""
        return CsvExports(
            self.files.withColumns(columns), self.chunks.withColumns(columns)
        )

    def where(self, condition: Column) -> CsvExports:
        """Filter the files. Excluded files are never parsed."""
        return CsvExports(self.files.where(condition), self.chunks.where(condition))

    def split_by(self, paths_df: DataFrame) -> tuple[CsvExports, CsvExports]:
        """Split the files into those whose ``file_path`` is in ``paths_df`` and the rest."""
        matched, unmatched = (
            CsvExports(
                *(
                    lookup_join(df, paths_df, ["file_path"], how)
                    for df in (self.files, self.chunks)
                )
            )
            for how in ("left_semi", "left_anti")
        )
        return matched, unmatched

    def named(self, *prefixes: str) -> CsvExports:
        """Filter to files named ``<prefix>*.csv`` (case-sensitive)."""
        return self.where(
            file_name().rlike(
                "(?s)^(?:" + "|".join(rf"\Q{p}\E" for p in prefixes) + r").*\.csv\z"
            )
        )

    def records(self, with_headers: bool = False) -> DataFrame:
        """Return one row per record: file-level columns, ``record_no``, the raw ``record`` and its ``cells``."""
        # With a non-outer explode, Spark would split each file a second time just to check that it has lines.
        exploded_df = self.chunks.select(
            "*", F.posexplode_outer("lines").alias("position", "record")
        )
        numbered_df = exploded_df.withColumn(
            "record_no", F.col("first_no") + F.col("position")
        )
        records_df = numbered_df.where(
            F.col("record_no") >= (0 if with_headers else 1)
        ).drop("lines", "first_no", "position")
        return with_column_evaluated_once(records_df, "cells", split_cells("record"))

    def regular_records(self) -> DataFrame:
        return self.records().where(~is_ragged())

    def bound_to(self, header_names: Sequence[str]) -> CsvExports:
        """Resolve each name to its first index in each file's header, for use by ``get_bound_cell``."""
        return self.with_columns(places=_header_indices(header_names))

    def table(
        self, columns: Sequence[str], missing: Sequence[str] = NULL_VALUES
    ) -> DataFrame:
        """Return all non-ragged records, with the lineage columns followed by ``columns`` as strings.

        Columns absent from a file are null, as are values listed in ``missing``.
        """
        cells = (
            get_bound_cell(index, missing).alias(name)
            for index, name in enumerate(normalize_column_names(columns))
        )
        return (
            self.bound_to(columns)
            .regular_records()
            .select(*record_origin_columns(), *cells)
        )

    def table_of(
        self, kind: str, columns: Sequence[str], missing: Sequence[str] = NULL_VALUES
    ) -> DataFrame:
        """Return ``table`` for the files named ``<kind>*.csv``."""
        return self.named(kind).table(columns, missing)

    def text_table(self, max_columns: int = MAX_COLUMNS) -> DataFrame:
        """Like ``table``, with the union of all files' columns. A file's second ``Note`` becomes ``Note.1``."""

        def suffix_duplicate_name(header_name: Column, position: Column) -> Column:
            prior_count = position - F.size(
                F.array_remove(F.slice("header", 1, position), header_name)
            )
            return F.concat_ws(".", header_name, F.nullifzero(prior_count))

        exports = self.with_columns(header=F.transform("header", suffix_duplicate_name))
        header_names_df = exports.files.select(
            F.posexplode("header").alias("position", "name")
        )
        min_positions_df = header_names_df.groupBy("name").agg(
            F.min("position").alias("position")
        )
        return exports.table(
            [
                row.name
                for row in collect_columns(
                    min_positions_df.orderBy("position", "name"), max_columns
                )
            ]
        )

    def typed_table(
        self, columns: Sequence[str] | None = None, max_columns: int = MAX_COLUMNS
    ) -> DataFrame:
        """Like ``table`` (``text_table`` if ``columns`` is omitted), with types inferred per school from all values.

        Columns that contain only numbers are listed in ``NUMBER_COLUMNS``. Their values are normalized to the
        shortest plain decimal string, so string equality matches numeric equality with no loss of precision.
        """
        df = materialize(
            self.table(columns) if columns else self.text_table(max_columns)
        )
        data_columns = df.drop(SCHOOL_KEY, SOURCE_FILE, SOURCE_RECORD).columns
        numeric_names = (
            F.when(F.every(column_named(name).rlike(NUMBER_PATTERN)), name)
            for name in data_columns
        )
        types_df = df.groupBy(SCHOOL_KEY).agg(
            F.array_compact(F.array(null_string(), *numeric_names)).alias(
                NUMBER_COLUMNS
            )
        )
        return normalize_numeric_columns(
            lookup_join(df, with_size_stats(types_df), [SCHOOL_KEY]), data_columns
        )

    def ragged_notices(self) -> DataFrame:
        return build_quarantine_notices(
            self.records().where(is_ragged()), "ragged_record"
        )


class ParsedExports:
    """Exports parsed once and materialized, partitioned by kind, for jobs that derive many tables from them.

    ``columns_by_kind`` lists the columns to keep from files named ``<kind>*.csv``. No kind may be a prefix of another.
    """

    def __init__(
        self, exports: CsvExports, columns_by_kind: Mapping[str, Sequence[str]]
    ):
        self._layouts = columns_by_kind
        kind = F.coalesce(
            *(F.when(file_name().startswith(kind), kind) for kind in columns_by_kind)
        )
        indices = F.coalesce(
            *(
                F.when(kind == prefix, _header_indices(columns))
                for prefix, columns in columns_by_kind.items()
            )
        )
        records_df = (
            exports.named(*columns_by_kind)
            .with_columns(kind=kind, places=indices)
            .records()
        )
        parsed_df = records_df.select(
            "school_id",
            "file_path",
            "record_no",
            F.when(~is_ragged(), F.col("kind")).alias("kind"),
            F.transform("places", lambda index: F.get("cells", index)).alias("cells"),
            F.when(is_ragged(), F.col("record")).alias("record"),
        )
        self._records = materialize_partitioned(parsed_df, "kind")

    def table_of(
        self, kind: str, columns: Sequence[str], missing: Sequence[str] = NULL_VALUES
    ) -> DataFrame:
        cells = (
            _null_if_missing(
                F.col("cells")[self._layouts[kind].index(name)], missing
            ).alias(name)
            for name in columns
        )
        return self._records.where(F.col("kind") == kind).select(
            *record_origin_columns(), *cells
        )

    def ragged_notices(self) -> DataFrame:
        return build_quarantine_notices(
            self._records.where(F.isnull("kind")), "ragged_record"
        )


def record_origin_columns() -> list[Column]:
    aliases = {
        "school_id": SCHOOL_KEY,
        "file_path": SOURCE_FILE,
        "record_no": SOURCE_RECORD,
    }
    return [F.col(column).alias(name) for column, name in aliases.items()]


def _header_indices(header_names: Sequence[str]) -> Column:
    return F.transform(
        string_array_literal(header_names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )


def _null_if_missing(text: Column, missing: Sequence[str]) -> Column:
    return (
        F.when(~F.array_contains(string_array_literal(missing), text), text)
        if missing
        else text
    )


def _parse_file_headers(files_df: DataFrame) -> DataFrame:
    headers_df = files_df.withColumn("header", first_record("file_text")).drop(
        "file_text"
    )
    return headers_df.withColumn("header", split_cells("header"))


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    return _parse_file_headers(
        files_df.withColumns(
            {"lines": split_records("file_text"), "first_no": F.lit(0).cast("bigint")}
        )
    )


def is_numeric_cell(
    name: str, cell: Column, number_columns: str = NUMBER_COLUMNS
) -> Column:
    """Check whether a cell of the typed column ``name`` is numeric. A filled-in default value may not be."""
    return F.array_contains(number_columns, name) & cell.rlike(NUMBER_PATTERN)


def normalize_numeric_columns(typed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = {name: column_named(name) for name in columns}
    return typed_df.withColumns(
        {
            name: F.when(is_numeric_cell(name, cell), normalize_number(cell)).otherwise(
                cell
            )
            for name, cell in cells.items()
        }
    )


def is_ragged() -> Column:
    return F.size("cells") != F.size("header")


def get_bound_cell(index: int, missing: Sequence[str] = ()) -> Column:
    """Return the cell for the ``bound_to`` column at ``index``, or null if its value is in ``missing``."""
    return _null_if_missing(F.expr(f"get(cells, get(places, {index}))"), missing)


def normalize_column_names(header_names: Sequence[str]) -> list[str]:
    """Convert header names to non-empty column names that are unique ignoring case."""
    used_names = {SCHOOL_KEY, SOURCE_FILE, SOURCE_RECORD, NUMBER_COLUMNS}
    column_names = []
    for header_name in header_names:
        column_name = header_name or "Unnamed"
        while column_name.lower() in used_names:
            column_name += "_"
        used_names.add(column_name.lower())
        column_names.append(column_name)
    return column_names


def cell_type_rank(text: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that fits the value, or null for null input."""
    return F.coalesce(
        *(
            F.when(text.rlike(pattern), rank)
            for rank, pattern in enumerate(CELL_TYPES.values())
        )
    )


def collect_columns(columns_df: DataFrame, max_columns: int = MAX_COLUMNS) -> list:
    """Collect one metadata row per output column, raising ``ValueError`` if there are more than ``max_columns``."""
    rows = columns_df.take(max_columns + 1)
    if len(rows) > max_columns:
        raise ValueError(
            f"the files have over {max_columns} different headings; do they all start with a header?"
        )
    return rows


def build_quarantine_notices(records_df: DataFrame, reason: str | Column) -> DataFrame:
    return build_notices(
        records_df,
        Outcome.QUARANTINED,
        reason,
        F.concat_ws("#", "file_path", "record_no"),
        "record",
    )
