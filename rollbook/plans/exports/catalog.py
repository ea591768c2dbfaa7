"""Catalog a drop folder by grouping its files into tables and inferring their column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import file_name, string_array_literal
from rollbook.sources.csv_exports import (
    CELL_TYPES,
    NULL_VALUES,
    CsvExports,
    cell_type_rank,
    is_ragged,
)
from rollbook.sources.folders import resolve_school_id
from rollbook.sources.listing import list_files
from rollbook.sources.tables import SchoolIds
from rollbook.storage.filesystem import qualify_path
from rollbook.storage.notices import Outcome, build_notices, write_notices
from rollbook.storage.workspace import resolve_output_folder

TABLE_KEY = ("school_id", "table_name")


def table_name() -> Column:
    """Extract the file name prefix before the date stamp, so dated exports share a table. Null if no match."""
    return F.regexp_substr(file_name(), F.lit("^[A-Za-z](?:[A-Za-z0-9_]*[A-Za-z])?"))


def assign_table_names(exports: CsvExports) -> CsvExports:
    """Add ``table_name`` to the CSV files, drop files without one, and remove spaces from headers."""
    named_exports = exports.named("").where(table_name().isNotNull())
    normalized_header = F.transform(
        "header", lambda column_name: F.replace(column_name, F.lit(" "))
    )
    return named_exports.with_columns(table_name=table_name(), header=normalized_header)


def build_missing_table_name_notices(exports: CsvExports) -> DataFrame:
    unmatched_files = exports.named("").files.where(table_name().isNull())
    return build_notices(unmatched_files, Outcome.REFUSED, "no_table_name", "file_path")


def describe_tables(exports: CsvExports) -> DataFrame:
    tables = assign_table_names(exports)
    layouts = tables.files.groupBy(*TABLE_KEY, "header").agg(
        F.count("*").alias("files")
    )
    layout_columns = layouts.select(
        "*", F.posexplode_outer("header").alias("position", "heading")
    )
    is_first_column = F.coalesce("position", F.lit(0)) == 0
    schema_stats = layout_columns.groupBy(*TABLE_KEY).agg(
        F.sum(F.when(is_first_column, F.col("files"))).alias("files"),
        F.count_if(F.col("position") == 0).alias("layouts"),
        F.array_join(F.sort_array(F.collect_set("heading")), ",").alias("column_names"),
    )

    # Sort non-empty cells by column name to get a deduplication key that is independent of file layout.
    dedup_key = F.sort_array(
        F.filter(F.arrays_zip("header", "cells"), lambda cell: cell["cells"] != "")
    )
    record_counts = (
        tables.records()
        .groupBy(*TABLE_KEY, F.when(~is_ragged(), dedup_key).alias("content"))
        .count()
    )
    is_well_formed = F.isnotnull("content")
    record_stats = record_counts.groupBy(*TABLE_KEY).agg(
        F.sum(F.when(is_well_formed, F.col("count"))).alias("records"),
        F.count("content").alias("distinct_records"),
        F.sum(F.when(~is_well_formed, F.col("count"))).alias("ragged"),
    )
    return schema_stats.join(record_stats, list(TABLE_KEY), "left").fillna(
        0, ["records", "distinct_records", "ragged"]
    )


def describe_columns(exports: CsvExports) -> DataFrame:
    """Profile each file's columns. Header rows are read but not counted, so header-only files still appear."""
    records = exports.records(with_headers=True).where(~is_ragged())
    cells = records.select(
        "file_path",
        "header",
        "record_no",
        F.posexplode("cells").alias("position", "cell"),
    )
    is_data = F.col("record_no") > 0
    is_missing = F.col("cell").isin(*NULL_VALUES)
    widest_type_rank = F.max(
        F.when(is_data & ~is_missing, cell_type_rank(F.col("cell")))
    )
    column_keys = (F.col("position") + 1).alias("column_no"), F.get(
        "header", "position"
    ).alias("column_name")
    return cells.groupBy("file_path", *column_keys).agg(
        F.coalesce(
            F.get(string_array_literal(CELL_TYPES), widest_type_rank), F.lit("empty")
        ).alias("inferred_type"),
        F.count_if(is_data).alias("cells"),
        F.count_if(is_data & is_missing).alias("null_cells"),
    )


def csv_table_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return a catalog of each school's CSV tables with their layouts, columns and record counts."""
    exports = CsvExports.read(spark, data_dir, schools)
    write_notices(
        [build_missing_table_name_notices(exports)],
        resolve_output_folder(spark, output_dir, "catalog"),
    )
    return describe_tables(exports)


def csv_column_types(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the inferred type and null count for each column of each CSV file."""
    return describe_columns(CsvExports.read(spark, data_dir, schools).named(""))


def drop_folder_files(
    spark: SparkSession, folders: Sequence[str], *, pattern: str = "*.csv"
) -> DataFrame:
    """List files in drop folders with their school, table, size and timestamp, without reading their contents."""
    school_id = resolve_school_id(
        [qualify_path(spark, folder) for folder in folders], None
    )
    return list_files(spark, folders, pattern).select(
        school_id.alias("school_id"), table_name().alias("table_name"), "*"
    )
