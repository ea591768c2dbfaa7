"""Run user-supplied SQL over CSV exports.

Files are grouped into tables by their catalog table name. All cells are strings: an empty cell is ``''``, and a
column missing from a file is null. ``school_key`` identifies the school that owns the file. The dialect is Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import string_array_literal
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import top_rows_per_key, union_by_name
from rollbook.operators.user_functions import load_from_python_file, registered
from rollbook.plans.exports.catalog import (
    TABLE_KEY,
    assign_table_names,
    build_missing_table_name_notices,
)
from rollbook.sources.csv_exports import (
    MAX_COLUMNS,
    SCHOOL_KEY,
    CsvExports,
    get_bound_cell,
    collect_columns,
    normalize_column_names,
)
from rollbook.storage.delivery import write_result
from rollbook.storage.workspace import (
    materialize,
    materialize_in_order,
    with_size_stats,
)

DEDUPE_CHOICES = ("none", "first", "each")

_TRAILING_SEMICOLON_RE = re.compile(r""";(?:\s|--[^\n'"`]*+)*+\Z""")
# Match table references and CTE definitions in Spark's parsed logical plan.
_RELATION_RE = re.compile(r"^[ :+-]*'UnresolvedRelation \[(\w+)\], \[", re.MULTILINE)
_CTE_RE = re.compile(r"^[ :+-]*'?CTE \[(.*)\]$", re.MULTILINE)
_SENTINEL_COLUMN = "every_other_column"


@dataclass(frozen=True)
class TableOptions:
    """Options for loading CSV files as tables.

    ``dedupe`` selects the files within which identical records are deduplicated: ``none``, each school's ``first``
    file per table, or ``each`` file. ``skip_records`` then drops that many leading records from
    every file, for exports with a second header line. ``declared`` lists tables and columns that exist even
    if no file has them, so that a recurring query still runs on an incomplete delivery. A query that needs more than
    ``max_columns`` columns is rejected; in practice this only happens with ``SELECT *``.
    """

    dedupe: str = "none"
    skip_records: int = 0
    declared: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_columns: int = MAX_COLUMNS

    def __post_init__(self) -> None:
        if self.dedupe not in DEDUPE_CHOICES:
            raise ValueError(
                f"dedupe is one of {', '.join(DEDUPE_CHOICES)}, not {self.dedupe!r}"
            )


def find_referenced_tables(spark: SparkSession, sql: str) -> dict[str, str]:
    """Return the table names referenced in the query's parsed plan, as written and keyed by lowercase name."""
    plan = spark.sql(f"EXPLAIN EXTENDED {_wrap_as_subquery(sql)}").collect()[0].plan
    relations = set(_RELATION_RE.findall(plan))
    cte_names = {name for names in _CTE_RE.findall(plan) for name in names.split(", ")}
    if len({name.lower() for name in relations - cte_names}) < len(
        relations - cte_names
    ):
        raise ValueError(
            "the query spells a table in two ways, which Spark cannot tell apart"
        )
    return {
        name.lower(): name
        for name in sorted(relations, key=lambda name: (name not in cte_names, name))
    }


def resolve_table_columns(
    tables: CsvExports,
    table_refs: Mapping[str, str],
    options: TableOptions,
    named_in: str | None = None,
) -> dict[str, list[str]]:
    """Map each referenced table to its declared columns plus its file headers (only those in ``named_in``, if given).

    An exact table name match takes precedence. Otherwise matching is case-insensitive and prefers declared tables.
    """
    headers = tables.files.select(
        "table_name", F.posexplode_outer("header").alias("position", "name")
    )
    if named_in is not None:
        is_referenced = F.lit(named_in.lower().replace("``", "`")).contains(
            F.lower("name")
        )
        headers = headers.withColumn("name", F.when(is_referenced, F.col("name")))
    min_positions = headers.groupBy("table_name", "name").agg(
        F.min("position").alias("position")
    )
    columns = {
        table: dict.fromkeys(names)
        for table, names in options.declared.items()
        if table.lower() in table_refs
    }
    for table, name, _ in collect_columns(
        min_positions.orderBy("table_name", "position", "name"), options.max_columns
    ):
        columns.setdefault(table, {}).update({} if name is None else {name: None})
    resolved = {
        table.lower(): table
        for table in [*reversed(columns), *(columns.keys() & table_refs.values())]
    }
    return {table: list(columns[table]) for table in resolved.values()}


def _needs_unreferenced_columns(
    spark: SparkSession, sql: str, columns: Mapping[str, Sequence[str]]
) -> bool:
    """Return whether the query needs columns it does not name, by checking if a sentinel survives column pruning."""

    def build_stub_table(headers: Sequence[str]) -> DataFrame:
        cells = (
            F.col("id").cast("string").alias(label)
            for label in normalize_column_names(headers)
        )
        sentinel = F.concat(F.lit(_SENTINEL_COLUMN), "id").alias(_SENTINEL_COLUMN)
        return spark.range(10).select(F.col("id").alias(SCHOOL_KEY), *cells, sentinel)

    stub_tables = {
        table: build_stub_table(headers) for table, headers in columns.items()
    }
    plan = run_sql(spark, sql, stub_tables, "EXPLAIN FORMATTED ").collect()[0].plan
    return _SENTINEL_COLUMN in plan or not plan.startswith("== Physical Plan ==")


def load_table(
    files: CsvExports, headers: Sequence[str], options: TableOptions
) -> DataFrame:
    cells = (get_bound_cell(i).alias(f"cell{i}") for i in range(len(headers)))
    records = _deduplicate(files.bound_to(headers), options.dedupe)
    data_records = skip_leading_records(
        records.select("file_path", "record_no", "school_id", *cells),
        options.skip_records,
    )
    return data_records.drop("file_path", "record_no").toDF(
        SCHOOL_KEY, *normalize_column_names(headers)
    )


def _deduplicate(table: CsvExports, dedupe: str) -> DataFrame:
    """Return the well-formed records, deduplicated according to ``dedupe``."""

    def keep_first_occurrences(files: CsvExports) -> DataFrame:
        grouped = files.regular_records().groupBy(
            "school_id", "file_path", "places", "cells"
        )
        return grouped.agg(F.min("record_no").alias("record_no"))

    if dedupe == "none":
        return table.regular_records()
    if dedupe == "each":
        return keep_first_occurrences(table)
    first_files = table.files.groupBy(*TABLE_KEY).agg(
        F.min("file_path").alias("file_path")
    )
    first_exports, remaining_exports = table.split_by(
        with_size_stats(first_files.select("file_path"))
    )
    return union_by_name(
        [keep_first_occurrences(first_exports), remaining_exports.regular_records()]
    )


def skip_leading_records(records: DataFrame, count: int) -> DataFrame:
    """Drop the first ``count`` records of each file."""
    if count == 0:
        return records
    records = materialize(records)
    leading = top_rows_per_key(
        records.select("file_path", "record_no"), ["file_path"], ["record_no"], count
    )
    return lookup_join(
        records, with_size_stats(leading), ["file_path", "record_no"], "left_anti"
    )


def _wrap_as_subquery(sql: str) -> str:
    """Strip any trailing semicolon and parenthesize the SQL, so that queries parse but commands do not."""
    return "(\n" + _TRAILING_SEMICOLON_RE.sub("", sql) + "\n)"


def run_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], prefix: str = ""
) -> DataFrame:
    """Run a single query with ``tables`` exposed as CTEs, leaving the Spark catalog unchanged."""
    query = _wrap_as_subquery(sql)
    if not tables:
        return spark.sql(prefix + query)
    bindings = {f"table{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    return spark.sql(
        f"{prefix}WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"),
        **bindings,
    )


def query_exports(
    exports: CsvExports, sql: str, output: str, options: TableOptions
) -> DataFrame:
    """Run the query, write the result preserving row order, and quarantine ragged records from its source tables.

    Only the tables that the query reads are parsed, and only the columns that it uses are projected.
    """
    spark = exports.files.sparkSession
    try:
        table_refs = find_referenced_tables(spark, sql)
        tables = assign_table_names(exports).where(
            F.array_contains(string_array_literal(table_refs), F.lower("table_name"))
        )
        columns = resolve_table_columns(tables, table_refs, options, named_in=sql)
        tables = tables.where(
            F.array_contains(string_array_literal(columns), F.col("table_name"))
        )
        if _needs_unreferenced_columns(spark, sql, columns):
            columns = resolve_table_columns(tables, table_refs, options)
        loaded_tables = {
            name: load_table(
                tables.where(F.col("table_name") == name), headers, options
            )
            for name, headers in columns.items()
        }
        query_df = run_sql(spark, sql, loaded_tables)
    except AnalysisException as exc:
        raise ValueError(f"the query is not valid: {exc.getMessage()}") from exc
    result = materialize_in_order(query_df)
    write_result(
        result,
        [tables.ragged_notices(), build_missing_table_name_notices(exports)],
        output,
    )
    return result


def query_csv_files(
    spark: SparkSession,
    output: str,
    *,
    files: Sequence[str],
    sql: str,
    dedupe: str = "first",
    skip_records: int = 0,
    max_columns: int = MAX_COLUMNS,
    functions: str | None = None,
) -> DataFrame:
    """Run SQL over CSV files, or folders of CSV files, and write the result as CSV.

    ``functions`` is the path to a Python file. The UDFs in its ``FUNCTIONS`` dict are registered for this query only.
    """
    options = TableOptions(dedupe, skip_records, max_columns=max_columns)
    with registered(
        spark, load_from_python_file(functions, "FUNCTIONS") if functions else {}
    ):
        return query_exports(CsvExports.from_paths(spark, files), sql, output, options)
