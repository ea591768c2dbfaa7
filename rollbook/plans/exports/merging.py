"""Merge two CSV exports into one file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.csv_text import render_cells
from rollbook.functions.numbers import numeric_sort_key
from rollbook.functions.text import column_named, quoted_name, string_array_literal
from rollbook.operators.columns import fill_defaults
from rollbook.operators.joins import lookup_join
from rollbook.operators.merge import (
    LEFT_SUFFIX,
    RIGHT_SUFFIX,
    ROW_ID,
    MergeSpec,
    merge_tables,
)
from rollbook.operators.ordering import rank_rows, sort_rows
from rollbook.session import run_concurrently
from rollbook.sources.csv_exports import (
    NUMBER_COLUMNS,
    SCHOOL_KEY,
    SOURCE_FILE,
    SOURCE_RECORD,
    CsvExports,
    is_numeric_cell,
    normalize_numeric_columns,
)
from rollbook.sources.folders import NO_SCHOOL
from rollbook.sources.sparse_csv import SPARSE_CELLS, SparseTable
from rollbook.sources.tables import SchoolIds
from rollbook.storage.csv_writer import SchoolFile, write_csv_lines
from rollbook.storage.delivery import publish_school_files, write_result
from rollbook.storage.filesystem import parent_of
from rollbook.storage.notices import Outcome, build_notices, write_notices
from rollbook.storage.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_path,
)

# Columns in the school shop exports.
ORDER_COLUMNS = (
    "Order Number",
    "Order Date",
    "Buyer Email",
    "Student First Name",
    "Student Last Name",
    "Product Name",
    "Quantity",
    "Total Amount",
    "Note",
)
PAYMENT_COLUMNS = (
    "Payment Number",
    "Order Number",
    "Paid On",
    "Amount",
    "Method",
    "Note",
)
# Columns in the lending library files.
LOAN_COLUMNS = ("Loan Number", "Copy Number", "Borrower", "Due Date", "Fee", "Note")
COPY_COLUMNS = ("Copy Number", "Title", "Shelf", "Price", "Note")
# Maximum number of merged columns exposed as top-level columns in the returned DataFrame.
MAX_RETURNED_COLUMNS = 1000


def merge_exports(left: DataFrame, right: DataFrame, spec: MergeSpec) -> DataFrame:
    """Join two DataFrames of CSV records within each school, parsing each side only once."""

    def materialize_with_row_id(df: DataFrame) -> DataFrame:
        with_row_id = df.withColumn(ROW_ID, F.xxhash64(SOURCE_FILE, SOURCE_RECORD))
        return materialize(with_row_id.drop(SOURCE_FILE, SOURCE_RECORD))

    sides = run_concurrently(
        left.sparkSession,
        lambda: materialize_with_row_id(left),
        lambda: materialize_with_row_id(right),
    )
    return merge_tables(*sides, spec, within=[SCHOOL_KEY])


@dataclass(frozen=True)
class TypedMergeResult:
    """The merged ``rows``, the names of their sort key columns (``order``), and the rejected schools (``refused``)."""

    rows: DataFrame
    order: list[str]
    refused: DataFrame


def merge_typed(left: DataFrame, right: DataFrame, spec: MergeSpec) -> TypedMergeResult:
    """Join two ``typed_table`` results, matching and sorting numbers by value.

    A school is rejected if a join key is numeric on one side and text on the other; ``key`` reports the left key's name.
    In a numeric column, a non-numeric default sorts after the numbers. Nulls sort last.
    """
    spec.check_keys(left, right)
    rejected = materialize(_find_key_type_conflicts(left, right, spec))
    sides = [
        _fill_typed_defaults(
            lookup_join(df, rejected, [SCHOOL_KEY], "left_anti"),
            dict(zip(keys, defaults)),
            spec.default,
        )
        for df, keys, defaults in (
            (left, spec.left_keys, spec.left_key_defaults),
            (right, spec.right_keys, spec.right_key_defaults),
        )
    ]
    merged = merge_exports(
        *sides, replace(spec, left_key_defaults=(), right_key_defaults=(), default=None)
    )
    source_columns = {
        name if name in merged.columns else name + suffix: (name, suffix)
        for df, suffix in ((right, RIGHT_SUFFIX), (left, LEFT_SUFFIX))
        for name in df.columns
    }
    if unknown := [name for name in spec.sort_by if name not in source_columns]:
        raise ValueError(f"no such sort column: {', '.join(unknown)}")

    def build_sort_key(name: str) -> Column:
        cell, (source_name, suffix) = column_named(name), source_columns[name]
        numeric_key = F.when(
            is_numeric_cell(source_name, cell, NUMBER_COLUMNS + suffix),
            numeric_sort_key(cell),
        )
        return F.coalesce(numeric_key, F.concat(F.lit("2"), cell), F.lit("3"))

    sort_keys = {
        f"_order{position}": build_sort_key(name)
        for position, name in enumerate(spec.sort_by)
    }
    df = merged.withColumns(sort_keys).drop(
        NUMBER_COLUMNS + LEFT_SUFFIX, NUMBER_COLUMNS + RIGHT_SUFFIX
    )
    return TypedMergeResult(df, list(sort_keys), rejected)


def _find_key_type_conflicts(
    left: DataFrame, right: DataFrame, spec: MergeSpec
) -> DataFrame:
    def get_key_types(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        numeric_flags = (
            F.when(column_named(key).isNotNull(), F.array_contains(NUMBER_COLUMNS, key))
            for key in keys
        )
        return df.select(
            SCHOOL_KEY,
            F.posexplode(F.array(*numeric_flags)).alias("position", "is_number"),
        )

    key_types = (
        get_key_types(left, spec.left_keys)
        .union(get_key_types(right, spec.right_keys))
        .groupBy(SCHOOL_KEY, "position")
    )
    conflicts = key_types.agg(
        (F.min("is_number") != F.max("is_number")).alias("clashes")
    ).where("clashes")
    return conflicts.groupBy(SCHOOL_KEY).agg(
        F.lit(list(spec.left_keys))[F.min("position")].alias("key")
    )


def _fill_typed_defaults(
    typed_df: DataFrame, key_defaults: dict[str, str], default: str | None
) -> DataFrame:
    data_columns = typed_df.drop(
        SCHOOL_KEY, SOURCE_FILE, SOURCE_RECORD, NUMBER_COLUMNS, SPARSE_CELLS
    ).columns
    defaults = (
        {} if default is None else dict.fromkeys(data_columns, default)
    ) | key_defaults
    return normalize_numeric_columns(fill_defaults(typed_df, defaults), list(defaults))


@dataclass(frozen=True)
class SparseMergeResult:
    """The merged ``rows`` and their sort columns (``order``). ``cells`` is an array expression aligned with ``headings``."""

    rows: DataFrame
    order: list[str]
    headings: list[str]
    cells: Column

    def filled_cells(self, start: int = 0) -> Column:
        """Return an array of (``heading``, ``cell``) structs for the non-null cells from index ``start`` onward."""
        cells = F.slice(self.cells, start + 1, len(self.headings)).alias("cell")
        entries = F.arrays_zip(
            string_array_literal(self.headings[start:]).alias("heading"), cells
        )
        return F.filter(entries, lambda entry: entry["cell"].isNotNull())

    def write(self, inputs: Sequence[CsvExports], path: str) -> None:
        """Sort the rows in sparse form, write them as CSV, and quarantine ragged input records."""
        lines = _sort_merged(self.rows, self.order).select(render_cells(self.cells))
        run_concurrently(
            lines.sparkSession,
            lambda: write_csv_lines(lines, self.headings, path),
            lambda: write_notices(
                [exports.ragged_notices() for exports in inputs], parent_of(path)
            ),
        )


def merge_sparse(
    left: SparseTable, right: SparseTable, spec: MergeSpec
) -> SparseMergeResult:
    """Join tables of any width using ``merge_typed``, projecting only join and sort keys as top-level columns."""
    sort_columns = (
        name.removesuffix(suffix)
        for name in spec.sort_by
        for suffix in (LEFT_SUFFIX, RIGHT_SUFFIX)
    )
    required = {
        name.lower() for name in (*spec.left_keys, *spec.right_keys, *sort_columns)
    }
    projected = (
        side.typed_table([label for label in side.labels if label.lower() in required])
        for side in (left, right)
    )
    typed_result = merge_typed(*projected, spec)
    if conflict := typed_result.refused.first():
        raise ValueError(
            f"the key {conflict.key} holds numbers on one side and text on the other; merge as text"
        )

    shared_key_indices = [
        right.labels.index(right_key)
        for left_key, right_key in zip(spec.left_keys, spec.right_keys)
        if left_key == right_key
    ]
    labels = {
        LEFT_SUFFIX: left.labels,
        RIGHT_SUFFIX: [
            label for i, label in enumerate(right.labels) if i not in shared_key_indices
        ],
    }
    collisions = set.intersection(
        *({label.lower() for label in side} for side in labels.values())
    )
    headers = [
        label + suffix if label.lower() in collisions else label
        for suffix, side in labels.items()
        for label in side
    ]
    left_cells, right_cells = (
        side.all_cells(
            F.col(SPARSE_CELLS + suffix), dict(zip(keys, defaults)), spec.default
        )
        for side, suffix, keys, defaults in (
            (left, LEFT_SUFFIX, spec.left_keys, spec.left_key_defaults),
            (right, RIGHT_SUFFIX, spec.right_keys, spec.right_key_defaults),
        )
    )
    cells = F.concat(
        left_cells, F.filter(right_cells, lambda _, i: ~i.isin(shared_key_indices))
    )
    return SparseMergeResult(
        materialize(typed_result.rows), typed_result.order, headers, cells
    )


def _sort_merged(merged: DataFrame, sort_by: Sequence[str]) -> DataFrame:
    """Sort by ``sort_by``, if given, using the row ID as a tiebreaker to spread equal keys across tasks."""
    return sort_rows(merged, [*sort_by, ROW_ID] if sort_by else [])


def write_merged(
    merged: DataFrame, sort_by: Sequence[str], inputs: Sequence[CsvExports], path: str
) -> None:
    """Write the merged rows and quarantine ragged input records."""
    write_result(
        _sort_merged(merged, sort_by).drop(ROW_ID),
        [exports.ragged_notices() for exports in inputs],
        path,
    )


def merge_csv_files(
    spark: SparkSession,
    left: str,
    right: str,
    output: str,
    *,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    left_key_defaults: Sequence[str] = (),
    right_key_defaults: Sequence[str] = (),
    default: str | None = None,
    sort_by: Sequence[str] = (),
    as_text: bool = False,
    max_columns: int = MAX_RETURNED_COLUMNS,
) -> DataFrame:
    """Join two CSV files, or folders of CSV files, on the given key pairs and write the result.

    Numeric columns match and sort by exact value, unless ``as_text`` is set to keep every cell as raw text. The
    files may have any number of columns, and all are written. The returned DataFrame has the first ``max_columns``
    as top-level columns, and any remaining non-null cells in the ``other_cells`` map.
    """
    spec = MergeSpec(
        left_keys,
        right_keys,
        how,
        left_key_defaults,
        right_key_defaults,
        default,
        sort_by,
    )
    inputs = run_concurrently(
        spark,
        *(
            partial(CsvExports.from_paths, spark, [path], NO_SCHOOL)
            for path in (left, right)
        ),
    )
    merged = merge_sparse(
        *run_concurrently(
            spark, *(partial(SparseTable.of, side, as_text) for side in inputs)
        ),
        spec,
    )
    merged.write(inputs, output)

    select_exprs = [
        f"cells[{i}] AS {quoted_name(name)}"
        for i, name in enumerate(merged.headings[:max_columns])
    ]
    if len(select_exprs) == len(merged.headings):
        return merged.rows.select(merged.cells.alias("cells")).selectExpr(*select_exprs)
    other_cells = F.map_from_entries(merged.filled_cells(max_columns)).alias(
        "other_cells"
    )
    return merged.rows.select(merged.cells.alias("cells"), other_cells).selectExpr(
        *select_exprs, "other_cells"
    )


def _normalize_column_names(merged: DataFrame) -> DataFrame:
    return merged.toDF(
        *(
            "school_id" if name == SCHOOL_KEY else name.replace(" ", "_")
            for name in merged.columns
        )
    )


def csv_merge_left(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Left join shop orders to students by name, adding each matching student's grade and contact details."""
    spec = MergeSpec(
        left_keys=["Student Last Name", "Student First Name"],
        right_keys=["Last_name", "First_name"],
        left_key_defaults=["Unknown"],
        right_key_defaults=["Unknown"],
        default="-",
    )
    exports = CsvExports.read(spark, data_dir, schools)
    orders = exports.named("Orders").table(
        ["Order Number", *spec.left_keys, "Product Name", "Total Amount"]
    )
    students = exports.named("students").table(
        ["Student_id", *spec.right_keys, "Grade", "Contact_email"]
    )
    merged = _normalize_column_names(merge_exports(orders, students, spec))
    write_merged(
        merged,
        spec.sort_by,
        [exports.named("Orders", "students")],
        resolve_output_path(spark, output, "merged"),
    )
    return merged.drop(ROW_ID)


def csv_merge_inner(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Inner join shop orders to payments, then rank and write the rows sorted by school and order number."""
    spec = MergeSpec(
        ["Order Number"],
        ["Order Number"],
        "inner",
        sort_by=["school_id", "Order_Number"],
    )
    exports = CsvExports.read(spark, data_dir, schools)
    orders = exports.named("Orders").table(ORDER_COLUMNS)
    payments = exports.named("Payments").table(PAYMENT_COLUMNS)
    merged = materialize(_normalize_column_names(merge_exports(orders, payments, spec)))
    inputs = [exports.named("Orders", "Payments")]
    ranked, _ = run_concurrently(
        spark,
        lambda: rank_rows(merged, ["school_id"], ["Order_Number"], "sort_rank"),
        lambda: write_merged(
            merged, spec.sort_by, inputs, resolve_output_path(spark, output, "merged")
        ),
    )
    return ranked.select(
        "school_id", "sort_rank", *merged.drop("school_id", ROW_ID).columns
    )


def csv_merge_all_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Left join shop orders to payments and write the result with the union of all schools' columns.

    Schools add custom columns, so the column count is unbounded. In the returned rows, ``cells`` lists non-null values
    as ``heading=cell`` pairs, sorted and delimited by ``|``. Orders with a null order number match no payments.
    """
    spec = MergeSpec(["Order Number"], ["Order Number"], nulls_match=False)
    exports = CsvExports.read(spark, data_dir, schools)
    inputs = [exports.named("Orders"), exports.named("Payments")]
    sides = run_concurrently(
        spark, *(partial(SparseTable.of, side, True, spec.left_keys) for side in inputs)
    )
    merged = merge_sparse(*sides, spec)
    school_cell = F.array(F.col(SCHOOL_KEY).cast("string"))
    with_school_key = replace(
        merged,
        headings=[SCHOOL_KEY, *merged.headings],
        cells=F.concat(school_cell, merged.cells),
    )
    with_school_key.write(inputs, resolve_output_path(spark, output, "merged"))
    pairs = F.transform(
        merged.filled_cells(),
        lambda entry: F.concat_ws("=", entry["heading"], entry["cell"]),
    )
    cells = F.array_join(F.sort_array(pairs), "|").alias("cells")
    return _normalize_column_names(
        merged.rows.select(SCHOOL_KEY, *map(column_named, spec.left_keys), cells)
    )


def csv_merge_typed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Left join library loans to copies, then rank and write each school's rows sorted by fee and copy number.

    The scanner writes ``000009`` where the spreadsheet has ``9.0``, so numbers are compared by value. A school
    is rejected if its copy numbers are numeric on one side of the join and text on the other.
    """
    spec = MergeSpec(["Copy Number"], ["Copy Number"], sort_by=["Fee", "Copy Number"])
    folder = resolve_output_folder(spark, output_dir, "loans")
    exports = CsvExports.read(spark, data_dir, schools, "library_files")
    loans, copies = run_concurrently(
        spark,
        lambda: exports.named("Loans").typed_table(LOAN_COLUMNS),
        lambda: exports.named("Copies").typed_table(COPY_COLUMNS),
    )
    typed_result = merge_typed(loans, copies, spec)
    merged = materialize(_normalize_column_names(typed_result.rows))
    rejected = _normalize_column_names(typed_result.refused)
    columns = merged.drop("school_id", ROW_ID, *typed_result.order).columns

    output_file = SchoolFile("loans", merged, columns, order_by=typed_result.order)
    valid_schools = lookup_join(
        exports.named("Loans").files.select("school_id").distinct(),
        rejected,
        ["school_id"],
        "left_anti",
    )
    notices = [
        build_notices(rejected, Outcome.REFUSED, "key_types_clash", detail="key"),
        exports.named("Loans", "Copies").ragged_notices(),
    ]
    ranked, _ = run_concurrently(
        spark,
        lambda: rank_rows(merged, ["school_id"], typed_result.order, "sort_rank"),
        lambda: publish_school_files(
            [output_file], valid_schools, notices, folder, schools
        ),
    )
    return ranked.select("school_id", "sort_rank", *columns)
