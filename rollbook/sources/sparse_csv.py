"""Sparse row representation for CSV files with any number of distinct headers.

One column per header does not scale beyond a few thousand columns, and wastes space well before that. Each record is
instead a map from column index to non-null value, which keeps query plans small and shuffles only populated cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import NUMBER_PATTERN, normalize_number
from rollbook.functions.text import null_string, string_array_literal
from rollbook.operators.joins import lookup_join
from rollbook.sources.csv_exports import (
    NULL_VALUES,
    NUMBER_COLUMNS,
    CsvExports,
    normalize_column_names,
    record_origin_columns,
    normalize_numeric_columns,
)
from rollbook.storage.workspace import materialize

SPARSE_CELLS = "_sparse_cells"


@dataclass(frozen=True)
class SparseTable:
    """A table whose ``rows`` hold each record's origin columns and a ``SPARSE_CELLS`` map keyed by ``labels`` index.

    Only the labels are held on the driver, which costs about as much as the table's header row. ``holds_numbers``
    has one byte per column: 1 if the column has values and all of them are numeric.
    """

    rows: DataFrame
    labels: list[str]
    holds_numbers: bytes

    @classmethod
    def of(
        cls,
        exports: CsvExports,
        as_text: bool = False,
        declared_columns: Sequence[str] = (),
    ) -> SparseTable:
        """Build a table from the union of all files' columns, leftmost first, plus any missing ``declared_columns``.

        Duplicate headers within a file get a suffix, so the second ``Note`` becomes ``Note.1``.
        """
        headers = exports.files.select(
            "file_path", F.posexplode("header").alias("position", "heading")
        )
        occurrence = (
            F.row_number().over(
                Window.partitionBy("file_path", "heading").orderBy("position")
            )
            - 1
        )
        headers = materialize(headers.withColumn("repeat", occurrence))
        column_keys = ["heading", "repeat"]
        min_positions = headers.groupBy(*column_keys).agg(
            F.min("position").alias("leftmost")
        )
        columns = min_positions.withColumn(
            "name", F.concat_ws(".", "heading", F.nullifzero("repeat"))
        ).toArrow()
        columns = columns.sort_by(
            [(name, "ascending") for name in ("leftmost", "name", "repeat")]
        )

        column_indices = columns.select(column_keys).append_column(
            "number", pa.array(range(len(columns)), pa.int32())
        )
        indexed_headers = lookup_join(
            headers, headers.sparkSession.createDataFrame(column_indices), column_keys
        )
        ordered_indices = F.sort_array(F.collect_list(F.struct("position", "number")))[
            "number"
        ]
        file_layouts = materialize(
            indexed_headers.groupBy("file_path").agg(ordered_indices.alias("numbers"))
        )
        non_null_cells = F.filter(
            F.arrays_zip("numbers", "cells"),
            lambda cell: ~cell["cells"].isin(*NULL_VALUES),
        )
        records = lookup_join(exports.regular_records(), file_layouts, ["file_path"])
        rows = materialize(
            records.select(
                *record_origin_columns(),
                F.map_from_entries(non_null_cells).alias(SPARSE_CELLS),
            )
        )

        names = columns["name"].to_pylist()
        labels = normalize_column_names(
            names + [name for name in declared_columns if name not in names]
        )
        numeric_mask = bytearray(len(labels))
        if not as_text:
            numeric_flags = (
                rows.select(F.explode(SPARSE_CELLS))
                .groupBy("key")
                .agg(F.every(F.col("value").rlike(NUMBER_PATTERN)))
            )
            for index, is_numeric in numeric_flags.collect():
                numeric_mask[index] = is_numeric
        return cls(rows, labels, bytes(numeric_mask))

    def typed_table(self, names: Sequence[str]) -> DataFrame:
        """Extract a few named columns from the sparse cells, normalized as in ``CsvExports.typed_table``."""
        indices = {name: self.labels.index(name) for name in names}
        numeric_columns = string_array_literal(
            name for name, index in indices.items() if self.holds_numbers[index]
        )
        extracted = (
            F.try_element_at(SPARSE_CELLS, F.lit(index)).alias(name)
            for name, index in indices.items()
        )
        return normalize_numeric_columns(
            self.rows.select("*", *extracted, numeric_columns.alias(NUMBER_COLUMNS)),
            names,
        )

    def all_cells(
        self,
        sparse_cells: Column,
        defaults: Mapping[str, str],
        default: str | None = None,
    ) -> Column:
        """Convert sparse cells to a dense array, one element per column, normalizing numbers and applying defaults.

        If the record itself is missing, as on the unmatched side of an outer join, every element is null.
        """
        width = len(self.labels)

        def fill_and_normalize(cell: Column, index: Column) -> Column:
            column_defaults = (
                F.when(index == self.labels.index(name), value)
                for name, value in defaults.items()
            )
            filled = F.coalesce(cell, *column_defaults, F.lit(default))
            is_numeric = (
                F.substring(F.lit(self.holds_numbers), index + 1, 1) == b"\1"
            ) & filled.rlike(NUMBER_PATTERN)
            return F.when(is_numeric, normalize_number(filled)).otherwise(filled)

        def pad_entry(entry: Column, previous_index: Column) -> Column:
            gap = F.coalesce(entry["key"], F.lit(width)) - previous_index - 1
            return F.array_append(F.array_repeat(null_string(), gap), entry["value"])

        entries = F.sort_array(F.map_entries(sparse_cells))
        dense_cells = F.slice(
            F.flatten(
                F.zip_with(entries, F.array_prepend(entries["key"], -1), pad_entry)
            ),
            1,
            width,
        )
        return F.coalesce(
            F.transform(dense_cells, fill_and_normalize),
            F.array_repeat(null_string(), width),
        )
