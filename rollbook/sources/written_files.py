"""Read back the files in a ``write_school_files`` manifest, as a downstream consumer would.

Tasks open the paths directly, which avoids a directory listing per school. Large files are parsed block by block with
Arrow's streaming reader. Its startup cost far exceeds the time to parse a small file, so small files are read whole.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from csv import reader as split_records
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame

from rollbook.functions.text import quoted_name
from rollbook.session import register_module_by_value, get_task_count
from rollbook.storage.named_files import resolve_arrow_path

register_module_by_value(__name__)

_BLOCK_BYTES = 1024 * 1024
_SMALL_FILE_BYTES = 64 * 1024


def read_written_rows(manifest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``school_id`` and the given columns of each file, with empty cells as null. A missing column raises."""
    schema = ", ".join(
        ["school_id bigint", *(f"{quoted_name(column)} string" for column in columns)]
    )
    return _repartition_by_file(manifest).mapInArrow(
        partial(_rows, list(columns)), schema
    )


def read_written_lines(manifest: DataFrame, separator: str) -> DataFrame:
    """Return ``school_id``, ``file_name``, ``line_no`` and concatenated ``cells`` per record. The header is line 0."""
    schema = "school_id bigint, file_name string, line_no bigint, cells string"
    return _repartition_by_file(manifest).mapInArrow(
        partial(_read_line_batches, separator), schema
    )


def describe_written_files(manifest: DataFrame) -> DataFrame:
    """Return each file's header, row count and non-empty cell count."""
    schema = "school_id bigint, file_name string, header string, row_count bigint, filled_cells bigint"
    return _repartition_by_file(manifest).mapInArrow(_describe_file_batches, schema)


def _repartition_by_file(manifest: DataFrame) -> DataFrame:
    return manifest.repartition(get_task_count(manifest.sparkSession), "file_path")


def _blocks(file: dict) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Yield ``(header, records)`` per block. Reading the header as data makes Arrow infer every column as string."""
    filesystem, path = resolve_arrow_path(file["file_path"])
    block_size = min(_BLOCK_BYTES + 2 * file["longest"], file["size"] + 1)
    with filesystem.open_input_file(path) as stream:
        if stream.size() <= _SMALL_FILE_BYTES:
            yield _parse_single_block(stream.read())
            return
        reader = csv.open_csv(
            stream,
            csv.ReadOptions(
                autogenerate_column_names=True, use_threads=False, block_size=block_size
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(null_values=[""], strings_can_be_null=True),
        )
        first_batch = reader.read_next_batch()
        header = [column[0].as_py() for column in first_batch.columns]
        yield header, first_batch.slice(1)
        yield from ((header, records) for records in reader)


def _parse_single_block(data: bytes) -> tuple[list[str], pa.RecordBatch]:
    lines = io.StringIO(data.decode("utf-8-sig", errors="replace"), newline="")
    columns = list(zip(*filter(None, split_records(lines)), strict=True))
    header = [column[0] for column in columns]
    arrays = [
        pa.array([cell or None for cell in column[1:]], pa.string(), from_pandas=False)
        for column in columns
    ]
    return header, pa.RecordBatch.from_arrays(arrays, header)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (file for batch in batches for file in batch.to_pylist())


def _rows(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in _listed(batches):
        for header, records in _blocks(file):
            if not set(columns) <= set(header):
                raise ValueError(
                    f"{file['file_path']} needs the columns {', '.join(columns)}"
                )
            projected = records.rename_columns(header).select(columns)
            yield projected.add_column(
                0, "school_id", pa.repeat(file["school_id"], len(records))
            )


def _read_line_batches(
    separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in _listed(batches):
        offset = 0
        for header, records in _blocks(file):
            lines = pc.binary_join_element_wise(
                *records.columns, separator, null_handling="replace"
            )
            if not offset:
                lines = pa.concat_arrays([pa.array([separator.join(header)]), lines])
            origin_columns = {
                name: pa.repeat(file[name], len(lines))
                for name in ("school_id", "file_name")
            }
            yield pa.record_batch(
                origin_columns
                | {"line_no": np.arange(offset, offset + len(lines)), "cells": lines}
            )
            offset += len(lines)


def _describe_file_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def describe_file(file: dict) -> dict:
        stats = {"header": None, "row_count": 0, "filled_cells": 0}
        for header, records in _blocks(file):
            stats["header"] = ",".join(header)
            stats["row_count"] += len(records)
            stats["filled_cells"] += sum(
                len(column) - column.null_count for column in records.columns
            )
        return {"school_id": file["school_id"], "file_name": file["file_name"]} | stats

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [describe_file(file) for file in batch.to_pylist()]
        )
