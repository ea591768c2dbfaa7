"""CSV writers for single results and per-school file sets.

Files are UTF-8 with a header. Quotes are escaped by doubling, nulls are written as empty fields, and leading
and trailing whitespace is preserved.
"""

from __future__ import annotations

import csv
import io
import posixpath
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import render_record, writer_options
from rollbook.functions.text import null_string, string_array_literal
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.storage.filesystem import exists
from rollbook.storage.named_files import write_named_files
from rollbook.storage.workspace import materialize, with_size_stats

# Number of students per shard when salting a school's unsorted files.
COUNT_PER_SHARD = 1000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, preserving row order.

    A path ending in ``.csv`` is written as a single file, overwriting any existing one. Any other path
    is written as a new folder of Spark part files.
    """
    if not str(path).endswith(".csv"):
        rows.write.options(**writer_options(len(rows.columns))).csv(
            str(path), header=True
        )
        return
    positional_df = rows.toDF(
        *(f"c{position}" for position in range(len(rows.columns)))
    )
    write_csv_lines(
        positional_df.select(render_record(positional_df.columns)), rows.columns, path
    )


def write_csv_lines(records: DataFrame, headings: Sequence[str], path: str) -> None:
    """Write a single column of pre-rendered CSV records, handling ``path`` as ``write_csv`` does."""
    spark = records.sparkSession
    header = _format_header_line(headings)
    lines = spark.range(0, 1, 1, 1).select(null_string().alias("line")).union(records)
    folder, name = posixpath.split(str(path))
    if name.endswith(".csv"):
        stem = F.lit(name.removesuffix(".csv"))
    elif exists(spark, path):
        raise ValueError(f"{path} exists already")
    else:
        folder = str(path)
        stem = F.format_string("part-%07d", F.spark_partition_id())
    write_named_files(
        lines.withColumn("stem", stem), folder or ".", defaultdict(lambda: header)
    )


@dataclass(frozen=True)
class SchoolFile:
    """Specification of a CSV file written to each school's folder.

    ``school`` is the column that partitions rows into school folders, and ``order_by`` lists the string or
    ordinal columns to sort by. ``headings`` overrides the column names in the header.
    """

    name: str
    rows: DataFrame
    columns: Sequence[str]
    school: str = "school_id"
    order_by: Sequence[str] = ()
    headings: Sequence[str] | None = None

    def lines(self) -> DataFrame:
        return self.rows.select(
            F.col(self.school).alias("school_id"),
            F.lit(self.name).alias("file_name"),
            *(
                self._sortable_text(column).alias(f"key{index}")
                for index, column in enumerate(self.order_by)
            ),
            render_record(self.columns).alias("line"),
        )

    def _sortable_text(self, column: str) -> Column:
        is_string = dict(self.rows.dtypes)[column] == "string"
        return (
            F.col(column)
            if is_string
            else F.lpad(F.col(column).cast("string"), 19, "0")
        )


def write_school_files(
    files: Sequence[SchoolFile],
    schools: DataFrame,
    folder: str,
    manifest_path: str | None = None,
) -> DataFrame:
    """Write ``<folder>/<school_id>/<name>.csv`` for each file specification and each row of ``schools``.

    Schools with no rows get a header-only file, and rows for schools not in ``schools`` are dropped. Returns the
    manifest from ``write_named_files``, with the stem split into ``school_id`` and ``file_name``.

    To limit skew, small schools share a task and large ones are split across tasks. Sorted files rely on range
    partitioning for this. Unsorted files are salted by the student ``count``, if ``schools`` has that column, and
    Spark splits any partitions that are still too large.
    """
    num_shards = (
        F.ceil(F.coalesce("count", F.lit(1)) / COUNT_PER_SHARD)
        if "count" in schools.columns
        else F.lit(1)
    )
    schools = with_size_stats(schools.select("school_id", num_shards.alias("shards")))
    file_key = ("school_id", "file_name")
    partitioned_dfs = []
    if unsorted_files := [file for file in files if not file.order_by]:
        salted_df = _build_file_lines(unsorted_files, schools).withColumn(
            "shard", F.pmod(F.xxhash64("line"), "shards")
        )
        partitioned_dfs.append(
            salted_df.hint("rebalance", *file_key, "shard").sortWithinPartitions(
                *file_key
            )
        )
    if sorted_files := [file for file in files if file.order_by]:
        sort_keys = [
            f"key{index}"
            for index in range(max(len(file.order_by) for file in sorted_files))
        ]
        # Materialize first: range partitioning reads its input twice, once to sample it and once to shuffle it.
        partitioned_dfs.append(
            materialize(_build_file_lines(sorted_files, schools)).orderBy(
                *file_key, *sort_keys, "line"
            )
        )
    lines = union_by_name(
        df.select(F.concat_ws("/", *file_key).alias("stem"), "line")
        for df in partitioned_dfs
    )
    headers = {
        file.name: _format_header_line(file.headings or file.columns) for file in files
    }
    return parse_file_stem(write_named_files(lines, folder, headers, manifest_path))


def parse_file_stem(manifest_df: DataFrame) -> DataFrame:
    """Split a manifest's ``stem`` column into ``school_id`` and ``file_name``."""
    school_id = F.substring_index("stem", "/", 1).cast("bigint")
    file_name = F.substring_index("stem", "/", -1)
    return manifest_df.select(
        school_id.alias("school_id"), file_name.alias("file_name"), "*"
    ).drop("stem")


def _build_file_lines(files: Sequence[SchoolFile], schools: DataFrame) -> DataFrame:
    """Return the CSV lines for ``schools``, plus a null placeholder per file so that empty files are created.

    The placeholder also carries its school's ``shards``, so a small file is written by one task and needs no
    concatenation.
    """
    placeholders = schools.select(
        "*",
        F.explode(string_array_literal(file.name for file in files)).alias("file_name"),
    )
    lines = union_by_name(file.lines() for file in files)
    return union_by_name([lookup_join(lines, schools, ["school_id"]), placeholders])


def _format_header_line(headings: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(headings)
    return buffer.getvalue().removesuffix("\r\n")
