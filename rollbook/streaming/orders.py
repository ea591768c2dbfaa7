"""Maintain the latest state of shop orders from timestamped exports that overlap and arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import file_name, null_as_empty
from rollbook.sources.csv_exports import (
    CsvExports,
    get_bound_cell,
    is_ragged,
    build_quarantine_notices,
)
from rollbook.sources.folders import resolve_school_id
from rollbook.sources.tables import stream_table
from rollbook.storage.filesystem import join, qualify_path
from rollbook.storage.keyed_table import KeyedTable, make_keep_latest_merge
from rollbook.storage.notices import NOTICE_SCHEMA
from rollbook.storage.workspace import resolve_output_folder
from rollbook.streaming.runner import CATCH_UP, Pace, StreamTarget, run_stream

ORDER_COLUMNS = ("Order Number", "Buyer Email", "Product Name", "Total Amount")

_EXPORT_FILENAME_PATTERN = (
    r"^Orders_(\d\d)-(\d\d)-((?!0000)\d{4})-(\d\d)(\d\d)(\d\d)\.csv\z"
)


def parse_export_timestamp() -> Column:
    """The UTC time in a name like ``Orders_11-12-2025-225308.csv``; null for any other name."""
    matched_name = F.regexp_substr(file_name(), F.lit(_EXPORT_FILENAME_PATTERN))
    return F.regexp_replace(
        matched_name, _EXPORT_FILENAME_PATTERN, "$3-$1-$2T$4:$5:$6Z"
    ).try_cast("timestamp")


def _records(files: DataFrame) -> DataFrame:
    columns = {
        heading.replace(" ", ""): get_bound_cell(index)
        for index, heading in enumerate(ORDER_COLUMNS)
    }
    reject_reason = F.when(is_ragged(), "ragged_record").when(
        null_as_empty("OrderNumber") == "", "no_order_number"
    )
    records = (
        CsvExports.parse(files).bound_to(ORDER_COLUMNS).records().withColumns(columns)
    )
    return records.withColumn("problem", reject_reason).drop(
        "header", "places", "cells"
    )


def _filter_valid_orders(records: DataFrame) -> DataFrame:
    return records.where(F.isnull("problem"))


def _build_rejection_notices(records: DataFrame) -> DataFrame:
    return build_quarantine_notices(
        records.where(F.isnotnull("problem")), F.col("problem")
    )


def rejected_orders_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, join(state_dir, "quarantine"), NOTICE_SCHEMA, lambda df: df.distinct()
    )


def maintain_orders(
    files: DataFrame, state_dir: str, pace: Pace = CATCH_UP
) -> DataFrame:
    """Upsert orders from a stream of files, keeping the latest by export time rather than arrival time."""
    spark = files.sparkSession
    orders_table = KeyedTable(
        spark,
        join(state_dir, "orders"),
        """school_id bigint, OrderNumber string, BuyerEmail string, ProductName string, TotalAmount string,
        exported_at timestamp, file_path string, record_no bigint""",
        make_keep_latest_merge(
            ["school_id", "OrderNumber"], ["exported_at", "file_path", "record_no"]
        ),
    )
    exports = files.withColumn("exported_at", parse_export_timestamp()).where(
        F.isnotnull("exported_at")
    )
    targets = [
        StreamTarget(orders_table, _filter_valid_orders),
        StreamTarget(rejected_orders_table(spark, state_dir), _build_rejection_notices),
    ]
    run_stream(_records(exports), targets, state_dir, pace)
    return orders_table.read().drop("record_no")


def watch_order_folder(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    *,
    school: int | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert orders from a landing folder that holds either one school's files or a subfolder per school ID."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter="Orders_*.csv", **pace.reader_options()
    )
    files = reader.load(str(source_dir)).selectExpr(
        "path AS file_path", "CAST(content AS string) AS file_text"
    )
    school_files = files.withColumn(
        "school_id", resolve_school_id([qualify_path(spark, source_dir)], school)
    )
    return maintain_orders(
        school_files, resolve_output_folder(spark, state_dir, "orders"), pace
    )


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the latest version of each shop order as rows are appended to the ``export_files`` table."""
    files = stream_table(spark, data_dir, "export_files", **pace.reader_options())
    return maintain_orders(
        files, resolve_output_folder(spark, state_dir, "orders"), pace
    )
