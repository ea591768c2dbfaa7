"""Schema-agnostic inspection of API response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json_text import (
    count_decoded_escapes,
    count_dropped_escapes,
    repair_escapes,
)
from rollbook.sources.replies import HTTP_OK, flatten_replies, explode_records
from rollbook.sources.tables import SchoolIds, read_table
from rollbook.storage.notices import Outcome, build_notices, write_notices
from rollbook.storage.workspace import materialize, resolve_output_folder

_REQUEST_COLUMNS = ("school_id", "entity", "parent_id")


def flatten_fields(parsed: DataFrame) -> DataFrame:
    leaf_fields = explode_records(parsed).select(
        "*", F.explode("fields").alias("field", "value")
    )
    return leaf_fields.select(
        "reply_id", "record_no", "field", *_REQUEST_COLUMNS, "record_key", "value"
    )


def repair_bodies(responses: DataFrame) -> DataFrame:
    bodies = responses.where(
        (F.col("http_status") == HTTP_OK) & F.isnotnull("body")
    ).select("reply_id", "body")
    return bodies.distinct().select(
        "reply_id",
        repair_escapes("body").alias("repaired"),
        count_decoded_escapes("body").alias("decoded"),
        count_dropped_escapes("body").alias("dropped"),
    )


def reply_fields_flat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
) -> DataFrame:
    """Flatten response records to one row per leaf field, named by dotted path. Unparseable bodies are quarantined."""
    successful = read_table(spark, data_dir, "api_replies", schools).where(
        F.col("http_status") == HTTP_OK
    )
    deduplicated = (
        successful.select("reply_id", *_REQUEST_COLUMNS, "body")
        .distinct()
        .withColumn("text", F.col("body"))
    )
    has_error = F.isnotnull("problem")
    parsed = materialize(
        flatten_replies(deduplicated).withColumn(
            "text", F.when(has_error, F.col("text"))
        )
    )
    rejects = build_notices(
        parsed.where(has_error),
        Outcome.QUARANTINED,
        F.col("problem"),
        "reply_id",
        "text",
    )
    write_notices([rejects], resolve_output_folder(spark, output_dir, "fields"))
    return flatten_fields(parsed)


def reply_escape_repair(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Unescape response bodies for Latin-1-only tools, counting the backslash escapes decoded and dropped in each."""
    return repair_bodies(read_table(spark, data_dir, "api_replies", schools))
