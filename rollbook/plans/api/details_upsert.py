"""Incrementally refresh stored student details from per-student requests, without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.roster.people import STUDENT_KEY
from rollbook.session import run_concurrently
from rollbook.sources.replies import (
    get_latest_usable_replies,
    parse_records,
    filter_child_replies,
    build_unusable_notices,
)
from rollbook.sources.tables import read_table
from rollbook.storage.filesystem import join
from rollbook.storage.keyed_table import KeyedTable, make_keep_latest_merge
from rollbook.storage.notices import write_notices
from rollbook.storage.workspace import resolve_output_folder

# Maps each stored column to the API field it is refreshed from.
REFRESHED_FIELDS = {
    "first_name": "FirstName",
    "last_name": "LastName",
    "grade": "Grade",
    "email": "Email",
    "code": "Code",
}

_DETAILS_TYPE = (
    f"struct<{', '.join(f'{column} string' for column in REFRESHED_FIELDS)}>"
)
_RECORD_TYPE = (
    f"struct<{', '.join(f'{field} string' for field in REFRESHED_FIELDS.values())}>"
)


def open_details_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the student details table. A deleted student leaves a tombstone (null details) that supersedes older replies."""
    schema = f"""
        school_id bigint, student_id string, details {_DETAILS_TYPE}, fetched_at timestamp, reply_id bigint,
        action string, refresh int"""
    return KeyedTable(
        spark,
        path,
        schema,
        make_keep_latest_merge(STUDENT_KEY, ["fetched_at", "reply_id", "refresh"]),
    )


def upsert_details(table: KeyedTable, replies: DataFrame) -> DataFrame:
    """Upsert each student's latest usable reply in one batch, and return the current rows with this run's ``action``."""
    next_version = table.version() + 1
    incoming = get_latest_usable_replies(
        filter_child_replies(replies, "student_details"), ["school_id", "parent_id"]
    ).select(
        "school_id",
        F.col("parent_id").alias("student_id"),
        F.get(parse_records("student_details", _RECORD_TYPE), 0)
        .cast(_DETAILS_TYPE)
        .alias("details"),
        "fetched_at",
        "reply_id",
    )
    stored = table.read().select(*STUDENT_KEY, F.col("details").alias("stored"))
    action = F.when(F.isnull("stored"), "inserted").when(
        F.col("stored") == F.col("details"), "unchanged"
    )
    joined = incoming.join(stored, list(STUDENT_KEY), "left")
    changes = joined.withColumns(
        {"action": action.otherwise("updated"), "refresh": F.lit(next_version)}
    )
    table.upsert(changes, next_version, one_per_key=True)

    current_action = F.when(
        F.col("refresh") == next_version, F.col("action")
    ).otherwise("unchanged")
    current_rows = table.read().where(F.isnotnull("details"))
    return current_rows.select(
        *STUDENT_KEY, "details.*", current_action.alias("action"), "reply_id"
    )


def student_details_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete stored student details based on API replies. A new table is seeded from the roster."""
    folder = resolve_output_folder(spark, output_dir, "student-details")
    table = open_details_table(spark, join(folder, "student_details"))
    replies = read_table(spark, data_dir, "api_replies").where(
        F.col("entity") == "student_details"
    )
    seed = (
        read_table(spark, data_dir, "students")
        .where(F.isnotnull("details"))
        .select(
            *STUDENT_KEY,
            F.struct(*(f"details.{column}" for column in REFRESHED_FIELDS)).alias(
                "details"
            ),
        )
    )
    run_concurrently(
        spark,
        lambda: table.upsert(seed, version=0, one_per_key=True),
        lambda: write_notices([build_unusable_notices(replies)], folder),
    )
    return upsert_details(table, replies)
