"""Streaming jobs over REST API replies. Each job stores its table and checkpoint in its own ``state_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.names import student_email
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import first_row_per_key
from rollbook.plans.quality.rules import STUDENT_RULES, explode_violations
from rollbook.session import with_settings
from rollbook.sources.replies import (
    HTTP_NO_DATA,
    HTTP_OK,
    REPLY_ORDER,
    validate_replies,
    failure_reason,
    extract_student_observations,
)
from rollbook.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from rollbook.storage.filesystem import join
from rollbook.storage.keyed_table import KeyedTable, make_keep_latest_merge
from rollbook.storage.workspace import resolve_output_folder
from rollbook.streaming.runner import CATCH_UP, Pace, StreamTarget, run_stream

HEALTH_COUNT_COLUMNS = ("replies", "no_data", "failed", "malformed")
ALERT_KEYS = ("school_id", "student_id", "rule", "field", "value")
ACCOUNT_KEYS = ("school_id", "user_principal_name")

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _read_reply_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "api_replies", **pace.reader_options())


def unusable_replies_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the deduplicated quarantine table of unusable replies, each with its rejection ``reason``."""
    schema = f"{TABLE_SCHEMAS['api_replies']}, reason string"
    return KeyedTable(
        spark, join(state_dir, "quarantine"), schema, lambda df: df.distinct()
    )


def stream_latest_replies(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Cache the latest usable reply for each request and quarantine unusable replies."""
    state_dir = resolve_output_folder(spark, state_dir, "latest-replies")
    cache_table = KeyedTable(
        spark,
        join(state_dir, "cache"),
        """school_id bigint, entity string, parent_id string, reply_id bigint, fetched_at timestamp,
        http_status int, body string""",
        make_keep_latest_merge(["school_id", "entity", "parent_id"], REPLY_ORDER),
    )
    targets = [
        StreamTarget(
            cache_table,
            lambda df: df.where(F.isnull("reason")).fillna("", ["parent_id"]),
        ),
        StreamTarget(
            unusable_replies_table(spark, state_dir),
            lambda df: df.where(F.isnotnull("reason")),
        ),
    ]
    replies = validate_replies(_read_reply_stream(spark, data_dir, pace))
    run_stream(
        replies.withColumn("reason", F.when(~F.col("usable"), failure_reason())),
        targets,
        state_dir,
        pace,
    )
    return cache_table.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count total, no-data, failed and malformed replies by UTC hour and entity.

    Replies are deduplicated by ID without a watermark, so a redelivered reply is never counted twice, however
    late it arrives. The RocksDB state store keeps the IDs on disk rather than in executor memory.
    """
    state_dir = resolve_output_folder(spark, state_dir, "fetch-health")
    health_table = KeyedTable(
        spark,
        join(state_dir, "health"),
        "hour_start timestamp, entity string, "
        + ", ".join(f"{name} bigint" for name in HEALTH_COUNT_COLUMNS),
        lambda df: df.groupBy("hour_start", "entity").agg(
            *(F.sum(name).alias(name) for name in HEALTH_COUNT_COLUMNS)
        ),
    )
    status = F.coalesce("http_status", F.lit(0))
    conditions = (
        F.lit(True),
        status == HTTP_NO_DATA,
        ~status.isin(HTTP_OK, HTTP_NO_DATA),
        (status == HTTP_OK) & ~F.col("usable"),
    )
    metrics_df = validate_replies(_read_reply_stream(spark, data_dir, pace)).select(
        "reply_id",
        F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600).alias(
            "hour_start"
        ),
        "entity",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in zip(HEALTH_COUNT_COLUMNS, conditions)
        ),
    )
    with with_settings(spark, ROCKSDB_STATE_SETTINGS):
        run_stream(
            metrics_df.dropDuplicates(["reply_id"]),
            [StreamTarget(health_table, lambda df: df)],
            state_dir,
            pace,
        )
    return health_table.read()


def name_alerts(replies: DataFrame) -> DataFrame:
    violations = explode_violations(
        STUDENT_RULES, {"first_name": "FirstName", "last_name": "LastName"}
    )
    timestamp_columns = (
        F.col("fetched_at").alias(name) for name in ("first_seen", "last_seen")
    )
    return extract_student_observations(replies).select(
        "school_id", "student_id", violations, *timestamp_columns
    )


def stream_student_findings(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate incoming student names, keeping one alert per violation with its first and last seen times."""
    state_dir = resolve_output_folder(spark, state_dir, "student-findings")
    alerts_table = KeyedTable(
        spark,
        join(state_dir, "alerts"),
        """school_id bigint, student_id string, rule string, field string, value string,
        first_seen timestamp, last_seen timestamp""",
        lambda df: df.groupBy(*ALERT_KEYS).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ),
    )
    run_stream(
        _read_reply_stream(spark, data_dir, pace),
        [StreamTarget(alerts_table, name_alerts)],
        state_dir,
        pace,
    )
    return alerts_table.read()


def _get_earliest_observations(sightings: DataFrame) -> DataFrame:
    return first_row_per_key(sightings, ACCOUNT_KEYS, ["first_seen", "reply_id"])


def find_accounts_to_queue(
    replies: DataFrame, users: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    eligible_students = extract_student_observations(replies).dropna(
        subset=["Grade", "FirstName", "LastName"]
    )
    observations = eligible_students.select(
        "school_id",
        F.lower(student_email("FirstName", "LastName", site)).alias(
            "user_principal_name"
        ),
        "student_id",
        F.col("fetched_at").alias("first_seen"),
        "reply_id",
    )
    existing_accounts = users.select(
        "school_id", F.lower("user_principal_name").alias("user_principal_name")
    )
    return lookup_join(
        _get_earliest_observations(observations),
        existing_accounts,
        ACCOUNT_KEYS,
        "left_anti",
    )


def stream_new_accounts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Queue an account once for each student in the reply stream who has a grade but no existing account."""
    state_dir = resolve_output_folder(spark, state_dir, "new-accounts")
    queue_table = KeyedTable(
        spark,
        join(state_dir, "queue"),
        "school_id bigint, user_principal_name string, student_id string, first_seen timestamp, reply_id bigint",
        _get_earliest_observations,
    )

    def find_new_accounts(batch_df: DataFrame) -> DataFrame:
        return find_accounts_to_queue(
            batch_df,
            read_table(batch_df.sparkSession, data_dir, "directory_users"),
            site,
        )

    run_stream(
        _read_reply_stream(spark, data_dir, pace),
        [StreamTarget(queue_table, find_new_accounts)],
        state_dir,
        pace,
    )
    return queue_table.read().drop("reply_id")
