"""Build the class list report directly from the API, without a snapshot.

Only the entities the report needs are requested, and student IDs come from each class's student list. A failed
request for a class, or for one of its students, skips that class rather than rejecting the whole school.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.text import is_blank
from rollbook.operators.columns import explode_matching_labels
from rollbook.operators.joins import lookup_join, find_unreferenced_rows
from rollbook.operators.keyed import last_row_per_key, union_by_name
from rollbook.plans.api.ingest import live_service
from rollbook.plans.api.stored_layout import COLUMN_NAMES
from rollbook.plans.reports.class_directory import write_class_lists
from rollbook.plans.roster.people import CLASS_KEY, STUDENT_KEY
from rollbook.session import run_concurrently
from rollbook.sources.crawl import build_requests
from rollbook.sources.journal import Journal
from rollbook.sources.replies import REPLY_ORDER, parse_records
from rollbook.sources.service import (
    PULL_KEYS,
    REQUEST_KEYS,
    RecordedReplySource,
    ReplySource,
)
from rollbook.sources.snapshot import ReplyEntityTables
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import materialize, resolve_output_folder, scratch_path


@dataclass(frozen=True)
class _RequestBatch:
    """A batch of requests, deduplicated to one reply each. ``usable`` is null if no reply was received."""

    outcomes: DataFrame

    @classmethod
    def ask(
        cls,
        source: ReplySource,
        targets: DataFrame,
        entities: Sequence[str],
        parent_column: str | None = None,
    ) -> _RequestBatch:
        spark = targets.sparkSession
        requests = build_requests(targets, entities, parent_column)
        replies = Journal(spark, scratch_path(spark, "crawl")).fetch(
            source, requests, "replies", entities
        )
        return cls(
            materialize(
                last_row_per_key(
                    union_by_name([requests, replies]),
                    REQUEST_KEYS,
                    ["usable", *REPLY_ORDER],
                )
            )
        )

    def within(self, pulls: DataFrame) -> _RequestBatch:
        return _RequestBatch(lookup_join(self.outcomes, pulls, PULL_KEYS, "left_semi"))

    def unanswered(self) -> DataFrame:
        return self.outcomes.where("usable IS NOT TRUE")

    def lists(self, entity: str) -> DataFrame:
        """Return one row per usable reply, with its record IDs in source order as ``ids``."""
        replies = self.outcomes.where(F.col("usable") & (F.col("entity") == entity))
        return replies.select(
            *PULL_KEYS,
            "parent_id",
            parse_records(entity, "struct<ID string>")["ID"].alias("ids"),
        )

    def listed(self, entity: str, id_alias: str) -> DataFrame:
        """Explode each reply into one row per distinct non-null ID."""
        ids = F.explode(F.array_distinct(F.array_compact("ids")))
        return self.lists(entity).select(*PULL_KEYS, "parent_id", ids.alias(id_alias))

    def records(self, entity: str) -> DataFrame:
        return (
            ReplyEntityTables(self.outcomes.where("usable"))
            .table(entity)
            .withColumnsRenamed(COLUMN_NAMES.get(entity, {}))
        )

    def last_records(self, entity: str, key_column: str, key_alias: str) -> DataFrame:
        """Return the last record per school and non-null ``key_column``, renaming that column to ``key_alias``."""
        keyed_records = (
            self.records(entity)
            .withColumnRenamed(key_column, key_alias)
            .where(F.isnotnull(key_alias))
        )
        return last_row_per_key(keyed_records, ["school_id", key_alias], ["source_pos"])


def _find_skipped_classes(
    class_batch: _RequestBatch, student_batch: _RequestBatch
) -> DataFrame:
    """Return each class with incomplete data, along with its first failed or missing ``request``."""
    status = F.when(F.isnull("usable"), "missing").otherwise("failed")
    request_label = F.format_string("%s/%s %s", "entity", "parent_id", status).alias(
        "request"
    )
    failed_requests = student_batch.outcomes.where("NOT usable").withColumn(
        "student_id", F.col("parent_id")
    )
    affected_enrollments = lookup_join(
        class_batch.listed("class_students", "student_id"),
        failed_requests.select(*STUDENT_KEY, request_label),
        STUDENT_KEY,
    )
    failures = union_by_name(
        [
            class_batch.unanswered().select("school_id", "parent_id", request_label),
            affected_enrollments,
        ]
    )
    return failures.groupBy("school_id", F.col("parent_id").alias("class_id")).agg(
        F.min("request").alias("request")
    )


def _build_classes(root_batch: _RequestBatch, class_batch: _RequestBatch) -> DataFrame:
    details = class_batch.last_records("class_details", "parent_id", "class_id")
    student_lists = class_batch.lists("class_students").withColumnsRenamed(
        {"parent_id": "class_id", "ids": "directory_ids"}
    )
    return (
        root_batch.last_records("classes", "ID", "class_id")
        .join(
            details.select(
                *CLASS_KEY,
                F.col("Facility").cast("struct<room string>").alias("facility"),
            ),
            [*CLASS_KEY],
            "left",
        )
        .join(student_lists, [*CLASS_KEY])
    )


def _build_students(student_batch: _RequestBatch) -> DataFrame:
    details, custom_fields = (
        student_batch.last_records(entity, "parent_id", "student_id")
        for entity in ("student_details", "student_custom_fields")
    )
    field_entries = F.col("Local.General").cast(
        "array<struct<field_name string, field_value string>>"
    )
    return details.join(custom_fields, [*STUDENT_KEY], "left").select(
        *STUDENT_KEY,
        F.struct(*COLUMN_NAMES["student_details"].values()).alias("details"),
        field_entries.alias("custom_fields"),
    )


def write_class_lists_from_source(
    spark: SparkSession,
    source: ReplySource,
    output_dir: str | None,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write each school's ``class_lists.csv`` from a reply source, and return the rows with their ``pull_id``.

    Each school uses its latest pull with usable replies for families, classes and every family's contacts, and is
    refused if there is none. A class is skipped if its details or student list have no usable reply, or if a request
    for one of its students failed. A student with no replies at all is omitted without skipping the class.
    """
    folder = resolve_output_folder(spark, output_dir, "class-lists")
    root_batch = _RequestBatch.ask(source, source.pulls(), ["families", "classes"])
    contact_batch = _RequestBatch.ask(
        source,
        root_batch.listed("families", "family_id"),
        ["family_contacts"],
        "family_id",
    )
    eligible_pulls = find_unreferenced_rows(
        root_batch.outcomes.select(*PULL_KEYS),
        root_batch.unanswered().union(contact_batch.unanswered()),
        PULL_KEYS,
    )
    latest_pulls = materialize(
        eligible_pulls.groupBy("school_id").agg(F.max("pull_id").alias("pull_id"))
    )
    root_batch, contact_batch = root_batch.within(latest_pulls), contact_batch.within(
        latest_pulls
    )

    class_ids = root_batch.listed("classes", "class_id")
    class_batch = _RequestBatch.ask(
        source, class_ids, ["class_details", "class_students"], "class_id"
    )
    student_ids = (
        class_batch.listed("class_students", "student_id").drop("parent_id").distinct()
    )
    student_batch = _RequestBatch.ask(
        source, student_ids, ["student_details", "student_custom_fields"], "student_id"
    )

    skipped_classes, fetched_classes = run_concurrently(
        spark,
        lambda: materialize(_find_skipped_classes(class_batch, student_batch)),
        lambda: materialize(_build_classes(root_batch, class_batch)),
    )
    tables = {
        "classes": lookup_join(
            fetched_classes, skipped_classes, CLASS_KEY, "left_anti"
        ),
        "students": _build_students(student_batch),
        "families": root_batch.last_records("families", "ID", "family_id"),
        "family_contacts": contact_batch.records("family_contacts").withColumnRenamed(
            "parent_id", "family_id"
        ),
    }
    missing_field_checks = {
        "class_without_teacher_name": is_blank("primary_teacher"),
        "class_without_room": is_blank("facility.room"),
    }
    notices = [
        build_notices(
            find_unreferenced_rows(source.schools(), latest_pulls, ["school_id"]),
            Outcome.REFUSED,
            "no_fitting_pull",
        ),
        build_notices(
            skipped_classes,
            Outcome.SKIPPED,
            "class_with_unanswered_request",
            "class_id",
            "request",
        ),
        build_notices(
            tables["classes"].withColumn(
                "gap", explode_matching_labels(missing_field_checks)
            ),
            Outcome.WARNING,
            F.col("gap"),
            "class_id",
        ),
    ]
    report = write_class_lists(
        Roster(tables.__getitem__, schools), latest_pulls, folder, site, notices
    )
    return lookup_join(report, latest_pulls, ["school_id"]).select(
        *PULL_KEYS, *report.drop("school_id").columns
    )


def api_to_class_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the class list reports from recorded replies. A failed class request skips that class, not the school."""
    return write_class_lists_from_source(
        spark,
        RecordedReplySource.read(spark, data_dir, schools),
        output_dir,
        schools,
        site,
    )


def fetch_class_directory(
    spark: SparkSession,
    base_url: str,
    output_dir: str,
    *,
    schools: Sequence[int],
    connections: int = 8,
    requests_per_second: float = math.inf,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the class list reports from the live API, without a cache."""
    source = live_service(spark, base_url, schools, connections, requests_per_second)
    return write_class_lists_from_source(spark, source, output_dir, schools, site)
