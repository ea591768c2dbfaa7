"""Transform a snapshot's sixteen entity tables into the seven roster tables."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.config import DEFAULT_SITE, Site
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import first_row_per_key, last_row_per_key
from rollbook.plans.roster.people import (
    can_have_staff_address,
    is_active_teacher,
    is_graded_student,
)
from rollbook.session import run_concurrently
from rollbook.sources.cache import list_snapshots
from rollbook.sources.snapshot import EntityTables, Snapshot
from rollbook.sources.tables import ROSTER_TABLES, TABLE_SCHEMAS, Roster, SchoolIds
from rollbook.storage.filesystem import (
    list_completed_folders,
    join,
    mark_done,
    unique_name,
)
from rollbook.storage.workspace import materialize

# Maps API field names to roster column names, per entity.
COLUMN_NAMES = {
    "families": {
        "Code": "family_code",
        "Name": "family_name",
        "Address": "address",
        "Address2": "address2",
        "City": "city",
        "State": "state_name",
        "ZIP": "zip",
    },
    "family_contacts": {
        "FirstName": "first_name",
        "LastName": "last_name",
        "Email": "email",
        "Relation": "relation",
        "PrimaryParent": "primary_parent",
        "CellPhone": "cell_phone",
        "WorkPhone": "work_phone",
        "HomePhone": "home_phone",
    },
    "students": {
        "FirstName": "first_name",
        "LastName": "last_name",
        "FamilyID": "family_id",
        "StudentCode": "student_code",
    },
    "student_details": {
        "FirstName": "first_name",
        "LastName": "last_name",
        "Grade": "grade",
        "DOB": "dob",
        "ExtID": "ext_id",
        "StateID": "state_id",
        "Email": "email",
        "Code": "code",
        "HomeroomTeacher": "homeroom_teacher",
    },
    "student_classes": {"Name": "class_name"},
    "employees": {
        "FirstName": "first_name",
        "LastName": "last_name",
        "Email1": "email",
        "Position": "job_position",
        "Active": "is_active",
        "Current": "is_current",
        "ManagerID": "manager_id",
    },
    "classes": {
        "Name": "class_name",
        "Section": "section_label",
        "PrimaryStaffID": "primary_staff_id",
        "PrimaryTeacher": "primary_teacher",
        "TermLength": "term_length",
    },
}

_RECORD_KEY = ["school_id", "ID"]


class DuplicatePolicy(Enum):
    """Which records to keep when a reply contains duplicate IDs."""

    LAST_ELIGIBLE = auto()
    LAST = auto()
    ALL = auto()


def snapshot_to_roster(
    snapshot: EntityTables,
    site: Site = DEFAULT_SITE,
    schools: SchoolIds = None,
    repeats: DuplicatePolicy = DuplicatePolicy.LAST_ELIGIBLE,
) -> Roster:
    """Convert a snapshot to a roster, so that every feed, report and validation can run on newly fetched replies.

    By default, deduplication prefers a feed-eligible record over a later ineligible record with the same ID.
    """
    layout = _RosterLayout(snapshot, site, repeats)
    return Roster(
        lambda name: getattr(layout, name)().select(
            *StructType.fromDDL(TABLE_SCHEMAS[name]).names
        ),
        schools,
    )


def materialize_roster(roster: Roster, tables: Sequence[str] = ROSTER_TABLES) -> Roster:
    """Return the roster with the given tables materialized, to avoid recomputing them on repeated reads."""
    dfs = [roster.load(name) for name in tables]
    materialized = dict(
        zip(
            tables,
            run_concurrently(
                dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
            ),
        )
    )
    return Roster(
        lambda name: materialized[name] if name in materialized else roster.load(name),
        roster.chosen,
    )


def get_or_create_roster_folder(snapshot: Snapshot, site: Site = DEFAULT_SITE) -> str:
    """Return the data folder with the snapshot's roster tables, writing it inside the snapshot on first use."""
    spark = snapshot.spark
    parent_dir = join(snapshot.folder, "roster")
    if completed_folders := list_completed_folders(spark, parent_dir):
        return completed_folders[-1]
    folder = join(parent_dir, unique_name())
    roster = snapshot_to_roster(snapshot, site=site)

    def write_table(name: str) -> None:
        roster.load(name).write.parquet(join(folder, f"{name}.parquet"))

    run_concurrently(spark, *(partial(write_table, name) for name in ROSTER_TABLES))
    mark_done(spark, folder)
    return folder


def resolve_data_folder(
    spark: SparkSession, path: str, site: Site = DEFAULT_SITE
) -> str:
    """Return the latest snapshot's data folder if ``path`` is a cache, otherwise ``path`` itself."""
    snapshots = list_snapshots(spark, path, newest=1)
    return get_or_create_roster_folder(snapshots[-1], site) if snapshots else path


class _RosterLayout:
    """Builds the roster tables, with one method per table. Records with a null ID are dropped.

    Each collected array comes from a single reply, so its size is bounded by that reply.
    """

    def __init__(self, snapshot: EntityTables, site: Site, repeats: DuplicatePolicy):
        self._snapshot = snapshot
        self._site = site
        self._repeats = repeats

    def schools(self) -> DataFrame:
        school_names = last_row_per_key(
            self._records("school"), ["school_id"], ["source_pos"]
        )
        year_struct = F.struct(
            F.col("ID").alias("year_id"),
            F.col("Current").cast("string").alias("is_current"),
            F.col("Name").alias("year_name"),
            F.col("Q1.StartDate").alias("q1_start"),
            F.col("Q3.StartDate").alias("q3_start"),
            F.col("EndDate").alias("end_date"),
        )
        years = lookup_join(
            self._records("years"), self._about("years_details"), _RECORD_KEY, "left"
        )
        return (
            self._snapshot.schools()
            .join(
                school_names.select("school_id", F.col("Name").alias("school_name")),
                "school_id",
                "left",
            )
            .join(
                years.groupBy("school_id").agg(
                    _collect_in_source_order(year_struct).alias("school_years")
                ),
                "school_id",
                "left",
            )
        )

    def families(self) -> DataFrame:
        family_students = self._ids_under("family_students", "student_ids")
        return (
            self._listed("families")
            .join(family_students, _RECORD_KEY, "left")
            .withColumnRenamed("ID", "family_id")
        )

    def family_contacts(self) -> DataFrame:
        return self._in_parent_order("family_contacts", "families").withColumnsRenamed(
            {"ID": "contact_id", "parent_id": "family_id"}
        )

    def students(self) -> DataFrame:
        details = self._records("student_details").select(
            "school_id",
            F.col("parent_id").alias("ID"),
            "source_pos",
            F.struct(*COLUMN_NAMES["student_details"].values()).alias("details"),
        )
        details = self._last(details, is_graded_student()).drop("source_pos")
        field_entries = F.col("Local.General").cast(
            "array<struct<field_name string, field_value string>>"
        )
        custom_fields = self._about("student_custom_fields").select(
            *_RECORD_KEY, field_entries.alias("custom_fields")
        )
        students = (
            self._listed("students")
            .join(details, _RECORD_KEY, "left")
            .join(custom_fields, _RECORD_KEY, "left")
        )
        return students.withColumnRenamed("ID", "student_id")

    def student_classes(self) -> DataFrame:
        return self._in_parent_order("student_classes", "students").withColumnsRenamed(
            {"ID": "class_id", "parent_id": "student_id"}
        )

    def employees(self) -> DataFrame:
        is_teacher = is_active_teacher().eqNullSafe(True)
        eligibility = [is_teacher & can_have_staff_address(self._site), is_teacher]
        return self._listed("employees", *eligibility).withColumnRenamed(
            "ID", "employee_id"
        )

    def classes(self) -> DataFrame:
        facility = F.col("Facility").cast("struct<room string>").alias("facility")
        return (
            self._listed("classes")
            .join(
                self._about("class_details").select(*_RECORD_KEY, facility),
                _RECORD_KEY,
                "left",
            )
            .join(
                self._ids_under("class_students", "directory_ids"), _RECORD_KEY, "left"
            )
            .withColumnRenamed("ID", "class_id")
        )

    def _records(self, entity: str) -> DataFrame:
        return self._snapshot.table(entity).withColumnsRenamed(
            COLUMN_NAMES.get(entity, {})
        )

    def _listed(self, entity: str, *eligibility: Column) -> DataFrame:
        records = self._records(entity).where(F.isnotnull("ID"))
        return (
            records
            if self._repeats is DuplicatePolicy.ALL
            else self._last(records, *eligibility)
        )

    def _last(self, records: DataFrame, *eligibility: Column) -> DataFrame:
        priority_columns = (
            eligibility if self._repeats is DuplicatePolicy.LAST_ELIGIBLE else ()
        )
        return last_row_per_key(records, _RECORD_KEY, [*priority_columns, "source_pos"])

    def _about(self, entity: str) -> DataFrame:
        """Return the first record of each reply, keyed by the request's parent ID."""
        records = self._records(entity).withColumnRenamed("parent_id", "ID")
        return first_row_per_key(records, _RECORD_KEY, ["source_pos"]).drop(
            "source_pos"
        )

    def _ids_under(self, entity: str, output_column: str) -> DataFrame:
        ids_by_parent = (
            self._records(entity)
            .groupBy("school_id", "parent_id")
            .agg(_collect_in_source_order(F.col("ID")).alias(output_column))
        )
        return ids_by_parent.withColumnRenamed("parent_id", "ID")

    def _in_parent_order(self, entity: str, parent_entity: str) -> DataFrame:
        """Return child records with a ``source_pos`` that sorts by parent position, then by child position."""
        parent_positions = self._last(
            self._records(parent_entity).select(*_RECORD_KEY, "source_pos")
        ).select(
            "school_id",
            F.col("ID").alias("parent_id"),
            F.col("source_pos").alias("place"),
        )
        child_records = lookup_join(
            self._records(entity).where(F.isnotnull("ID")),
            parent_positions,
            ["school_id", "parent_id"],
        )
        return child_records.withColumn(
            "source_pos",
            F.shiftleft(F.col("place").cast("bigint"), 32) + F.col("source_pos"),
        )


def _collect_in_source_order(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("source_pos", value.alias("value"))))[
        "value"
    ]
