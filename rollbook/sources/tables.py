"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.storage.filesystem import is_file, join

# The schools a job should cover; None means all of them.
SchoolIds = Sequence[int] | None

TABLE_SCHEMAS = {
    "schools": """
        school_id bigint, school_name string,
        school_years array<struct<
            year_id string, is_current string, year_name string, q1_start string, q3_start string,
            end_date string>>""",
    "families": """
        family_id string, school_id bigint, source_pos bigint, family_code string, family_name string,
        address string, address2 string, city string, state_name string, zip string,
        student_ids array<string>""",
    "family_contacts": """
        contact_id string, school_id bigint, source_pos bigint, family_id string, first_name string,
        last_name string, email string, relation string, primary_parent int, cell_phone string,
        work_phone string, home_phone string""",
    "students": """
        student_id string, school_id bigint, first_name string, last_name string, family_id string,
        student_code string,
        details struct<
            first_name string, last_name string, grade string, dob string, ext_id string, state_id string,
            email string, code string, homeroom_teacher string>,
        custom_fields array<struct<field_name string, field_value string>>""",
    "employees": """
        employee_id string, school_id bigint, first_name string, last_name string, email string,
        job_position string, is_active int, is_current int, manager_id string""",
    "classes": """
        class_id string, school_id bigint, class_name string, section_label string, primary_staff_id string,
        primary_teacher string, term_length string, facility struct<room string>,
        directory_ids array<string>""",
    "student_classes": "student_id string, school_id bigint, source_pos bigint, class_id string, class_name string",
    "contact_phones": "contact_id string, school_id bigint, source_pos bigint, form_phone string",
    "numbering_plans": "plan_id bigint, calling_code string, trunk_prefix string, number_pattern string",
    "directory_users": "user_principal_name string, school_id bigint, account_enabled boolean",
    "directory_groups": "group_id string, school_id bigint, display_name string",
    "api_replies": """
        reply_id bigint, school_id bigint, pull_id bigint, entity string, parent_id string,
        fetched_at timestamp, http_status int, body string""",
    "export_files": "file_path string, school_id bigint, landed_at timestamp, file_text string",
    "library_files": "file_path string, school_id bigint, landed_at timestamp, file_text string",
    "exam_reports": "file_path string, school_id bigint, report_kind string, saved_at timestamp, html string",
}
ROSTER_TABLES = (
    "schools",
    "families",
    "family_contacts",
    "students",
    "employees",
    "classes",
    "student_classes",
)


def filter_by_schools(df: DataFrame, schools: SchoolIds) -> DataFrame:
    return df if schools is None else df.where(F.col("school_id").isin(list(schools)))


def read_table(
    spark: SparkSession, data_dir: str, name: str, schools: SchoolIds = None
) -> DataFrame:
    return filter_by_schools(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            join(data_dir, f"{name}.parquet")
        ),
        schools,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read the table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
    path = join(data_dir, f"{name}.parquet")
    # The file stream source requires a directory or a glob, so a single file is read via a glob matching only it.
    return reader.parquet(
        join(data_dir, f"{{{name}}}.parquet") if is_file(spark, path) else path
    )


def _cached_table_property(name: str) -> functools.cached_property:
    return functools.cached_property(lambda roster: roster.load(name))


class Roster:
    """People and class tables for any number of schools. Each table is loaded lazily on first access.

    IDs are scoped to a school, so every join between these tables includes ``school_id`` in its join key.
    """

    schools = _cached_table_property("schools")
    families = _cached_table_property("families")
    family_contacts = _cached_table_property("family_contacts")
    students = _cached_table_property("students")
    employees = _cached_table_property("employees")
    classes = _cached_table_property("classes")
    student_classes = _cached_table_property("student_classes")

    def __init__(self, loader: Callable[[str], DataFrame], chosen: SchoolIds = None):
        self._load, self.chosen = loader, chosen

    def load(self, name: str) -> DataFrame:
        return filter_by_schools(self._load(name), self.chosen)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, schools: SchoolIds = None
    ) -> Roster:
        return cls(lambda name: read_table(spark, data_dir, name), schools)
