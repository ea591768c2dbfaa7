"""Classic roster feed: seven files per school, five of them sorted, with US-formatted dates."""

from __future__ import annotations

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions import codes
from rollbook.functions.dates import parse_date, term_end, term_start, format_us_date
from rollbook.functions.names import full_name, staff_username, username
from rollbook.functions.phones import PHONE_COLUMNS, compact_phone
from rollbook.functions.text import null_string, strip_text
from rollbook.operators.joins import lookup_required
from rollbook.operators.keyed import last_row_per_key
from rollbook.operators.ordering import number_rows
from rollbook.plans.roster import people
from rollbook.plans.roster.families import join_contacts_to_students
from rollbook.plans.roster.schools import (
    attach_current_year,
    has_current_year,
    get_schools_in_session,
    get_sole_principals,
)
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.sources.written_files import describe_written_files
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.notices import Outcome, build_notices, write_notices
from rollbook.storage.workspace import materialize, resolve_output_folder

PASSWORD_ENV_VAR = "ROLLBOOK_TEACHER_PASSWORD"

# Sort keys for each sorted file. Values are compared as strings.
SORT_ORDER = {
    "students": ("Student_id",),
    "teachers": ("Teacher_id",),
    "enrollments": ("Section_id", "Student_id"),
    "user": ("SIS_ID", "Phone", "Email", "First_Name", "Last_Name"),
    "guardianrelationship": ("SIS_ID", "Email", "Role"),
}


def to_spaced_headers(columns: Sequence[str]) -> list[str]:
    """Replace underscores with spaces to match the header format of the two guardian files."""
    return [column.replace("_", " ") for column in columns]


def _school_column() -> Column:
    return F.col("school_id").alias("School_id")


def build_schools(
    roster: Roster, principals_df: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    return roster.schools.join(principals_df, "school_id").select(
        _school_column(),
        F.col("school_name").alias("School_name"),
        F.col("school_id").alias("School_number"),
        F.lit(site.low_grade).alias("Low_grade"),
        F.lit(site.high_grade).alias("High_grade"),
        full_name("first_name", "last_name").alias("Principal"),
        F.col("email").alias("Principal_email"),
    )


def students(roster: Roster) -> DataFrame:
    """Build the students table. The initial password is the student's code, as printed in the welcome letter."""
    return people.get_graded_students(roster).select(
        F.col("student_id").alias("Student_id"),
        _school_column(),
        username("first_name", "last_name").alias("Username"),
        F.col("ext_id").alias("Student_number"),
        format_us_date(parse_date("dob")).alias("Dob"),
        codes.grade_code("grade").alias("Grade"),
        F.col("state_id").alias("State_id"),
        F.col("email").alias("Secondary_email"),
        F.col("first_name").alias("First_name"),
        F.col("last_name").alias("Last_name"),
        F.lit("").alias("Middle_name"),
        F.lit("").alias("Status"),
        F.col("code").alias("Password"),
    )


def build_sections(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    return attach_current_year(roster.classes, roster).select(
        F.col("class_id").alias("Section_id"),
        _school_column(),
        codes.staff_id_or_null("primary_staff_id").alias("Teacher_id"),
        codes.section_title("class_name", "section_label").alias("Name"),
        codes.term_code("term_length").alias("Term_name"),
        format_us_date(term_start("term_length", "q1_start", "q3_start")).alias(
            "Term_start"
        ),
        format_us_date(term_end("term_length", "q3_start")).alias("Term_end"),
        F.col("class_name").alias("Course_name"),
        F.lit(site.subject_name).alias("Subject"),
        codes.period_code("class_name").alias("Period"),
        F.lit("Active").alias("Status"),
    )


def build_teachers(
    roster: Roster, site: Site = DEFAULT_SITE, password: Column | None = None
) -> DataFrame:
    """Build the teachers table. ``password`` is evaluated per employee row; if omitted, the column is null."""
    username_col = staff_username("first_name", "last_name", "email", site)
    return people.get_addressable_teachers(roster, site).select(
        F.col("employee_id").alias("Teacher_id"),
        _school_column(),
        username_col.alias("Teacher_email"),
        username_col.alias("Username"),
        F.col("job_position").alias("Title"),
        F.col("last_name").alias("Last_name"),
        F.col("first_name").alias("First_name"),
        (null_string() if password is None else password).alias("Password"),
    )


def build_enrollments(roster: Roster) -> DataFrame:
    enrollments_df = people.get_valid_enrollments(roster).select(
        "school_id", "class_id", "student_id"
    )
    return enrollments_df.distinct().toDF("School_id", "Section_id", "Student_id")


def guardian_users(roster: Roster) -> DataFrame:
    guardians_df = roster.family_contacts.where(
        people.is_primary_contact() & people.is_reachable_contact()
    )
    id_columns = [
        "school_id",
        "contact_id",
        "source_pos",
        "email",
        "first_name",
        "last_name",
    ]
    phones_df = guardians_df.unpivot(
        id_columns, list(PHONE_COLUMNS.values()), "kind", "number"
    ).where(F.col("number") != "")
    return (
        last_row_per_key(phones_df, ["school_id", "contact_id", "kind"], ["source_pos"])
        .select(
            "school_id",
            F.col("email").alias("Email"),
            strip_text("first_name").alias("First_Name"),
            strip_text("last_name").alias("Last_Name"),
            compact_phone("number").alias("Phone"),
            F.col("contact_id").alias("SIS_ID"),
        )
        .distinct()
    )


def guardian_links(roster: Roster) -> DataFrame:
    guardians_df = roster.family_contacts.where(
        people.is_primary_contact() & (F.col("email") != "")
    )
    links_df = join_contacts_to_students(
        guardians_df, roster, "email", codes.guardian_role("relation").alias("role")
    )
    deduped_df = links_df.select("school_id", "student_id", "email", "role").distinct()
    return deduped_df.toDF("school_id", "SIS_ID", "Email", "Role")


def build_principal_notices(roster: Roster, principals_df: DataFrame) -> DataFrame:
    unmatched_schools_df = lookup_required(
        roster.schools, principals_df, ["school_id"]
    ).missing
    return build_notices(unmatched_schools_df, Outcome.REFUSED, "no_single_principal")


def resolve_password(spark: SparkSession, password: str | None) -> Column | None:
    """Return the password as a column, falling back to the environment variable, or None if neither is set.

    Uses a scalar subquery rather than a literal to keep the password out of query plans and logs.
    """
    password = password or os.environ.get(PASSWORD_ENV_VAR)
    return (
        spark.createDataFrame(pa.table({"secret": [password]})).scalar()
        if password
        else None
    )


def write_feed(
    roster: Roster,
    principals_df: DataFrame,
    output_dir: str,
    site: Site = DEFAULT_SITE,
    teacher_password: Column | None = None,
    extra_notices: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write the feed for each school with a current year and a row in ``principals_df``, and return the file list."""
    principals_df = materialize(principals_df)
    tables = {
        "schools": build_schools(roster, principals_df, site),
        "students": students(roster),
        "sections": build_sections(roster, site),
        "teachers": build_teachers(roster, site, teacher_password),
        "enrollments": build_enrollments(roster),
    }
    guardian_tables = {
        "user": guardian_users(roster),
        "guardianrelationship": guardian_links(roster),
    }
    files = [
        SchoolFile(name, df, df.columns, "School_id", SORT_ORDER.get(name, ()))
        for name, df in tables.items()
    ] + [
        SchoolFile(
            name,
            df,
            df.columns[1:],
            "school_id",
            SORT_ORDER[name],
            to_spaced_headers(df.columns[1:]),
        )
        for name, df in guardian_tables.items()
    ]
    eligible_schools_df = get_schools_in_session(roster).join(
        principals_df, "school_id", "left_semi"
    )
    notices = [
        build_notices(
            roster.schools.where(~has_current_year()),
            Outcome.REFUSED,
            "no_current_year",
        ),
        build_principal_notices(roster, principals_df),
        people.build_student_notices(roster),
        *people.build_nameless_adult_notices(roster, site),
        *extra_notices,
    ]
    return publish_school_files(
        files, eligible_schools_df, notices, output_dir, roster.chosen
    )


def _add_line_numbers(df: DataFrame, file_name: str) -> DataFrame:
    """Add ``line_no``, the row number within each school's sorted file."""
    school_column = next(
        column for column in df.columns if column.lower() == "school_id"
    )
    return number_rows(df, [school_column], SORT_ORDER[file_name], "line_no")


def roster_feed_classic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
    teacher_password: str | None = None,
) -> DataFrame:
    """Write the classic feed to one folder per school, then read the files back and return a summary.

    Prefer setting the initial teacher password through the ROLLBOOK_TEACHER_PASSWORD environment variable.
    """
    roster = Roster.read(spark, data_dir, schools)
    folder = resolve_output_folder(spark, output_dir, "feed-classic")
    password = resolve_password(spark, teacher_password)
    return describe_written_files(
        write_feed(roster, get_sole_principals(roster), folder, site, password)
    )


def classic_schools(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each school with its principal. Schools without exactly one are excluded and reported in notices."""
    roster = Roster.read(spark, data_dir, schools)
    principals_df = get_sole_principals(roster)
    write_notices(
        [build_principal_notices(roster, principals_df)],
        resolve_output_folder(spark, output_dir, "schools"),
    )
    return build_schools(roster, principals_df, site)


def classic_students(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return students who have a grade level, with usernames, grade codes and US-format birth dates, numbered by ID."""
    return _add_line_numbers(
        students(Roster.read(spark, data_dir, schools)), "students"
    )


def classic_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each class with its teacher, term and term dates for the current year."""
    return build_sections(Roster.read(spark, data_dir, schools), site)


def classic_teachers(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
    teacher_password: str | None = None,
) -> DataFrame:
    """Return active teachers with their usernames, numbered by ID."""
    roster = Roster.read(spark, data_dir, schools)
    return _add_line_numbers(
        build_teachers(roster, site, resolve_password(spark, teacher_password)),
        "teachers",
    )


def classic_enrollments(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return enrollments that reference an existing student, numbered by class and student."""
    return _add_line_numbers(
        build_enrollments(Roster.read(spark, data_dir, schools)), "enrollments"
    )


def classic_guardian_users(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return one row per primary contact and phone number, numbered by contact ID and phone."""
    return _add_line_numbers(
        guardian_users(Roster.read(spark, data_dir, schools)), "user"
    )


def classic_guardian_links(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the emails and roles of each student's primary contacts, numbered by student and email."""
    return _add_line_numbers(
        guardian_links(Roster.read(spark, data_dir, schools)), "guardianrelationship"
    )
