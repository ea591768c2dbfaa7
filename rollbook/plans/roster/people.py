"""Feed eligibility rules for students, teachers and contacts, and their derived email addresses and codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.codes import TEACHING_ROLES, staff_role
from rollbook.functions.forms import FORM_QUESTIONS, get_form_answer, shift_code
from rollbook.functions.names import (
    has_staff_email,
    staff_address,
    staff_username,
    student_email,
    username,
)
from rollbook.functions.phones import (
    compact_phone,
    e164_phone,
    preferred_phone,
    preferred_phone_kind,
)
from rollbook.operators.joins import lookup_join
from rollbook.sources.tables import Roster, SchoolIds, read_table
from rollbook.storage.notices import Outcome, build_notices

STUDENT_KEY = ("school_id", "student_id")
CLASS_KEY = ("school_id", "class_id")


def is_graded_student() -> Column:
    """Check that the student's details have a non-null grade, first name and last name. An empty grade counts."""
    return (
        F.isnotnull("details.grade")
        & F.isnotnull("details.first_name")
        & F.isnotnull("details.last_name")
    )


def is_active_teacher() -> Column:
    return (
        F.col("job_position").isin(*TEACHING_ROLES)
        & (F.col("is_active") == 1)
        & (F.col("is_current") == 1)
    )


def is_principal() -> Column:
    """Identify principals as employees who are their own manager, regardless of job position."""
    return F.col("manager_id") == F.col("employee_id")


def is_primary_contact() -> Column:
    return F.col("primary_parent") == 1


def is_reachable_contact() -> Column:
    """Check that the contact's email, first name and last name are non-empty. Whitespace-only values pass."""
    return (
        (F.col("email") != "")
        & (F.col("first_name") != "")
        & (F.col("last_name") != "")
    )


def get_graded_students(roster: Roster) -> DataFrame:
    """Return the students eligible for an account, with ``details`` flattened into columns."""
    return roster.students.where(is_graded_student()).select(
        *STUDENT_KEY, "student_code", "details.*"
    )


def get_addressable_teachers(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return active teachers who have a staff email address or the names needed to generate one."""
    return roster.employees.where(is_active_teacher() & can_have_staff_address(site))


def can_have_staff_address(site: Site) -> Column:
    return has_staff_email("email", site) | (
        F.isnotnull("first_name") & F.isnotnull("last_name")
    )


def get_valid_enrollments(roster: Roster) -> DataFrame:
    """Return enrollments that reference an existing student, preserving duplicates."""
    return lookup_join(
        roster.student_classes,
        roster.students.select(*STUDENT_KEY),
        STUDENT_KEY,
        "left_semi",
    )


def build_student_notices(roster: Roster) -> DataFrame:
    """Report ineligible students as skipped (no grade, which is expected) or quarantined (no details or name)."""
    is_missing_grade = F.isnotnull("details") & F.isnull("details.grade")
    outcome = F.when(is_missing_grade, Outcome.SKIPPED.value).otherwise(
        Outcome.QUARANTINED.value
    )
    reason = (
        F.when(F.isnull("details"), "student_without_details")
        .when(is_missing_grade, "student_without_grade")
        .otherwise("student_without_name")
    )
    return build_notices(
        roster.students.where(~is_graded_student()), outcome, reason, "student_id"
    )


def build_nameless_adult_notices(
    roster: Roster, site: Site = DEFAULT_SITE
) -> list[DataFrame]:
    """Build quarantine notices for teachers and contacts excluded from feeds only because of a missing name."""
    teachers = roster.employees.where(
        is_active_teacher() & ~can_have_staff_address(site)
    )
    contacts = roster.family_contacts.where(
        (F.col("email") != "") & ~is_reachable_contact().eqNullSafe(True)
    )
    return [
        build_notices(
            teachers, Outcome.QUARANTINED, "teacher_without_name", "employee_id"
        ),
        build_notices(
            contacts, Outcome.QUARANTINED, "contact_without_name", "contact_id"
        ),
    ]


def student_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Generate each student's username and school email address from the name on the student list."""
    return read_table(spark, data_dir, "students", schools).select(
        "student_id",
        "school_id",
        username("first_name", "last_name").alias("username"),
        student_email("first_name", "last_name", site).alias("address"),
    )


def staff_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each employee's staff-domain email address (existing or generated) and feed role."""
    return read_table(spark, data_dir, "employees", schools).select(
        "employee_id",
        "school_id",
        staff_username("first_name", "last_name", "email", site).alias("username"),
        staff_address("first_name", "last_name", "email", site).alias("address"),
        (~has_staff_email("email", site)).alias("is_generated"),
        staff_role("job_position").alias("role"),
    )


def contact_phone_cleanup(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each listed contact's preferred phone number in compact and E.164 formats."""
    preferred_phones = read_table(spark, data_dir, "family_contacts", schools).select(
        "school_id",
        "source_pos",
        "contact_id",
        preferred_phone_kind().alias("phone_kind"),
        preferred_phone().alias("number"),
    )
    formatted_columns = {
        "compact_phone": compact_phone("number"),
        "e164_phone": e164_phone("number"),
    }
    return preferred_phones.distinct().withColumns(formatted_columns).drop("number")


def student_form_fields(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each student's form answers as columns, along with their learning portal code."""
    return read_table(spark, data_dir, "students", schools).select(
        "student_id",
        "school_id",
        *(get_form_answer(column).alias(column) for column in FORM_QUESTIONS),
        shift_code("student_code").alias("PortalCode"),
    )
