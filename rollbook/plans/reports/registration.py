"""The registration sheet, which the office uses for class lists, name tags and mailings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.codes import class_label
from rollbook.functions.forms import FORM_QUESTIONS, get_form_answer, shift_code
from rollbook.functions.names import last_comma_first, student_email
from rollbook.functions.postal import city_state_zip
from rollbook.functions.text import null_as_empty, strip_text
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import last_row_per_key
from rollbook.plans.roster.families import (
    EMAIL_SLOTS,
    FAMILY_KEY,
    NAME_SLOTS,
    pivot_primary_contacts,
)
from rollbook.plans.roster.people import CLASS_KEY, STUDENT_KEY
from rollbook.plans.roster.schools import count_students_by_school
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import materialize, resolve_output_folder

ENROLLMENT_KEY = ("school_id", "student_id", "class_id")

# Sheet columns, in output order.
SHEET_COLUMNS = (
    "StudentLastName",
    "StudentFirstName",
    "StudentName",
    "Allergies",
    "IEPor504",
    "Nikolaus",
    "PhotoRelease",
    "Class",
    "Room",
    "TeacherLastName",
    "TeacherFirstName",
    "TeacherName",
    "StudentEmail",
    "FamilyCode",
    "StudentCode",
    "PortalCode",
    *NAME_SLOTS,
    "ParentNames",
    "StudentLastNameIfDifferent1",
    "StudentLastNameIfDifferent2",
    *EMAIL_SLOTS,
    "StreetAddress",
    "CityStateZip",
)


def registrations(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per student and class, with the sheet columns and ``family_id``.

    ``lacks`` names the missing entity for rows excluded from the sheet, and is null for valid rows.
    Families are joined to students and teachers to classes first, so strings are formatted once per student or
    class and enrollments, the largest table, is joined only twice.
    """
    enrollments = last_row_per_key(
        roster.student_classes, ENROLLMENT_KEY, ["source_pos"]
    )
    enrollments = enrollments.select(
        *ENROLLMENT_KEY, class_label("class_name").alias("Class")
    )
    joined = lookup_join(
        lookup_join(enrollments, _build_classes(roster), CLASS_KEY, "left"),
        _build_students(roster, site),
        STUDENT_KEY,
        "left",
    )
    reject_reason = F.coalesce(
        *(
            F.when(F.isnull(f"has_{entity}"), entity)
            for entity in ("student", "class", "family", "teacher")
        )
    )
    return joined.select(
        *ENROLLMENT_KEY, *SHEET_COLUMNS, "family_id", reject_reason.alias("lacks")
    )


def _build_classes(roster: Roster) -> DataFrame:
    teachers = roster.employees.select(
        "school_id",
        F.col("employee_id").alias("primary_staff_id"),
        F.lit(True).alias("has_teacher"),
        F.col("last_name").alias("TeacherLastName"),
        F.col("first_name").alias("TeacherFirstName"),
        last_comma_first("first_name", "last_name").alias("TeacherName"),
    )
    classes = roster.classes.select(
        *CLASS_KEY,
        "primary_staff_id",
        F.lit(True).alias("has_class"),
        F.col("facility.room").alias("Room"),
    )
    return lookup_join(classes, teachers, ["school_id", "primary_staff_id"], "left")


def _build_students(roster: Roster, site: Site) -> DataFrame:
    families = roster.families.select(
        *FAMILY_KEY,
        F.lit(True).alias("has_family"),
        F.col("family_code").alias("FamilyCode"),
        F.col("family_name").alias("ParentNames"),
        F.col("address").alias("StreetAddress"),
        city_state_zip("city", "state_name", "zip").alias("CityStateZip"),
    ).join(pivot_primary_contacts(roster), list(FAMILY_KEY), "left")
    students = roster.students.select(
        *STUDENT_KEY,
        "family_id",
        F.lit(True).alias("has_student"),
        F.col("last_name").alias("StudentLastName"),
        F.col("first_name").alias("StudentFirstName"),
        last_comma_first("first_name", "last_name").alias("StudentName"),
        student_email("first_name", "last_name", site).alias("StudentEmail"),
        F.col("student_code").alias("StudentCode"),
        shift_code("student_code").alias("PortalCode"),
        *(get_form_answer(column).alias(column) for column in FORM_QUESTIONS),
    )
    return lookup_join(students, families, FAMILY_KEY, "left").withColumns(
        {
            f"StudentLastNameIfDifferent{parent_slot}": _surname_if_different(
                parent_slot
            )
            for parent_slot in (1, 2)
        }
    )


def _surname_if_different(parent_slot: int) -> Column:
    surname = F.col("StudentLastName")
    return F.when(
        (F.col("filled_slots") >= parent_slot)
        & ~surname.eqNullSafe(F.col(f"Parent{parent_slot}LastName")),
        surname,
    )


def compute_head_counts(sheet: DataFrame) -> DataFrame:
    """Count distinct students, families and students flagged for a teacher's attention, per class and per school."""
    flagged = sheet.select(
        *STUDENT_KEY,
        "family_id",
        (~F.lower(strip_text(null_as_empty("Allergies"))).isin("", "none")).alias(
            "with_allergies"
        ),
        (null_as_empty("PhotoRelease") != "Y").alias("without_photo_release"),
        (~F.concat_ws(" ", *EMAIL_SLOTS).contains("@")).alias("without_parent_email"),
        F.explode(
            F.create_map(F.lit("class"), "class_id", F.lit("school"), F.lit(""))
        ).alias("level", "class_id"),
    )
    flags = ("with_allergies", "without_photo_release", "without_parent_email")
    return (
        flagged.distinct()
        .groupBy("school_id", "level", "class_id")
        .agg(
            F.count("*").alias("students"),
            F.count_distinct("family_id").alias("families"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )


def write_registrations(
    roster: Roster, output_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    enrollments = materialize(registrations(roster, site))
    sheet = enrollments.where(F.isnull("lacks")).select(*ENROLLMENT_KEY, *SHEET_COLUMNS)
    quarantine_notices = build_notices(
        enrollments.where(F.isnotnull("lacks")),
        Outcome.QUARANTINED,
        F.concat(F.lit("enrollment_without_"), "lacks"),
        "student_id",
        "class_id",
    )
    file = SchoolFile("registrations", sheet, SHEET_COLUMNS)
    publish_school_files(
        [file],
        count_students_by_school(roster),
        [quarantine_notices],
        output_dir,
        roster.chosen,
    )
    return sheet


def registration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write each school's ``registrations.csv``, with one row per student and class, and return the rows.

    Enrollments whose student, class, family or teacher does not exist are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir, "registrations")
    return write_registrations(Roster.read(spark, data_dir, schools), folder, site)


def class_head_counts(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Summarize the registration sheet with counts of students, families, allergies and missing consent or email."""
    return compute_head_counts(
        registrations(Roster.read(spark, data_dir, schools)).where(F.isnull("lacks"))
    )
