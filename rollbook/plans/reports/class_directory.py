"""The class list sheet.

Unlike the registration sheet, it starts from each class's student list, looks up families by student code,
and normalizes values for printing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.codes import extract_family_code
from rollbook.functions.forms import get_form_answer, shift_code
from rollbook.functions.names import (
    last_comma_first,
    split_name_first_word,
    verbatim_student_email,
)
from rollbook.functions.postal import street_address, normalize_city_state_zip
from rollbook.functions.text import null_as_empty, strip_text
from rollbook.operators.joins import lookup_join
from rollbook.plans.roster.families import (
    EMAIL_SLOTS,
    NAME_SLOTS,
    deduplicate_families_by_code,
    with_ranked_contacts,
)
from rollbook.plans.roster.people import CLASS_KEY, STUDENT_KEY
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import materialize, resolve_output_folder

ENTRY_KEY = ("school_id", "class_id", "entry_no", "student_id")

# Sheet columns, in output order.
SHEET_COLUMNS = (
    "StudentLastName",
    "StudentFirstName",
    "StudentName",
    "Class",
    "Room",
    "TeacherLastName",
    "TeacherFirstName",
    "TeacherName",
    "StudentEmail",
    "FamilyID",
    "StudentCode",
    "PortalCode",
    "Nikolaus",
    *NAME_SLOTS,
    "ParentNames",
    "StudentLastNameIfDifferent1",
    "StudentLastNameIfDifferent2",
    *EMAIL_SLOTS,
    "StreetAddress",
    "CityStateZip",
)


def _to_display_text(column: str) -> Column:
    return strip_text(null_as_empty(column))


def class_lists(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per class list entry. ``lacks`` names the missing required data and is null for valid rows."""
    teacher_name = split_name_first_word(null_as_empty("primary_teacher"))
    classes = roster.classes.select(
        *CLASS_KEY,
        _to_display_text("class_name").alias("Class"),
        _to_display_text("facility.room").alias("Room"),
        teacher_name.last.alias("TeacherLastName"),
        teacher_name.first.alias("TeacherFirstName"),
        last_comma_first(*teacher_name).alias("TeacherName"),
        "directory_ids",
    )
    entries = classes.select(
        "*", F.posexplode("directory_ids").alias("position", "student_id")
    )
    joined = lookup_join(
        entries.withColumn("entry_no", F.col("position") + 1),
        _build_students(roster, site),
        STUDENT_KEY,
        "left",
    )
    reject_reason = (
        F.when(F.isnull("StudentName"), "student")
        .when(F.isnull("has_parent"), "family")
        .when(~F.col("has_parent"), "primary_contact")
        .when(F.col("PrimaryParentEmail") == "", "parent_email")
    )
    return joined.select(*ENTRY_KEY, *SHEET_COLUMNS, reject_reason.alias("lacks"))


def _build_students(roster: Roster, site: Site) -> DataFrame:
    families = deduplicate_families_by_code(
        roster, "family_name", "address", "address2", "city", "state_name", "zip"
    ).select(
        "school_id",
        "family_id",
        F.col("family_code").alias("FamilyID"),
        _to_display_text("family_name").alias("ParentNames"),
        street_address("address", "address2").alias("StreetAddress"),
        normalize_city_state_zip("city", "state_name", "zip").alias("CityStateZip"),
    )
    first_name, last_name, code = (
        _to_display_text(f"details.{field}")
        for field in ("first_name", "last_name", "code")
    )
    students = roster.students.select(
        *STUDENT_KEY,
        last_name.alias("StudentLastName"),
        first_name.alias("StudentFirstName"),
        last_comma_first(first_name, last_name).alias("StudentName"),
        verbatim_student_email(first_name, last_name, site).alias("StudentEmail"),
        extract_family_code("details.code").alias("FamilyID"),
        code.alias("StudentCode"),
        shift_code(code).alias("PortalCode"),
        null_as_empty(get_form_answer("Nikolaus")).alias("Nikolaus"),
    )
    return lookup_join(
        students,
        with_ranked_contacts(families, roster),
        ["school_id", "FamilyID"],
        "left",
    ).withColumns(
        {
            "StudentLastNameIfDifferent1": _surname_if_different("Parent1LastName"),
            "StudentLastNameIfDifferent2": F.when(
                F.col("Parent2LastName") == "", ""
            ).otherwise(_surname_if_different("Parent2LastName")),
        }
    )


def _surname_if_different(parent_surname: str) -> Column:
    return F.when(F.lower("StudentLastName") == F.lower(parent_surname), "").otherwise(
        F.col("StudentLastName")
    )


def class_directory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write each school's ``class_lists.csv``, with one row per class list entry, and return the rows.

    Entries without a student, family, primary contact or parent email are quarantined.
    """
    roster = Roster.read(spark, data_dir, schools)
    folder = resolve_output_folder(spark, output_dir, "class-lists")
    return write_class_lists(
        roster, roster.classes.select("school_id").distinct(), folder, site
    )


def write_class_lists(
    roster: Roster,
    schools: DataFrame,
    output_dir: str,
    site: Site = DEFAULT_SITE,
    extra_notices: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write the sheet and notices for each school in ``schools`` and return all sheet rows."""
    entries = materialize(class_lists(roster, site))
    sheet = entries.where(F.isnull("lacks")).drop("lacks")
    quarantine_notices = build_notices(
        entries.where(F.isnotnull("lacks")),
        Outcome.QUARANTINED,
        F.concat(F.lit("entry_without_"), "lacks"),
        F.concat_ws("#", "class_id", "entry_no"),
        "student_id",
    )
    file = SchoolFile(
        "class_lists", sheet, SHEET_COLUMNS, order_by=["class_id", "entry_no"]
    )
    publish_school_files(
        [file], schools, [quarantine_notices, *extra_notices], output_dir, roster.chosen
    )
    return sheet
