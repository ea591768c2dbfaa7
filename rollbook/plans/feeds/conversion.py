"""Convert a flat five-file roster export into the seven files of the classic feed.

The first column of every feed table is ``school_key``, which identifies the school that owns the export.
IDs within the files are passed through from the export without validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.codes import guardian_role
from rollbook.functions.names import split_name_last_word, staff_address, student_email
from rollbook.functions.text import file_name
from rollbook.operators.columns import insert_column
from rollbook.plans.feeds.classic import SORT_ORDER, to_spaced_headers
from rollbook.session import run_concurrently
from rollbook.sources.csv_exports import (
    SCHOOL_KEY,
    SOURCE_FILE,
    SOURCE_RECORD,
    CsvExports,
    ParsedExports,
)
from rollbook.sources.tables import SchoolIds
from rollbook.sources.written_files import describe_written_files
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import materialize, resolve_output_folder

SCHOOL_COLUMNS = ("School_id", "School_name", "Low_grade", "High_grade", "Principal")
TEACHER_COLUMNS = (
    "Teacher_id",
    "School_id",
    "Teacher_email",
    "Title",
    "Last_name",
    "First_name",
)
ENROLLMENT_COLUMNS = ("School_id", "Section_id", "Student_id")
SECTION_COLUMNS = (
    "Section_id",
    "School_id",
    "Teacher_id",
    "Name",
    "Term_name",
    "Term_start",
    "Term_end",
    "Course_name",
    "Subject",
    "Period",
)
STUDENT_COLUMNS = (
    "Student_id",
    "School_id",
    "Student_number",
    "Dob",
    "Grade",
    "State_id",
    "Student_email",
    "First_name",
    "Last_name",
    "Middle_name",
    "Status",
)
CONTACT_COLUMNS = ("Contact_email", "Contact_name", "Contact_phone", "Contact_sis_id")

# Columns to read from each input file, keyed by file name prefix.
INPUT_FILES = {
    "schools": SCHOOL_COLUMNS,
    "teachers": TEACHER_COLUMNS,
    "sections": SECTION_COLUMNS,
    "students": (*STUDENT_COLUMNS, *CONTACT_COLUMNS, "Contact_relationship"),
    "enrollments": ENROLLMENT_COLUMNS,
}

Exports = CsvExports | ParsedExports

_LINEAGE_COLUMNS = (SOURCE_FILE, SOURCE_RECORD)


def build_schools(exports: Exports, site: Site = DEFAULT_SITE) -> DataFrame:
    school_number = (
        F.col(SCHOOL_KEY)
        if site.school_number is None
        else F.lit(site.school_number).cast("bigint")
    )
    df = insert_column(
        exports.table_of("schools", SCHOOL_COLUMNS),
        "School_number",
        school_number,
        after="School_name",
    )
    return df.withColumn("Principal_email", F.lit(site.principal_email))


def build_teachers(exports: Exports, site: Site = DEFAULT_SITE) -> DataFrame:
    email = staff_address("First_name", "Last_name", "Teacher_email", site)
    df = exports.table_of("teachers", TEACHER_COLUMNS).withColumn(
        "Teacher_email", email
    )
    return insert_column(df, "Username", F.col("Teacher_email"), after="Teacher_email")


def build_enrollments(exports: Exports) -> DataFrame:
    return exports.table_of("enrollments", ENROLLMENT_COLUMNS, missing=[""])


def build_sections(exports: Exports) -> DataFrame:
    return exports.table_of("sections", SECTION_COLUMNS).withColumn(
        "Status", F.lit("Active")
    )


def students(exports: Exports, site: Site = DEFAULT_SITE) -> DataFrame:
    df = (
        exports.table_of("students", STUDENT_COLUMNS).drop(*_LINEAGE_COLUMNS).distinct()
    )
    df = insert_column(
        df,
        "Username",
        student_email("First_name", "Last_name", site),
        after="School_id",
    )
    return df.withColumnRenamed("Student_email", "Secondary_email")


def guardian_users(exports: Exports) -> DataFrame:
    contacts_df = exports.table_of("students", CONTACT_COLUMNS).where(
        F.isnotnull("Contact_email")
    )
    name_parts = split_name_last_word("Contact_name")
    return (
        contacts_df.drop(*_LINEAGE_COLUMNS)
        .distinct()
        .select(
            SCHOOL_KEY,
            "Contact_email",
            name_parts.first,
            name_parts.last,
            "Contact_phone",
            "Contact_sis_id",
        )
        .toDF(SCHOOL_KEY, "Email", "First_Name", "Last_Name", "Phone", "SIS_ID")
    )


def guardian_links(exports: Exports) -> DataFrame:
    links_df = exports.table_of(
        "students", ["Student_id", "Contact_email", "Contact_relationship"]
    )
    return (
        links_df.where(F.isnotnull("Contact_email"))
        .select(
            SCHOOL_KEY,
            "Student_id",
            "Contact_email",
            guardian_role("Contact_relationship"),
        )
        .toDF(SCHOOL_KEY, "SIS_ID", "Email", "Role")
        .distinct()
    )


def find_missing_inputs(exports: CsvExports) -> DataFrame:
    """Return one row per school that has at least one file, with its missing input file types in ``lacks``."""
    file_type = F.regexp_extract(
        file_name(), rf"(?s)^({'|'.join(INPUT_FILES)}).*\.csv\z", 1
    )
    missing_types = F.array_except(F.lit(list(INPUT_FILES)), F.collect_set(file_type))
    return exports.files.groupBy("school_id").agg(missing_types.alias("lacks"))


def write_feed(
    exports: CsvExports,
    output_dir: str,
    site: Site = DEFAULT_SITE,
    schools: SchoolIds = None,
) -> DataFrame:
    """Write the feed for each school that has all five inputs, and return the file list."""
    parsed, inputs_df = run_concurrently(
        exports.files.sparkSession,
        lambda: ParsedExports(exports, INPUT_FILES),
        lambda: materialize(find_missing_inputs(exports)),
    )
    files = [
        _build_school_file("schools", build_schools(parsed, site)),
        _build_school_file("teachers", build_teachers(parsed, site)),
        _build_school_file("enrollments", build_enrollments(parsed)),
        _build_school_file("sections", build_sections(parsed)),
        _build_school_file("students", students(parsed, site)),
        _build_school_file("user", guardian_users(parsed), spaced_headings=True),
        _build_school_file(
            "guardianrelationship", guardian_links(parsed), spaced_headings=True
        ),
    ]
    is_complete = F.size("lacks") == 0
    notices = [
        build_notices(
            inputs_df.where(~is_complete),
            Outcome.REFUSED,
            "input_file_missing",
            detail=F.array_join("lacks", " "),
        ),
        parsed.ragged_notices(),
    ]
    return publish_school_files(
        files, inputs_df.where(is_complete), notices, output_dir, schools
    )


def _build_school_file(
    name: str, df: DataFrame, spaced_headings: bool = False
) -> SchoolFile:
    """Build an output file spec. Tables converted row for row keep source order; others use the feed's sort keys."""
    columns = [
        column for column in df.columns if column not in (SCHOOL_KEY, *_LINEAGE_COLUMNS)
    ]
    order_by = _LINEAGE_COLUMNS if SOURCE_FILE in df.columns else SORT_ORDER[name]
    return SchoolFile(
        name,
        df,
        columns,
        SCHOOL_KEY,
        order_by,
        to_spaced_headers(columns) if spaced_headings else None,
    )


def convert_export_folder(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    school: int | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Convert an export folder containing either one school's files or one numbered subfolder per school."""
    exports = CsvExports.from_paths(spark, [source_dir], school)
    folder = resolve_output_folder(spark, output_dir, "converted")
    return describe_written_files(
        write_feed(exports, folder, site, None if school is None else [school])
    )


def flat_export_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Convert each school's stored export into a folder of seven files, then read them back and return a summary."""
    folder = resolve_output_folder(spark, output_dir, "converted")
    return describe_written_files(
        write_feed(CsvExports.read(spark, data_dir, schools), folder, site, schools)
    )


def convert_schools(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the exported schools with a school number and the configured principal email."""
    return build_schools(CsvExports.read(spark, data_dir, schools), site).drop(
        *_LINEAGE_COLUMNS
    )


def convert_teachers(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the exported teachers, using a staff-domain address as both email and username."""
    return build_teachers(CsvExports.read(spark, data_dir, schools), site).drop(
        *_LINEAGE_COLUMNS
    )


def convert_enrollments(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the exported enrollments with their values unchanged."""
    return build_enrollments(CsvExports.read(spark, data_dir, schools)).drop(
        *_LINEAGE_COLUMNS
    )


def convert_sections(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the exported sections in the feed schema, all marked active."""
    return build_sections(CsvExports.read(spark, data_dir, schools)).drop(
        *_LINEAGE_COLUMNS
    )


def convert_students(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Deduplicate students, who appear once per contact in the export, and add an account email as the username."""
    return students(CsvExports.read(spark, data_dir, schools), site)


def convert_guardian_users(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return distinct contacts with an email from the students export, with names split into first and last."""
    return guardian_users(CsvExports.read(spark, data_dir, schools))


def convert_guardian_links(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the distinct combinations of student, contact email and contact role in the export."""
    return guardian_links(CsvExports.read(spark, data_dir, schools))
