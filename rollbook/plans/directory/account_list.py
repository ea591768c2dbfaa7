"""Build, write and read the student account list, the input roster for all directory jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.names import student_email
from rollbook.functions.text import string_array_literal
from rollbook.plans.roster.people import get_graded_students, build_student_notices
from rollbook.plans.roster.schools import count_students_by_school
from rollbook.sources.csv_exports import SCHOOL_KEY, CsvExports
from rollbook.sources.tables import Roster, SchoolIds, filter_by_schools
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.filesystem import is_file
from rollbook.storage.workspace import materialize, resolve_output_folder

ACCOUNT_LIST_FILE = "student_accounts"
ACCOUNT_LIST_COLUMNS = ("EmailAddress", "SourceId", "LastName", "FirstName")


def build_account_list(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    email = student_email("first_name", "last_name", site)
    accounts = get_graded_students(roster).select(
        "school_id", email, "student_code", "last_name", "first_name"
    )
    return accounts.toDF("school_id", *ACCOUNT_LIST_COLUMNS).distinct()


def write_account_list(
    accounts: DataFrame,
    roster: Roster,
    output_dir: str,
    schools: DataFrame | None = None,
    extra_notices: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write ``student_accounts.csv`` for ``schools``, or all that have students, and report who is not on it."""
    target_schools = (
        count_students_by_school(roster)
        if schools is None
        else schools.join(count_students_by_school(roster), "school_id", "left")
    )
    file = SchoolFile(ACCOUNT_LIST_FILE, accounts, ACCOUNT_LIST_COLUMNS)
    return publish_school_files(
        [file],
        target_schools,
        [build_student_notices(roster), *extra_notices],
        output_dir,
        roster.chosen,
    )


def read_account_list(
    spark: SparkSession, path: str, schools: SchoolIds = None
) -> DataFrame:
    """Read account lists from a ``write_account_list`` output folder, or one school's list from a single file.

    A file missing any of the four required columns raises ``ValueError`` instead of being treated as empty.
    """
    if not is_file(spark, path):
        exports = CsvExports.from_paths(spark, [path]).named(ACCOUNT_LIST_FILE)
    elif schools and len(schools) == 1:
        exports = CsvExports.from_paths(spark, [path], schools[0])
    else:
        raise ValueError(f"name the one school that {path} belongs to")
    has_missing_columns = (
        F.size(F.array_except(string_array_literal(ACCOUNT_LIST_COLUMNS), "header")) > 0
    )
    if (
        invalid_file := exports.files.where(has_missing_columns)
        .select("file_path")
        .first()
    ):
        raise ValueError(
            f"{invalid_file.file_path} needs the columns {', '.join(ACCOUNT_LIST_COLUMNS)}"
        )
    accounts = exports.table(ACCOUNT_LIST_COLUMNS, missing=[""]).select(
        F.col(SCHOOL_KEY).alias("school_id"), *ACCOUNT_LIST_COLUMNS
    )
    return filter_by_schools(accounts, schools)


def student_account_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write each school's list of graded students with their email address and student code, and return its rows."""
    roster = Roster.read(spark, data_dir, schools)
    accounts = materialize(build_account_list(roster, site))
    write_account_list(
        accounts, roster, resolve_output_folder(spark, output_dir, "accounts")
    )
    return accounts
