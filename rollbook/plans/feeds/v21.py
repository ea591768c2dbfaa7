"""Version 2.1 roster feed: eight unsorted files per school, with ISO dates.

Each table's schema is ``school_id`` followed by the columns of its output file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.codes import (
    relationship_role,
    section_title,
    staff_id_or_null,
    staff_role,
)
from rollbook.functions.names import staff_address, student_email
from rollbook.functions.phones import e164_phone, preferred_phone
from rollbook.functions.text import null_string, strip_text
from rollbook.operators.columns import conform_columns
from rollbook.operators.keyed import union_with_precedence
from rollbook.plans.quality.phone_plans import read_plans, remove_invalid_phones
from rollbook.plans.quality.vocabulary import find_unmapped_contact_values
from rollbook.plans.roster import people
from rollbook.plans.roster.families import join_contacts_to_students
from rollbook.plans.roster.schools import (
    attach_current_year,
    get_current_years,
    has_current_year,
    get_schools_in_session,
)
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.sources.written_files import describe_written_files
from rollbook.storage.csv_writer import SchoolFile
from rollbook.storage.delivery import publish_school_files
from rollbook.storage.notices import Outcome, build_notices
from rollbook.storage.workspace import resolve_output_folder

# Columns of the users and roles files, in the order that the sync service expects.
USER_COLUMNS = (
    "sourcedId",
    "username",
    "familyName",
    "givenName",
    "activeDirectoryMatchId",
    "email",
    "phone",
    "sms",
    "userNumber",
)
ROLE_COLUMNS = (
    "userSourcedId",
    "orgSourcedId",
    "role",
    "sessionSourcedIds",
    "grade",
    "isPrimary",
    "roleStartDate",
    "roleEndDate",
)


def _org_id() -> Column:
    return F.col("school_id").cast("string")


def build_orgs(roster: Roster) -> DataFrame:
    return roster.schools.select(
        "school_id",
        _org_id().alias("sourcedId"),
        F.col("school_name").alias("name"),
        F.lit("school").alias("type"),
        null_string().alias("parentSourcedId"),
    )


def build_user_candidates(
    roster: Roster, site: Site = DEFAULT_SITE
) -> dict[str, DataFrame]:
    """Return candidate users by type. All types share one ID space; later types take precedence on a collision."""

    def select_user_columns(df: DataFrame, id_column: str, email: Column) -> DataFrame:
        return df.select(
            "school_id",
            F.col("last_name").alias("familyName"),
            F.col("first_name").alias("givenName"),
            *(F.col(id_column).alias(name) for name in ("sourcedId", "userNumber")),
            *(
                email.alias(name)
                for name in ("username", "activeDirectoryMatchId", "email")
            ),
        )

    return {
        "contact": roster.family_contacts.where(people.is_reachable_contact()).select(
            "school_id",
            F.col("contact_id").alias("sourcedId"),
            F.col("email").alias("username"),
            strip_text("last_name").alias("familyName"),
            strip_text("first_name").alias("givenName"),
            "email",
            e164_phone(preferred_phone()).alias("phone"),
            "source_pos",
        ),
        "student": select_user_columns(
            people.get_graded_students(roster),
            "student_id",
            student_email("first_name", "last_name", site),
        ),
        "teacher": select_user_columns(
            people.get_addressable_teachers(roster, site),
            "employee_id",
            staff_address("first_name", "last_name", "email", site),
        ),
    }


def users(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    candidate_dfs = list(build_user_candidates(roster, site).values())
    deduped_df = union_with_precedence(
        candidate_dfs, ["school_id", "sourcedId"], ["source_pos"]
    )
    return conform_columns(deduped_df, ["school_id", *USER_COLUMNS])


def roles(roster: Roster) -> DataFrame:
    students_df = people.get_graded_students(roster).select(
        "school_id",
        F.col("student_id").alias("userSourcedId"),
        F.lit("student").alias("role"),
    )
    teachers_df = roster.employees.where(people.is_active_teacher()).select(
        "school_id",
        F.col("employee_id").alias("userSourcedId"),
        staff_role("job_position").alias("role"),
    )
    deduped_df = union_with_precedence(
        [students_df, teachers_df], ["school_id", "userSourcedId"]
    )
    return conform_columns(
        deduped_df.withColumn("orgSourcedId", _org_id()), ["school_id", *ROLE_COLUMNS]
    )


def classes(roster: Roster) -> DataFrame:
    return attach_current_year(roster.classes, roster).select(
        "school_id",
        F.col("class_id").alias("sourcedId"),
        _org_id().alias("orgSourcedId"),
        section_title("class_name", "section_label").alias("title"),
        F.col("year_name").alias("sessionSourcedIds"),
        F.col("class_id").alias("courseSourcedId"),
        F.col("class_id").alias("code"),
    )


def enrollments(roster: Roster) -> DataFrame:
    students_df = people.get_valid_enrollments(roster).select(
        "school_id", "class_id", "student_id", F.lit(False)
    )
    teachers_df = roster.classes.select(
        "school_id", "class_id", staff_id_or_null("primary_staff_id"), F.lit(True)
    )
    keys = ["school_id", "classSourcedId", "userSourcedId"]
    members_df = (
        students_df.union(teachers_df)
        .toDF(*keys, "teaches")
        .where(F.isnotnull("userSourcedId"))
    )
    return members_df.groupBy(*keys).agg(
        F.when(F.some("teaches"), "teacher").otherwise("student").alias("role")
    )


def build_sessions(roster: Roster) -> DataFrame:
    return get_current_years(roster).select(
        "school_id",
        F.col("year_name").alias("sourcedId"),
        F.col("year_name").alias("title"),
        F.lit("schoolYear").alias("type"),
        F.year("q1_start").alias("schoolYear"),
        F.col("q1_start").alias("startDate"),
        F.col("end_date").alias("endDate"),
    )


def build_courses(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    return attach_current_year(roster.classes, roster).select(
        "school_id",
        F.col("class_id").alias("sourcedId"),
        _org_id().alias("orgSourcedId"),
        F.col("class_name").alias("title"),
        F.col("class_id").alias("code"),
        F.col("year_name").alias("schoolYearSourcedId"),
        F.lit(site.subject_code).alias("subject"),
        null_string().alias("grade"),
    )


def relationships(roster: Roster) -> DataFrame:
    contacts_df = roster.family_contacts.where(people.is_reachable_contact())
    return join_contacts_to_students(
        contacts_df, roster, relationship_role("relation").alias("relationshipRole")
    ).select(
        "school_id",
        F.col("student_id").alias("userSourcedId"),
        F.col("contact_id").alias("relationshipUserSourcedId"),
        "relationshipRole",
    )


def build_feed_notices(roster: Roster, site: Site = DEFAULT_SITE) -> list[DataFrame]:
    missing_teacher_df = roster.classes.where(
        staff_id_or_null("primary_staff_id").isNull()
    )
    unmapped_reason = F.when(F.col("kind") == "phone", "invalid_phone").otherwise(
        "unknown_relation"
    )
    return [
        build_notices(
            roster.schools.where(~has_current_year()),
            Outcome.REFUSED,
            "no_current_year",
        ),
        people.build_student_notices(roster),
        *people.build_nameless_adult_notices(roster, site),
        build_notices(
            missing_teacher_df,
            Outcome.WARNING,
            "class_without_teacher",
            "class_id",
            "class_name",
        ),
        build_notices(
            find_unmapped_contact_values(roster),
            Outcome.WARNING,
            unmapped_reason,
            "contact_id",
            "value",
        ),
    ]


def write_feed(
    roster: Roster,
    output_dir: str,
    site: Site = DEFAULT_SITE,
    extra_notices: tuple[DataFrame, ...] = (),
) -> DataFrame:
    """Write the feed for each school that has a current year, and return the file list."""
    tables = {
        "orgs": build_orgs(roster),
        "users": users(roster, site),
        "roles": roles(roster),
        "classes": classes(roster),
        "enrollments": enrollments(roster),
        "academicSessions": build_sessions(roster),
        "courses": build_courses(roster, site),
        "relationships": relationships(roster),
    }
    files = [SchoolFile(name, df, df.columns[1:]) for name, df in tables.items()]
    notices = [*build_feed_notices(roster, site), *extra_notices]
    return publish_school_files(
        files, get_schools_in_session(roster), notices, output_dir, roster.chosen
    )


def roster_feed_v21(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
    check_phones: bool = False,
) -> DataFrame:
    """Write the version 2.1 feed to one folder per school, then read the files back and return a summary.

    If ``check_phones`` is set, a phone number is included only if it also matches its country's numbering plan.
    """
    roster = Roster.read(spark, data_dir, schools)
    notices = []
    if check_phones:
        roster, *notices = remove_invalid_phones(roster, read_plans(spark))
    return describe_written_files(
        write_feed(
            roster,
            resolve_output_folder(spark, output_dir, "feed-v21"),
            site,
            (*notices,),
        )
    )


def v21_orgs(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return one organization record per school."""
    return build_orgs(Roster.read(spark, data_dir, schools))


def v21_users(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return reachable contacts, students with a grade level and active teachers, deduplicated by school and ID."""
    return users(Roster.read(spark, data_dir, schools), site)


def v21_roles(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return the student, teacher and substitute role assignments for each school. Contacts have no role."""
    return roles(Roster.read(spark, data_dir, schools))


def v21_classes(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each class with its section title and references to its course and the current year."""
    return classes(Roster.read(spark, data_dir, schools))


def v21_enrollments(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return student and teacher enrollments for each class. The teacher role takes precedence if a user has both."""
    return enrollments(Roster.read(spark, data_dir, schools))


def v21_sessions(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each school's current year with its start and end dates."""
    return build_sessions(Roster.read(spark, data_dir, schools))


def v21_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return one course per class."""
    return build_courses(Roster.read(spark, data_dir, schools), site)


def v21_relationships(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each student paired with every reachable family contact, along with the contact's role."""
    return relationships(Roster.read(spark, data_dir, schools))
