"""Referential integrity and consistency checks across roster tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.codes import extract_family_code, staff_id_or_null
from rollbook.operators.diff import symmetric_difference
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.plans.feeds import v21
from rollbook.plans.roster.families import FAMILY_KEY, deduplicate_families_by_code
from rollbook.plans.roster.people import CLASS_KEY, STUDENT_KEY
from rollbook.sources.tables import Roster, SchoolIds


def _find_orphan_rows(
    df: DataFrame, foreign_key: str, target_df: DataFrame, target_key: str
) -> DataFrame:
    """Return rows whose ``foreign_key`` has no match in the same school, with the key copied to ``missing_id``."""
    target_ids = target_df.select("school_id", F.col(target_key).alias("missing_id"))
    return lookup_join(
        df.withColumn("missing_id", F.col(foreign_key)),
        target_ids,
        ["school_id", "missing_id"],
        "left_anti",
    )


def find_broken_links(roster: Roster) -> DataFrame:
    students = roster.students
    families = roster.families
    enrollments = roster.student_classes
    staffed_classes = roster.classes.where(
        staff_id_or_null("primary_staff_id").isNotNull()
    )
    without_details = students.where(F.isnull("details")).withColumn(
        "missing_id", F.col("student_id")
    )
    orphan_checks = [
        ("student_details", "student_id", without_details),
        (
            "student_family",
            "student_id",
            _find_orphan_rows(students, "family_id", families, "family_id"),
        ),
        (
            "contact_family",
            "contact_id",
            _find_orphan_rows(
                roster.family_contacts, "family_id", families, "family_id"
            ),
        ),
        (
            "enrollment_class",
            "student_id",
            _find_orphan_rows(enrollments, "class_id", roster.classes, "class_id"),
        ),
        (
            "enrollment_student",
            "class_id",
            _find_orphan_rows(enrollments, "student_id", students, "student_id"),
        ),
        (
            "class_teacher",
            "class_id",
            _find_orphan_rows(
                staffed_classes, "primary_staff_id", roster.employees, "employee_id"
            ),
        ),
    ]
    orphans = union_by_name(
        df.select(
            "school_id",
            F.lit(name).alias("lookup"),
            F.col(source_column).alias("source_id"),
            "missing_id",
        )
        for name, source_column, df in orphan_checks
    )
    return orphans.groupBy(*orphans.columns).agg(F.count("*").alias("source_rows"))


def find_undefined_feed_ids(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    feed_tables = {
        "enrollments": v21.enrollments(roster),
        "relationships": v21.relationships(roster),
        "roles": v21.roles(roster),
    }

    def select_references(table: str, column: str) -> DataFrame:
        labels = F.lit(table).alias("feed_table"), F.lit(column).alias("feed_column")
        return feed_tables[table].select(
            "school_id", *labels, F.col(column).alias("id")
        )

    user_references = union_by_name(
        select_references(table, "userSourcedId") for table in feed_tables
    )
    dangling_references = [
        _find_orphan_rows(user_references, "id", v21.users(roster, site), "sourcedId"),
        _find_orphan_rows(
            select_references("enrollments", "classSourcedId"),
            "id",
            roster.classes,
            "class_id",
        ),
    ]
    grouped = union_by_name(dangling_references).groupBy(
        "school_id", "feed_table", "feed_column", "missing_id"
    )
    return grouped.agg(F.count("*").alias("feed_rows"))


def find_user_id_collisions(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    candidates = v21.build_user_candidates(roster, site)
    user_ids = union_by_name(
        df.select("school_id", "sourcedId", F.lit(kind).alias("kind"))
        for kind, df in candidates.items()
    )
    kind_flags = user_ids.groupBy("school_id", "sourcedId").agg(
        *(F.some(F.col("kind") == kind).alias(f"as_{kind}") for kind in candidates)
    )
    collisions = kind_flags.where(
        sum(F.col(f"as_{kind}").cast("int") for kind in candidates) > 1
    )
    return collisions.withColumn(
        "winner", F.when(F.col("as_teacher"), "teacher").otherwise("student")
    )


def family_routes(roster: Roster) -> DataFrame:
    """Look up each student's family in three ways: by ``family_id``, by family student lists and by student code."""
    by_id = roster.families.select(*FAMILY_KEY, F.col("family_id").alias("by_id"))
    by_code = deduplicate_families_by_code(roster).withColumnRenamed(
        "family_id", "by_code"
    )
    by_list = (
        roster.families.select(
            *FAMILY_KEY, F.explode(F.array_distinct("student_ids")).alias("student_id")
        )
        .groupBy(*STUDENT_KEY)
        .agg(F.min("family_id").alias("by_list"), F.count("*").alias("listed_in"))
    )
    students = roster.students.select(
        *STUDENT_KEY,
        "family_id",
        extract_family_code("student_code").alias("family_code"),
    )
    joined = lookup_join(
        lookup_join(students, by_id, FAMILY_KEY, "left"),
        by_code,
        ["school_id", "family_code"],
        "left",
    )
    return joined.join(by_list, list(STUDENT_KEY), "left").select(
        "student_id",
        "school_id",
        "by_id",
        "by_list",
        "by_code",
        F.coalesce("listed_in", F.lit(0)).alias("listed_in"),
    )


def find_list_mismatches(roster: Roster) -> DataFrame:
    directory_entries = roster.classes.select(
        *CLASS_KEY, F.explode("directory_ids").alias("student_id")
    )
    sources = {
        "timetable": roster.student_classes,
        "directory": directory_entries.where(F.isnotnull("student_id")),
    }
    mismatches = symmetric_difference(sources, [*CLASS_KEY, "student_id"], "only_in")
    known_classes = roster.classes.select(*CLASS_KEY, F.lit(True).alias("class_known"))
    return lookup_join(mismatches, known_classes, CLASS_KEY, "left").fillna(
        False, ["class_known"]
    )


def failed_lookups(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return foreign keys that match no student, family, class or teacher in the same school."""
    return find_broken_links(Roster.read(spark, data_dir, schools))


def feed_dangling_references(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return users and classes that the v2.1 feed references but does not define, which would fail an upload."""
    return find_undefined_feed_ids(Roster.read(spark, data_dir, schools), site)


def user_id_clashes(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return IDs that collide across user types. The users file keeps only one user per ID."""
    return find_user_id_collisions(Roster.read(spark, data_dir, schools), site)


def family_route_conflicts(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return students for whom the family lookups used by feeds and sheets conflict or find no match."""
    lookup_columns = ("by_id", "by_list", "by_code")
    has_conflict = (F.least(*lookup_columns) != F.greatest(*lookup_columns)) | (
        F.col("listed_in") > 1
    )
    finding = F.when(has_conflict, "conflict").when(
        F.concat(*lookup_columns).isNull(), "incomplete"
    )
    students = family_routes(Roster.read(spark, data_dir, schools))
    return students.withColumn("finding", finding).where(F.isnotnull("finding"))


def class_list_mismatches(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return students who are on a class list but have no matching enrollment, or vice versa."""
    return find_list_mismatches(Roster.read(spark, data_dir, schools))
