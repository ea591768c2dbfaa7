"""Detect duplicate student and family records, and account email collisions between students with the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.dates import parse_date
from rollbook.functions.names import full_name, student_email
from rollbook.functions.text import is_blank, normalize_for_matching
from rollbook.operators.joins import lookup_join
from rollbook.operators.similarity import (
    find_edit_distance_pairs,
    find_trigram_similar_pairs,
)
from rollbook.plans.roster.people import get_graded_students
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.storage.workspace import with_size_stats


def find_address_collisions(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find account emails generated for more than one student in a school.

    Students are counted per address first, so IDs are collected only for addresses that collide.
    """
    keys = ["school_id", "address"]
    students_df = get_graded_students(roster).withColumn(
        "address", F.lower(student_email("first_name", "last_name", site))
    )
    counts_df = students_df.groupBy(*keys).agg(
        F.count("*").alias("claimants"),
        F.count_distinct(parse_date("dob")).alias("birth_dates"),
    )
    collisions_df = lookup_join(
        students_df, with_size_stats(counts_df.where(F.col("claimants") > 1)), keys
    )
    student_ids = F.array_join(F.sort_array(F.collect_list("student_id")), ",").alias(
        "student_ids"
    )
    aggregated_df = collisions_df.groupBy(*keys, "claimants", "birth_dates").agg(
        student_ids
    )
    return aggregated_df.select(*keys, "claimants", "student_ids", "birth_dates")


def find_duplicate_students(roster: Roster, max_edits: int = 2) -> DataFrame:
    valid_df = roster.students.where(
        ~is_blank("details.first_name") & ~is_blank("details.last_name")
    )
    students_df = valid_df.select(
        "school_id",
        parse_date("details.dob").alias("birth_date"),
        F.struct("student_id", "family_id").alias("student"),
        normalize_for_matching(
            full_name("details.first_name", "details.last_name")
        ).alias("name"),
    ).where(F.isnotnull("birth_date"))
    return find_edit_distance_pairs(
        students_df, ["school_id", "birth_date"], "student", "name", max_edits
    ).select(
        F.col("id_a.student_id").alias("student_id_a"),
        F.col("id_b.student_id").alias("student_id_b"),
        "school_id",
        "birth_date",
        "edits",
        (F.col("id_a.family_id") == F.col("id_b.family_id"))
        .eqNullSafe(True)
        .alias("same_family"),
    )


def find_duplicate_families(roster: Roster, threshold: float = 0.7) -> DataFrame:
    valid_df = roster.families.where(~is_blank("family_name") & ~is_blank("address"))
    families_df = valid_df.withColumn(
        "text", normalize_for_matching(F.concat_ws(" ", "family_name", "address"))
    )
    pairs_df = find_trigram_similar_pairs(
        families_df, ["school_id"], "family_id", "text", threshold
    )
    return pairs_df.select(
        F.col("id_a").alias("family_id_a"),
        F.col("id_b").alias("family_id_b"),
        "school_id",
        "similarity",
    )


def address_collisions(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return student account email collisions per school. A single distinct birth date suggests a duplicate record."""
    return find_address_collisions(Roster.read(spark, data_dir, schools), site)


def duplicate_students(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2, schools: SchoolIds = None
) -> DataFrame:
    """Return all student pairs with the same school and birth date and a name edit distance up to ``max_edits``."""
    return find_duplicate_students(Roster.read(spark, data_dir, schools), max_edits)


def near_duplicate_families(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    schools: SchoolIds = None,
) -> DataFrame:
    """Return near-duplicate family pairs within a school, based on trigram similarity of name and street address."""
    return find_duplicate_families(Roster.read(spark, data_dir, schools), threshold)
