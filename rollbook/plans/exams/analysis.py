"""Exam result analyses for parent mailings, report reconciliation and award thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.scores import parse_unsigned_int
from rollbook.functions.text import empty_as_null, normalize_for_matching
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.plans.exams.scores import RESULT_KEY, SCORE_READERS, load_valid_scores
from rollbook.plans.roster.families import FAMILY_KEY, get_preferred_emails
from rollbook.sources.tables import Roster, SchoolIds
from rollbook.storage.workspace import materialize

QUANTILES = (10, 25, 50, 75, 90)
CANDIDATE_KEY = ("school_id", "Level", "StudentLastName", "StudentFirstName")


def total_points() -> Column:
    return parse_unsigned_int("Points_out_of_100", max_digits=3)


def load_attended_exams(
    spark: SparkSession, data_dir: str, schools: SchoolIds = None
) -> DataFrame:
    """Load preliminary and final results with ``report_kind`` and ``points``, excluding absentees (0 points)."""
    scores = union_by_name(
        load_valid_scores(spark, data_dir, kind, schools).withColumn(
            "report_kind", F.lit(kind)
        )
        for kind in SCORE_READERS
    )
    return scores.withColumn("points", total_points()).where(F.col("points") > 0)


def match_to_students(results: DataFrame, roster: Roster) -> DataFrame:
    def add_name_keys(df: DataFrame, first_name: str, last_name: str) -> DataFrame:
        return df.withColumns(
            {
                "given": empty_as_null(normalize_for_matching(first_name)),
                "surname": empty_as_null(normalize_for_matching(last_name)),
            }
        )

    join_keys = ["school_id", "given", "surname"]
    result_columns = [*RESULT_KEY, "Level", "Points_out_of_100", "Award"]
    # The results are used twice, so materialize them to parse each page only once.
    keyed_results = materialize(
        add_name_keys(results, "StudentFirstName", "StudentLastName").select(
            *result_columns, "given", "surname"
        )
    )
    students = add_name_keys(roster.students, "first_name", "last_name").select(
        *join_keys, "student_id", "family_id"
    )
    name_sources = [
        students.withColumn("is_student", F.lit(True)),
        keyed_results.select(*join_keys, F.lit(True).alias("is_result")),
    ]
    is_unique = F.count("is_student") == 1
    # Aggregate student and result names together so that only students with a result reach the joins.
    name_matches = (
        union_by_name(name_sources)
        .groupBy(*join_keys)
        .agg(
            F.count("is_student").alias("candidates"),
            F.when(is_unique, F.min("student_id")).alias("student_id"),
            F.when(is_unique, F.min("family_id")).alias("family_id"),
            F.bool_or("is_result").alias("has_result"),
        )
        .where(F.col("has_result") & (F.col("candidates") > 0))
    )
    emails = get_preferred_emails(roster).join(
        roster.families, list(FAMILY_KEY), "left_semi"
    )
    enriched_matches = lookup_join(
        name_matches,
        emails.select(*FAMILY_KEY, "PrimaryParentEmail"),
        FAMILY_KEY,
        "left",
    )
    status = (
        F.when(F.isnull("candidates"), "unmatched")
        .when(F.col("candidates") == 1, "matched")
        .otherwise("ambiguous")
    )
    return lookup_join(keyed_results, enriched_matches, join_keys, "left").select(
        *result_columns,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        status.alias("status"),
        "student_id",
        F.col("PrimaryParentEmail").alias("parent_email"),
    )


def find_changed_totals(results: DataFrame) -> DataFrame:
    valid_results = results.where(
        (F.col("Level") != "")
        & (F.col("StudentLastName") != "")
        & (F.col("StudentFirstName") != "")
    )
    max_points = valid_results.groupBy(*CANDIDATE_KEY).agg(
        *(
            F.max(F.when(F.col("report_kind") == kind, F.col("points"))).alias(
                f"{kind}_points"
            )
            for kind in SCORE_READERS
        )
    )
    mismatch_type = (
        F.when(F.isnull("final_points"), "only_raw")
        .when(F.isnull("raw_points"), "only_final")
        .when(F.col("raw_points") != F.col("final_points"), "points_differ")
    )
    return max_points.withColumn("finding", mismatch_type).where(F.isnotnull("finding"))


def compute_level_quantiles(results: DataFrame) -> DataFrame:
    totals = results.select("Level", total_points().alias("points")).dropna()
    level_quantiles = totals.groupBy("Level").agg(
        F.count("*").alias("results"),
        F.percentile_approx("points", [pct / 100 for pct in QUANTILES]).alias("points"),
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(QUANTILES)), "points")
    ).alias("pct", "points")
    return level_quantiles.select("Level", "results", exploded_quantiles).select(
        "Level", "pct", "results", "points"
    )


def exam_results_for_parents(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Match final results to students by name and add parent emails. Ambiguous matches are left unresolved."""
    return match_to_students(
        load_valid_scores(spark, data_dir, "final", schools),
        Roster.read(spark, data_dir, schools),
    )


def exam_raw_final_mismatches(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return candidates who appear in only one of the preliminary and final reports, or whose total changed."""
    return find_changed_totals(load_attended_exams(spark, data_dir, schools))


def approx_exam_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of final totals per level across all schools, using mergeable sketches."""
    return compute_level_quantiles(load_valid_scores(spark, data_dir, "final"))
