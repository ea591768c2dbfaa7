"""Current school year and principal lookups, and per-school feed readiness checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import union_by_name
from rollbook.plans.roster.people import is_principal
from rollbook.sources.tables import Roster, SchoolIds


def _years_flagged_current() -> Column:
    return F.filter("school_years", lambda year: year["is_current"] == "1")


def has_current_year() -> Column:
    return F.array_contains("school_years.is_current", "1").eqNullSafe(True)


def get_current_years(roster: Roster) -> DataFrame:
    """Return ``year_name`` and the three dates of the first year flagged current, for each school that has one."""
    years = roster.schools.where(has_current_year()).select(
        "school_id", F.get(_years_flagged_current(), 0).alias("year")
    )
    dates = [
        parse_date(f"year.{name}").alias(name)
        for name in ("q1_start", "q3_start", "end_date")
    ]
    return years.select("school_id", "year.year_name", *dates)


def attach_current_year(df: DataFrame, roster: Roster) -> DataFrame:
    """Join each row to its school's current year, dropping rows whose school has none."""
    return lookup_join(df, get_current_years(roster), ["school_id"])


def count_students_by_school(roster: Roster) -> DataFrame:
    """Return the student ``count`` for each school with at least one student."""
    return roster.students.groupBy("school_id").count()


def get_schools_in_session(roster: Roster) -> DataFrame:
    """Return the schools that have a current year, with their student ``count``."""
    return roster.schools.where(has_current_year()).join(
        count_students_by_school(roster), "school_id", "left"
    )


def get_sole_principals(roster: Roster) -> DataFrame:
    """Return the principal's name and email for each school with exactly one principal."""
    principals_by_school = roster.employees.where(is_principal()).groupBy("school_id")
    summary = principals_by_school.agg(
        F.count("*").alias("principals"),
        F.min(F.struct("first_name", "last_name", "email")).alias("principal"),
    )
    return summary.where(F.col("principals") == 1).select("school_id", "principal.*")


def get_school_readiness(roster: Roster) -> DataFrame:
    current_years = _years_flagged_current()
    readiness_inputs = union_by_name(
        [
            roster.schools.select(
                "school_id",
                F.lit(True).alias("is_school"),
                F.array_size(current_years).alias("years"),
                F.get(current_years, 0)["year_name"].alias("year_name"),
            ),
            roster.employees.select("school_id", is_principal().alias("is_principal")),
            roster.students.select("school_id", "details.grade"),
        ]
    )
    summary = readiness_inputs.groupBy("school_id").agg(
        (F.count("is_school") > 0).alias("has_school_row"),
        F.count_if("is_principal").alias("principals"),
        F.coalesce(F.sum("years"), F.lit(0)).alias("current_years"),
        F.max("year_name").alias("current_year"),
        F.count("grade").alias("graded_students"),
    )
    has_year = F.col("current_years") > 0
    return summary.withColumns(
        {"v21_ready": has_year, "classic_ready": has_year & (F.col("principals") == 1)}
    )


def school_readiness(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return per-feed readiness flags and their underlying counts for every school with at least one record."""
    return get_school_readiness(Roster.read(spark, data_dir, schools))
