"""Find source values that have no mapping in the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import (
    GRADE_CODES,
    KNOWN_RELATIONS,
    TEACHING_ROLES,
    TERM_CODES,
)
from rollbook.functions.phones import e164_phone, preferred_phone
from rollbook.functions.text import strip_text
from rollbook.operators.columns import explode_matching_labels
from rollbook.operators.keyed import union_by_name
from rollbook.sources.tables import Roster, SchoolIds


def find_unmapped_contact_values(roster: Roster) -> DataFrame:
    """Return ``kind`` and ``value`` for each unknown relation or invalid preferred phone in the contact rows."""
    contacts = roster.family_contacts.withColumn("phone", preferred_phone())
    kind = explode_matching_labels(
        {
            "relation": ~strip_text("relation").isin(*KNOWN_RELATIONS),
            "phone": F.isnotnull("phone") & e164_phone("phone").isNull(),
        }
    )
    value = F.when(F.col("kind") == "phone", F.col("phone")).otherwise(
        F.col("relation")
    )
    return contacts.withColumn("kind", kind).select(
        "school_id", "contact_id", "kind", value.alias("value")
    )


def count_unmapped_values(roster: Roster) -> DataFrame:
    def select_unmapped(
        df: DataFrame, kind: str, column: str, is_mapped: Column
    ) -> DataFrame:
        return df.where(~is_mapped).select(
            "school_id", F.lit(kind).alias("kind"), F.col(column).alias("value")
        )

    unmapped_dfs = [
        select_unmapped(
            roster.students,
            "grade",
            "details.grade",
            F.col("details.grade").isin(*GRADE_CODES),
        ),
        select_unmapped(
            roster.classes,
            "term",
            "term_length",
            F.col("term_length").isin(*TERM_CODES),
        ),
        select_unmapped(
            roster.employees,
            "position",
            "job_position",
            strip_text("job_position").isin(*TEACHING_ROLES),
        ),
        find_unmapped_contact_values(roster),
    ]
    return (
        union_by_name(unmapped_dfs)
        .groupBy("school_id", "kind", "value")
        .agg(F.count("*").alias("occurrences"))
    )


def unmapped_values(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Count occurrences per school of each grade, term, position, relation or phone number that no feed can map."""
    return count_unmapped_values(Roster.read(spark, data_dir, schools))
