"""Audit families for contact problems and classes for missing scheduling data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import staff_id_or_null
from rollbook.functions.text import is_blank
from rollbook.operators.columns import explode_matching_labels
from rollbook.plans.roster.families import FAMILY_KEY, has_usable_email
from rollbook.plans.roster.people import CLASS_KEY, is_primary_contact
from rollbook.sources.tables import Roster, SchoolIds

MAX_PRIMARY_CONTACTS = 2


def audit_families(roster: Roster) -> DataFrame:
    flags = {
        "primary_contacts": is_primary_contact(),
        "usable_emails": has_usable_email(),
    }
    contacts_df = (
        roster.family_contacts.withColumns(flags)
        .select(*FAMILY_KEY, "source_pos", *flags)
        .distinct()
    )
    counts_df = contacts_df.groupBy(*FAMILY_KEY).agg(
        *(F.count_if(name).alias(name) for name in flags)
    )
    finding = explode_matching_labels(
        {
            "no_email": F.col("usable_emails") == 0,
            "no_primary": F.col("primary_contacts") == 0,
            "many_primaries": F.col("primary_contacts") > MAX_PRIMARY_CONTACTS,
        }
    )
    families_df = roster.families.join(counts_df, list(FAMILY_KEY), "left").fillna(
        0, list(flags)
    )
    return families_df.select(
        "family_id", finding.alias("finding"), "school_id", "family_code", *flags
    )


def audit_classes(roster: Roster) -> DataFrame:
    class_sizes_df = roster.student_classes.groupBy(*CLASS_KEY).agg(
        F.count_distinct("student_id").alias("students")
    )
    finding = explode_matching_labels(
        {
            "no_teacher_name": is_blank("primary_teacher"),
            "no_teacher_id": staff_id_or_null("primary_staff_id").isNull(),
            "no_room": is_blank("facility.room"),
        }
    )
    findings_df = roster.classes.select(
        *CLASS_KEY, "class_name", finding.alias("finding")
    )
    return findings_df.join(class_sizes_df, list(CLASS_KEY), "left").select(
        "class_id",
        "finding",
        "school_id",
        "class_name",
        F.coalesce("students", F.lit(0)).alias("students"),
    )


def family_contact_audit(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return families with no usable email, no primary contact or too many primary contacts."""
    return audit_families(Roster.read(spark, data_dir, schools))


def class_setup_audit(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return classes missing a teacher name, teacher ID or room, with the number of students affected."""
    return audit_classes(Roster.read(spark, data_dir, schools))
