"""Graph-based reports: households and staff reporting hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graph import connected_components, resolve_roots
from rollbook.operators.joins import lookup_join
from rollbook.plans.roster.families import FAMILY_KEY
from rollbook.sources.tables import Roster, SchoolIds, read_table
from rollbook.storage.workspace import with_size_stats


def build_family_links(roster: Roster) -> DataFrame:
    """Link families that share a contact or student to their minimum family ID, avoiding pairwise edges."""
    contacts = lookup_join(
        roster.family_contacts,
        roster.families.select(*FAMILY_KEY),
        FAMILY_KEY,
        "left_semi",
    )
    members = contacts.select(
        *FAMILY_KEY,
        F.lit("contact").alias("kind"),
        F.col("contact_id").alias("person_id"),
    ).union(
        roster.families.select(*FAMILY_KEY, F.lit("student"), F.explode("student_ids"))
    )
    person_key = ["school_id", "kind", "person_id"]
    family_id_bounds = members.groupBy(*person_key).agg(
        F.min("family_id").alias("hub"), F.max("family_id").alias("farthest")
    )
    shared_members = with_size_stats(
        family_id_bounds.where(F.col("hub") != F.col("farthest"))
    )
    return lookup_join(members, shared_members, person_key).select(*FAMILY_KEY, "hub")


def build_households(roster: Roster) -> DataFrame:
    components = connected_components(
        build_family_links(roster), ["school_id"], "family_id", "hub"
    )
    components = components.withColumnsRenamed(
        {"node": "family_id", "component": "household_id"}
    )
    household_key = ["school_id", "household_id"]
    assignments = roster.families.join(components, list(FAMILY_KEY), "left").select(
        "family_id",
        "school_id",
        F.coalesce("household_id", "family_id").alias("household_id"),
    )
    with_counts = lookup_join(
        assignments, components.groupBy(*household_key).count(), household_key, "left"
    )
    return with_counts.withColumn(
        "household_families", F.coalesce("count", F.lit(0)) + 1
    ).drop("count")


def household_groups(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Assign each family to a household: a connected component of families that share contacts or students."""
    return build_households(Roster.read(spark, data_dir, schools))


def staff_reporting_chains(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each employee's principal and hierarchy depth, or a status for a broken or cyclic manager chain."""
    employees = read_table(spark, data_dir, "employees", schools)
    chains = resolve_roots(employees, ["school_id"], "employee_id", "manager_id")
    return chains.select(
        "employee_id",
        "school_id",
        "status",
        F.col("root").alias("principal_id"),
        F.col("depth").cast("int"),
    )
