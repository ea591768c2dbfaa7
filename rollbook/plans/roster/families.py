"""Family parent names, emails and mailing addresses, and the joins that link them to students."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.postal import (
    state_code,
    street_address,
    normalize_city_state_zip,
)
from rollbook.functions.text import null_as_empty, recode, strip_text
from rollbook.operators.joins import null_safe_join, tiled_join
from rollbook.operators.keyed import last_row_per_key, pivot_slots
from rollbook.plans.roster.people import is_primary_contact
from rollbook.sources.tables import Roster, SchoolIds, read_table

FAMILY_KEY = ("school_id", "family_id")
# Up to this many students per family, join output scales with the contact rows, whose skew Spark detects on its own.
TYPICAL_FAMILY_SIZE = 100

# Contact priority by relationship to the student. Primary contacts rank first regardless of relationship.
RELATION_PRIORITY = {
    "Parents": 1,
    "Mother": 2,
    "Father": 3,
    "Grandmother": 4,
    "Grandfather": 5,
    "Stepmother": 6,
    "Stepfather": 7,
    "Aunt": 8,
    "Uncle": 9,
    "Relative": 10,
}

# Map each output column to its (contact rank, source column).
NAME_SLOTS = {
    "Parent1LastName": (1, "last_name"),
    "Parent1FirstName": (1, "first_name"),
    "Parent2LastName": (2, "last_name"),
    "Parent2FirstName": (2, "first_name"),
}
EMAIL_SLOTS = {
    "PrimaryParentEmail": (1, "email"),
    "SecondaryParentEmail": (2, "email"),
    "TertiaryParentEmail": (3, "email"),
}


def contact_priority() -> Column:
    """Return the contact's priority (lower ranks first), or null for contacts the school does not email."""
    return F.when(is_primary_contact(), 1).otherwise(
        recode("relation", RELATION_PRIORITY)
    )


def has_usable_email() -> Column:
    return F.col("email").contains("@") & contact_priority().isNotNull()


def _get_primary_contacts(roster: Roster, *columns: str) -> DataFrame:
    return (
        roster.family_contacts.where(is_primary_contact())
        .select(*FAMILY_KEY, "source_pos", *columns)
        .distinct()
    )


def pivot_primary_contacts(roster: Roster) -> DataFrame:
    """Pivot the first primary contacts' raw names and emails, in source order, for each family that has any."""
    parents = _get_primary_contacts(roster, "last_name", "first_name", "email")
    return pivot_slots(parents, FAMILY_KEY, ["source_pos"], NAME_SLOTS | EMAIL_SLOTS)


def get_preferred_emails(roster: Roster) -> DataFrame:
    """Return the three highest-priority usable emails, trimmed, for each family that has any."""
    emails = roster.family_contacts.where(has_usable_email()).select(
        *FAMILY_KEY,
        contact_priority().alias("priority"),
        "source_pos",
        strip_text("email").alias("email"),
    )
    return pivot_slots(
        emails.distinct(), FAMILY_KEY, ["priority", "source_pos"], EMAIL_SLOTS
    ).drop("filled_slots")


def with_ranked_contacts(families: DataFrame, roster: Roster) -> DataFrame:
    """Add two parents' names and the preferred emails (trimmed, never null), plus a ``has_parent`` flag."""
    parents = pivot_slots(
        _get_primary_contacts(roster, "last_name", "first_name"),
        FAMILY_KEY,
        ["source_pos"],
        NAME_SLOTS,
    )
    joined = families.join(parents, list(FAMILY_KEY), "left").join(
        get_preferred_emails(roster), list(FAMILY_KEY), "left"
    )
    cleaned_columns = {
        slot: strip_text(null_as_empty(slot)) for slot in NAME_SLOTS | EMAIL_SLOTS
    }
    return joined.withColumns(
        cleaned_columns | {"has_parent": F.isnotnull("filled_slots")}
    ).drop("filled_slots")


def deduplicate_families_by_code(roster: Roster, *columns: str) -> DataFrame:
    """Return one family per school and ``family_code``, keeping the last in source order."""
    with_code = roster.families.where(F.isnotnull("family_code")).select(
        *FAMILY_KEY, "family_code", "source_pos", *columns
    )
    return last_row_per_key(
        with_code, ["school_id", "family_code"], ["source_pos"]
    ).drop("source_pos")


def join_contacts_to_students(
    contacts: DataFrame, roster: Roster, *columns: Column | str
) -> DataFrame:
    """Join contacts to each student in their family, including ``columns`` in the result.

    Returns one row per ``student_id`` and ``contact_id``, keeping the last by family position, then contact position.
    Both sides are deduplicated first to avoid fan-out from duplicates, and very large families use a tiled join.
    """
    contact_rows = contacts.select(*FAMILY_KEY, "contact_id", "source_pos", *columns)
    unique_contacts = last_row_per_key(
        contact_rows, [*FAMILY_KEY, "contact_id"], ["source_pos"]
    )
    students = roster.families.select(
        *FAMILY_KEY,
        F.col("source_pos").alias("family_pos"),
        F.explode(F.array_distinct("student_ids")).alias("student_id"),
    ).dropna(subset=[*FAMILY_KEY, "student_id"])
    if roster.families.where(F.size("student_ids") > TYPICAL_FAMILY_SIZE).isEmpty():
        pairs = null_safe_join(unique_contacts, students, FAMILY_KEY)
    else:
        pairs = tiled_join(
            unique_contacts,
            students,
            FAMILY_KEY,
            F.col("contact_id"),
            F.col("student_id"),
        )
    pair_key = ["school_id", "student_id", "contact_id"]
    return last_row_per_key(
        pairs.drop("family_id"), pair_key, ["family_pos", "source_pos"]
    )


def family_parent_slots(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each family's primary contact count, with the first two names and the first three emails."""
    roster = Roster.read(spark, data_dir, schools)
    counts = _get_primary_contacts(roster).groupBy(*FAMILY_KEY).count()
    return (
        roster.families.join(counts, list(FAMILY_KEY), "left")
        .join(pivot_primary_contacts(roster), list(FAMILY_KEY), "left")
        .select(
            "family_id",
            "school_id",
            F.coalesce("count", F.lit(0)).alias("primary_contacts"),
            *NAME_SLOTS,
            *EMAIL_SLOTS,
        )
    )


def family_ranked_contacts(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return each family's first two parent names and three highest-priority contact emails."""
    roster = Roster.read(spark, data_dir, schools)
    return with_ranked_contacts(roster.families, roster).select(
        "family_id", "school_id", *NAME_SLOTS, *EMAIL_SLOTS
    )


def family_mailing_addresses(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Normalize each family's free-text address into the two lines of a mailing label."""
    return read_table(spark, data_dir, "families", schools).select(
        "family_id",
        "school_id",
        street_address("address", "address2").alias("StreetAddress"),
        state_code("state_name").alias("State"),
        normalize_city_state_zip("city", "state_name", "zip").alias("CityStateZip"),
    )
