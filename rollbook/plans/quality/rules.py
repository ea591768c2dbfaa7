"""Data quality rules. Most check name formatting, because account names are derived from people's names."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.config import DEFAULT_SITE, Site
from rollbook.functions.text import strip_text
from rollbook.operators.joins import lookup_join, find_unreferenced_rows
from rollbook.operators.keyed import union_by_name
from rollbook.plans.roster.families import FAMILY_KEY
from rollbook.plans.roster.people import CLASS_KEY, STUDENT_KEY
from rollbook.sources.tables import Roster, SchoolIds

# Punctuation that indicates a nickname or a second name in a name field.
UNEXPECTED_NAME_PATTERN = r"[(),/]| - "

# A surname may contain spaces if one of these particles appears anywhere in it.
SURNAME_PARTICLES = "zu |von |van |de "


@dataclass(frozen=True)
class TextRule:
    """A named validation rule applied to each of the given text fields. Null values always pass."""

    name: str
    fields: Sequence[str]
    fails: Callable[[Column], Column]


def _is_padded(text: Column) -> Column:
    return text != strip_text(text)


STUDENT_RULES = (
    TextRule("student_padding", ("first_name", "last_name"), _is_padded),
    TextRule(
        "student_characters",
        ("first_name", "last_name"),
        lambda name: name.rlike(UNEXPECTED_NAME_PATTERN),
    ),
    TextRule(
        "double_space", ("first_name",), lambda name: strip_text(name).contains("  ")
    ),
    TextRule(
        "surname_space",
        ("last_name",),
        lambda name: strip_text(name).contains(" ")
        & ~F.lower(name).rlike(SURNAME_PARTICLES),
    ),
)
CONTACT_RULES = (
    TextRule("contact_padding", ("first_name", "last_name", "email"), _is_padded),
)


def build_staff_rules(site: Site) -> tuple[TextRule, ...]:
    def is_external_email(email: Column) -> Column:
        return (email != "") & ~F.lower(strip_text(email)).endswith(
            site.staff_suffix.lower()
        )

    return (
        TextRule("staff_padding", ("first_name", "last_name", "email"), _is_padded),
        TextRule("staff_domain", ("email",), is_external_email),
    )


def explode_violations(
    rules: Sequence[TextRule], column_mapping: Mapping[str, str] | None = None
) -> Column:
    """Return a generator column with ``rule``, ``field`` and ``value`` per violation, so one scan checks all rules.

    ``column_mapping`` maps rule fields to column names where they differ.
    """
    checks = []
    for rule in rules:
        for field in rule.fields:
            column = (column_mapping or {}).get(field, field)
            violation = F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(column).alias("field"),
                F.col(column).alias("value"),
            )
            checks.append(F.when(rule.fails(F.col(column)), violation))
    return F.inline(F.array_compact(F.array(*checks)))


def _build_findings(
    df: DataFrame, entity: str, id_column: str, violations: Column, context: Column
) -> DataFrame:
    return df.select(
        "school_id",
        F.lit(entity).alias("entity"),
        F.col(id_column).alias("entity_id"),
        violations,
        context.alias("context"),
    )


def _person_label(kind: str) -> Column:
    return F.concat_ws(
        " ", F.lit(kind), strip_text("first_name"), strip_text("last_name")
    )


def _unconditional_violation(rule_name: str, field: str) -> Column:
    return explode_violations([TextRule(rule_name, (field,), lambda _: F.lit(True))])


def check_students(roster: Roster) -> DataFrame:
    return _build_findings(
        roster.students,
        "students",
        "student_id",
        explode_violations(STUDENT_RULES),
        _person_label("student"),
    )


def check_staff(roster: Roster, site: Site = DEFAULT_SITE) -> DataFrame:
    active_staff = roster.employees.where(F.col("is_active") != 0)
    return _build_findings(
        active_staff,
        "employees",
        "employee_id",
        explode_violations(build_staff_rules(site)),
        _person_label("employee"),
    )


def check_contacts(roster: Roster, families: DataFrame) -> DataFrame:
    """Validate contacts, joining only those with violations to ``families`` to look up the family name."""
    invalid_contacts = roster.family_contacts.select(
        "*", explode_violations(CONTACT_RULES)
    )
    with_family_name = lookup_join(
        invalid_contacts,
        families.select(*FAMILY_KEY, "family_name"),
        FAMILY_KEY,
        "left",
    )
    context = F.concat_ws(
        " ", _person_label("contact"), F.lit("of family"), "family_id", "family_name"
    )
    violation = F.inline(F.array(F.struct("rule", "field", "value")))
    return _build_findings(
        with_family_name, "family_contacts", "contact_id", violation, context
    )


def check_empty_families(roster: Roster) -> DataFrame:
    empty_families = find_unreferenced_rows(
        roster.families, roster.students, FAMILY_KEY
    )
    context = F.concat_ws(" ", F.lit("family"), "family_name", F.lit("has no students"))
    return _build_findings(
        empty_families,
        "families",
        "family_id",
        _unconditional_violation("empty_family", "family_name"),
        context,
    )


def find_sole_enrollments(roster: Roster) -> DataFrame:
    """Return the class of each existing student who has exactly one enrollment row."""
    enrollment_counts = roster.student_classes.groupBy(*STUDENT_KEY).agg(
        F.count("*").alias("classes"), F.min("class_id").alias("class_id")
    )
    return (
        enrollment_counts.where(F.col("classes") == 1)
        .join(roster.students, list(STUDENT_KEY), "left_semi")
        .drop("classes")
    )


def check_empty_classes(
    roster: Roster, count_every_enrollment: bool = False
) -> DataFrame:
    """Flag classes that are not any student's only class. Electives count only with ``count_every_enrollment``."""
    enrollments = (
        roster.student_classes
        if count_every_enrollment
        else find_sole_enrollments(roster)
    )
    empty_classes = find_unreferenced_rows(roster.classes, enrollments, CLASS_KEY)
    context = F.concat_ws(
        " ", F.lit("class"), "class_name", F.lit("has no students of its own")
    )
    return _build_findings(
        empty_classes,
        "classes",
        "class_id",
        _unconditional_violation("empty_class", "class_name"),
        context,
    )


def validate(
    roster: Roster,
    site: Site = DEFAULT_SITE,
    count_every_enrollment: bool = False,
    families: DataFrame | None = None,
) -> DataFrame:
    """Return the findings of all rules. If the roster may have duplicate families, pass deduplicated ``families``."""
    findings = [
        check_students(roster),
        check_staff(roster, site),
        check_contacts(roster, roster.families if families is None else families),
        check_empty_families(roster),
        check_empty_classes(roster, count_every_enrollment),
    ]
    return union_by_name(findings).select(
        "school_id", "rule", "entity", "entity_id", "field", "value", "context"
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    schools: SchoolIds = None,
    site: Site = DEFAULT_SITE,
    count_every_enrollment: bool = False,
) -> DataFrame:
    """Return every violation of the nine data quality rules, with the raw value and the affected entity."""
    return validate(Roster.read(spark, data_dir, schools), site, count_every_enrollment)


def single_class_students(
    spark: SparkSession, data_dir: str, *, schools: SchoolIds = None
) -> DataFrame:
    """Return students with exactly one enrollment, and their class. Cancelling it would leave them unenrolled."""
    return find_sole_enrollments(Roster.read(spark, data_dir, schools))
