"""Map the student information system's grades, terms, relations and class names to feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import (
    ColumnOrName,
    as_column,
    null_as_empty,
    recode,
    strip_text,
)

# School grade names mapped to classic feed codes, lowest grade first.
GRADE_CODES = {
    "Preschool": "Prekindergarten",
    "Kindergarten": "Kindergarten",
    "1st": "1",
    "2nd": "2",
    "3rd": "3",
    "4th": "4",
    "5th": "5",
    "6th": "6",
    "7th": "7",
    "8th": "8",
    "9th - DSD 1": "9",
    "10th - DSD 2 y1": "10",
    "11th - DSD 2 y2": "11",
    "10th (no DSD 2)": "12",
}

# Term lengths mapped to classic feed codes.
TERM_CODES = {"First": "S1", "Second": "S2", "Full Year": "Year"}

# Teaching positions mapped to version 2.1 feed roles.
TEACHING_ROLES = {"Teacher": "teacher", "Substitute": "substitute"}

# Adult classes, which are scheduled in a separate period.
ADULT_CLASSES = ("Beginner's Class", "Conversation Class German")

# Contact roles in each feed, with the relations that map to them.
_RELATIVE_RELATIONS = (
    "Grandmother",
    "Grandfather",
    "Grandparents",
    "Aunt",
    "Uncle",
    "Sibling",
    "Relative",
)
_NON_FAMILY_RELATIONS = ("Close Friend", "Colleague", "Not Defined")
CLASSIC_ROLES = {
    "Relative": _RELATIVE_RELATIONS,
    "Aide": ("Nanny",),
    "Other": _NON_FAMILY_RELATIONS,
}
V21_ROLES = {
    "parent": ("", "Mother", "Father", "Parents", "Stepmother", "Stepfather"),
    "relative": _RELATIVE_RELATIONS,
    "aide": ("Nanny", "DayCare Provider", "Helper"),
    "guardian": ("Partner",),
    "other": (*_NON_FAMILY_RELATIONS, "Student"),
}
KNOWN_RELATIONS = tuple(
    relation for relations in V21_ROLES.values() for relation in relations
)

# Student codes are prefixed with the family code.
FAMILY_CODE_LENGTH = 7


def grade_code(grade: ColumnOrName) -> Column:
    """Map a grade to its feed code. Unknown grades pass through and null becomes an empty string."""
    return F.coalesce(recode(grade, GRADE_CODES), grade, F.lit(""))


def term_code(term: ColumnOrName) -> Column:
    return F.coalesce(recode(term, TERM_CODES), term)


def period_code(class_name: ColumnOrName) -> Column:
    return F.when(as_column(class_name).isin(*ADULT_CLASSES), "Adlt").otherwise("GP")


def staff_id_or_null(staff_id: ColumnOrName) -> Column:
    """Return a class's teacher id, converting the source system's ``''`` and ``'0'`` placeholders to null."""
    return F.when(~as_column(staff_id).isin("", "0"), as_column(staff_id))


def staff_role(position: ColumnOrName) -> Column:
    """Map a position to its feed role. A null position defaults to teacher."""
    normalized_position = F.coalesce(strip_text(position), F.lit("Teacher"))
    return F.coalesce(recode(normalized_position, TEACHING_ROLES), F.lit("other"))


def guardian_role(relation: ColumnOrName) -> Column:
    """Map a contact's relation to its classic feed role. Unknown relations default to parent."""
    return _map_relation_to_role(relation, CLASSIC_ROLES, unknown="Parent")


def relationship_role(relation: ColumnOrName) -> Column:
    """Map a contact's relation to its version 2.1 feed role: ``parent`` if missing, ``other`` if unknown."""
    return _map_relation_to_role(relation, V21_ROLES, unknown="other")


def _map_relation_to_role(
    relation: ColumnOrName, roles: dict[str, tuple[str, ...]], unknown: str
) -> Column:
    role_by_relation = {name: role for role, names in roles.items() for name in names}
    return F.coalesce(
        recode(strip_text(null_as_empty(relation)), role_by_relation), F.lit(unknown)
    )


def section_title(class_name: ColumnOrName, section: ColumnOrName) -> Column:
    """Return ``Name-Section``, or just the name if the class has no section."""
    suffix = F.when(as_column(section) != "", F.concat(F.lit("-"), section)).otherwise(
        ""
    )
    return F.concat(class_name, suffix)


def class_label(class_name: ColumnOrName) -> Column:
    """Format a class name as a sheet title, abbreviating diploma years and replacing slashes with dots."""
    name = as_column(class_name)
    abbreviated = F.when(
        name.contains("DSD I"), F.replace(name, F.lit(" Jahr"), F.lit("J"))
    ).otherwise(name)
    return F.replace(abbreviated, F.lit("/"), F.lit("."))


def extract_family_code(student_code: ColumnOrName) -> Column:
    return F.substring(student_code, 1, FAMILY_CODE_LENGTH)
