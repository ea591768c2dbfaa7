"""The sixteen entities exposed by the student information system's REST API."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """An API endpoint and the schema of its records.

    An entity with a ``parent`` is requested once per parent record; all others are requested once per school.
    ``records_under`` is the response key that wraps the records, if any. The API returns numbers both quoted
    and unquoted, so all leaf fields are read as strings and ``flags`` are cast to int afterwards.
    """

    name: str
    url: str
    fields: str
    parent: str | None = None
    records_under: str | None = None
    flags: tuple[str, ...] = ()

    @property
    def record_type(self) -> str:
        return f"struct<{self.fields}>"

    @property
    def stored_fields(self) -> str:
        """The field DDL with flag fields typed as int."""
        type_overrides = {f"{flag} string": f"{flag} int" for flag in self.flags}
        return ", ".join(
            type_overrides.get(field, field) for field in self.fields.split(", ")
        )


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


# Endpoint paths relative to the API base URL, and the fields to keep for each entity.
_ALL_ENTITIES = (
    Entity("school", "/School/{school}", _string_fields_ddl("Name")),
    Entity(
        "years",
        "/School/{school}/Years",
        _string_fields_ddl("ID", "Current"),
        flags=("Current",),
    ),
    Entity(
        "years_details",
        "/School/{school}/Years/{parent}",
        "Name string, EndDate string, Q1 struct<StartDate string>, Q3 struct<StartDate string>",
        parent="years",
    ),
    Entity("contacts", "/School/{school}/Contacts", _string_fields_ddl("ID")),
    Entity(
        "families",
        "/School/{school}/Families",
        _string_fields_ddl(
            "ID", "Code", "Name", "Address", "Address2", "City", "State", "ZIP"
        ),
    ),
    Entity(
        "family_contacts",
        "/Family/{parent}/Contacts",
        _string_fields_ddl(
            "ID",
            "FirstName",
            "LastName",
            "Email",
            "Relation",
            "PrimaryParent",
            "CellPhone",
            "WorkPhone",
            "HomePhone",
        ),
        parent="families",
        flags=("PrimaryParent",),
    ),
    Entity(
        "family_details",
        "/Family/{parent}",
        _string_fields_ddl("Code", "Name"),
        parent="families",
    ),
    Entity(
        "family_students",
        "/Family/{parent}/Students",
        _string_fields_ddl("ID"),
        parent="families",
    ),
    Entity(
        "students",
        "/School/{school}/Students",
        _string_fields_ddl("ID", "FirstName", "LastName", "FamilyID", "StudentCode"),
    ),
    Entity(
        "student_classes",
        "/Student/{parent}/Classes?quarter=0&format=1",
        _string_fields_ddl("ID", "Name"),
        parent="students",
    ),
    Entity(
        "student_details",
        "/Student/{parent}",
        _string_fields_ddl(
            "FirstName",
            "LastName",
            "Grade",
            "DOB",
            "ExtID",
            "StateID",
            "Email",
            "Code",
            "HomeroomTeacher",
        ),
        parent="students",
    ),
    Entity(
        "student_custom_fields",
        "/Student/{parent}/Statistics",
        "Local struct<General array<struct<Name string, Value string>>>",
        parent="students",
    ),
    Entity(
        "classes",
        "/School/{school}/Classes?quarter=0",
        _string_fields_ddl(
            "ID", "Name", "Section", "PrimaryStaffID", "PrimaryTeacher", "TermLength"
        ),
        records_under="Period",
    ),
    Entity(
        "class_details",
        "/School/{school}/Classes/{parent}",
        "Facility struct<Name string>",
        parent="classes",
    ),
    Entity(
        "class_students",
        "/Class/{parent}/Directory",
        _string_fields_ddl("ID", "Code"),
        parent="classes",
    ),
    Entity(
        "employees",
        "/School/{school}/Employees",
        _string_fields_ddl(
            "ID",
            "FirstName",
            "LastName",
            "Email1",
            "Position",
            "Active",
            "Current",
            "ManagerID",
        ),
        flags=("Active", "Current"),
    ),
)

ENTITIES = {entity.name: entity for entity in _ALL_ENTITIES}
ROOT_ENTITIES = [entity.name for entity in _ALL_ENTITIES if entity.parent is None]
CHILD_ENTITIES = {
    root: children
    for root in ROOT_ENTITIES
    if (children := [entity.name for entity in _ALL_ENTITIES if entity.parent == root])
}
RECORDS_KEY_BY_ENTITY = {
    entity.name: entity.records_under
    for entity in _ALL_ENTITIES
    if entity.records_under
}
