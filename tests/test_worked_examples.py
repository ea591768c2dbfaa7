"""Tests for ties, nulls and cross-school references, using synthetic rows with hand-computed results."""

import pytest

from rollbook import Roster
from rollbook.jobs import JOBS
from rollbook.plans.exports.shop import (
    csv_sql_filter_project,
    csv_sql_missing_volunteers,
)
from rollbook.plans.feeds.v21 import roster_feed_v21, v21_users
from rollbook.plans.quality.duplicates import find_address_collisions
from rollbook.plans.quality.rules import validation_report
from rollbook.plans.reports.class_directory import class_directory_report
from rollbook.plans.reports.registration import registration_report
from tests.support import (
    to_multiset,
    executed_plan,
    read_notice_keys,
    read_csv_file,
    rows_of,
    write_tables,
)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def details(first_name, last_name, grade, code=None, dob=None) -> dict:
    return {
        "first_name": first_name,
        "last_name": last_name,
        "grade": grade,
        "code": code,
        "dob": dob,
    }


SIGNUPS_HEADER = "Parent Email,Task Name,Confirmed\n"
TABLES = {
    "schools": records(
        "school_id school_name school_years",
        (
            1,
            "First",
            records(
                "is_current year_name", ("0", "Past"), ("1", "This"), ("1", "Next")
            ),
        ),
        (2, None, []),
    ),
    "families": records(
        "school_id family_id source_pos family_code family_name address city state_name zip",
        (
            1,
            "10",
            5,
            "LEE0001",
            "Kim and Jo",
            "1 main st",
            "salem",
            "Massachusetts",
            "01970-1234",
        ),
        (1, "11", 2, "LEE0001", "Former", None, None, "MA", "01970"),
        (2, "12", 1, "RAY0001", "Elsewhere", None, None, None, None),
    ),
    "family_contacts": records(
        "school_id family_id contact_id source_pos first_name last_name email primary_parent cell_phone",
        (1, "10", "31", 1, " Kim", "Lee", "kim@home.example", 1, "(617) 555-0142"),
        (1, "10", "32", 2, "Jo", "LEE", "old@home.example", 1, "617-555-0143"),
        (1, "99", "32", 3, "Jo", "Lee", "jo@home.example", 0, None),
        (1, "99", "32", 4, "Jo", "", "nameless@home.example", 0, None),
        (1, "99", "21", 5, "Same", "Id", "same@home.example", 0, None),
        (2, "10", "21", 1, "Other", "School", "other@home.example", 1, None),
    ),
    "students": records(
        "school_id student_id first_name last_name family_id student_code details",
        (
            1,
            "21",
            "Ann",
            "Lee",
            "10",
            "az9-",
            details("Ann ", "Lee", "", "LEE0001-1", "2019-3-4"),
        ),
        (1, "22", None, "van Ray", "11", None, details("Bo", "Ray", None, "RAY0001-1")),
        (
            1,
            "23",
            "Cy  Al",
            "Ray Lee ",
            "12",
            None,
            details("ann", "LEE", "1st", dob="2019-03-04"),
        ),
        (2, "24", "Ann (A)", "Lee", "10", None, details("Ann", "Lee", "1st")),
    ),
    "employees": records(
        "school_id employee_id first_name last_name email job_position is_active is_current",
        (1, "41", "Tom ", "Fox", "tom@home.example", "Teacher", 0, 1),
        (1, "23", "Una", "Fox", "una@home.example", "Substitute", 1, 1),
        (2, "42", "Val", "Fox", " VAL@SCHOOL.EXAMPLE", "teacher", 1, 1),
    ),
    "classes": records(
        "school_id class_id class_name primary_staff_id primary_teacher facility directory_ids",
        (
            1,
            "51",
            " Choir",
            "41",
            "Tom  van Fox",
            {"room": "Hall"},
            ["21", "22", "24", "21"],
        ),
        (1, "52", "Art", "42", None, None, None),
    ),
    "student_classes": records(
        "school_id student_id class_id source_pos class_name",
        (1, "21", "51", 9, "DSD I 1. Jahr A/B"),
        (1, "21", "51", 1, "Overruled"),
        (1, "21", "52", 2, "Art"),
        (1, "22", "51", 3, None),
        (1, "23", "51", 4, "Choir"),
        (2, "24", "52", 1, "Art"),
    ),
    "export_files": records(
        "school_id file_path file_text",
        (
            1,
            "1/Volunteer_Signups_1.csv",
            SIGNUPS_HEADER
            + "q@,q,Yes\nq@,q,Yes\n Kim@x,Bake,Yes\n Kim@x,Bake,Yes\njo@x,,yes\n",
        ),
        (
            1,
            "1/Volunteer_Signups_2.csv",
            SIGNUPS_HEADER
            + "ragged\nq@,q,Yes\nal@x,,Yes\nal@x,,Yes\nnobody,Bake,Yes\n",
        ),
        (1, "1/Orders_1.csv", "Buyer Email\nKIM@x \njo@x\nJo@x\nnobody\n"),
        (2, "2/Orders_1.csv", "Buyer Email\nkim@x\n"),
        (
            1,
            "1/schools.csv",
            "School_name,School_id,Principal_email\nFirst,007,old@x\n",
        ),
        (
            1,
            "1/teachers.csv",
            "Teacher_email,First_name,Last_name\nt@home.example,Tom,von Bär\n u@school.example ,,\n",
        ),
        (1, "1/enrollments.csv", "Student_id,Section_id\nNA,01\nNA,01\n,02\n"),
        (1, "1/sections.csv", "Name,Section_id,Status\nChoir,01,Closed\n"),
        (
            1,
            "1/students.csv",
            "Student_id,First_name,Last_name,Contact_email,Contact_name,Contact_relationship\n"
            "9,Mary Jo,O'Day Lee,k@x, Kim van Lee ,Mother\n"
            "9,Mary Jo,O'Day Lee,k@x, Kim van Lee ,Father\n"
            "9,Mary Jo,O'Day Lee,n@x,Nan, Nanny\n"
            "8,Bo,NA,N/A,Nobody,Aunt\n",
        ),
    ),
}
ANN_EMAIL = "Ann.Lee@student.school.example"


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


def test_registration_report(spark, worked_dir, tmp_path):
    ann_row, missing_name_row = (
        row.asDict()
        for row in sorted(
            registration_report(spark, worked_dir, str(tmp_path)).collect()
        )
    )
    expected = {
        "StudentName": "Lee, Ann",
        "Class": "DSD I 1.J A.B",
        "Room": "Hall",
        "TeacherName": "Fox, Tom ",
        "StudentEmail": ANN_EMAIL,
        "PortalCode": "ba0~",
        "PhotoRelease": "N",
        "Parent1FirstName": " Kim",
        "StudentLastNameIfDifferent1": None,
        "StudentLastNameIfDifferent2": "Lee",
        "SecondaryParentEmail": "old@home.example",
        "TertiaryParentEmail": None,
        "CityStateZip": "salem, Massachusetts 01970-1234",
    }
    assert {column: ann_row[column] for column in expected} == expected
    null_columns = [
        "StudentName",
        "Class",
        "StudentEmail",
        "StudentLastNameIfDifferent1",
        "CityStateZip",
    ]
    assert (
        missing_name_row["student_id"] == "22"
        and [missing_name_row[column] for column in null_columns] == [None] * 5
    )
    assert read_notice_keys(spark, tmp_path) == {
        (1, "enrollment_without_teacher", "21"),
        (1, "enrollment_without_family", "23"),
        (2, "enrollment_without_class", "24"),
    }


def test_class_directory_report(spark, worked_dir):
    expected_values = (
        *(
            "21",
            "Lee",
            "Ann",
            "Lee, Ann",
            "Choir",
            "Hall",
            "van Fox",
            "Tom",
            "van Fox, Tom",
            ANN_EMAIL,
        ),
        *(
            "LEE0001",
            "LEE0001-1",
            "MFF1112~2",
            "None",
            "Lee",
            "Kim",
            "LEE",
            "Jo",
            "Kim and Jo",
            "",
            "",
        ),
        *("kim@home.example", "old@home.example", "", "1 Main St", "Salem, MA 01970"),
    )
    assert sorted(rows_of(class_directory_report(spark, worked_dir))) == [
        (1, "51", 1, *expected_values),
        (1, "51", 4, *expected_values),
    ]


def test_v21_users(spark, worked_dir):
    una_email = "Una.Fox@school.example"
    assert sorted(rows_of(v21_users(spark, worked_dir))) == [
        (1, "21", ANN_EMAIL, "Lee", "Ann ", ANN_EMAIL, ANN_EMAIL, None, None, "21"),
        (1, "23", una_email, "Fox", "Una", una_email, una_email, None, None, "23"),
        (
            1,
            "31",
            "kim@home.example",
            "Lee",
            "Kim",
            None,
            "kim@home.example",
            "+16175550142",
            None,
            None,
        ),
        (
            1,
            "32",
            "jo@home.example",
            "Lee",
            "Jo",
            None,
            "jo@home.example",
            None,
            None,
            None,
        ),
        (
            2,
            "21",
            "other@home.example",
            "School",
            "Other",
            None,
            "other@home.example",
            None,
            None,
            None,
        ),
        (2, "24", ANN_EMAIL, "Lee", "Ann", ANN_EMAIL, ANN_EMAIL, None, None, "24"),
    ]


def test_validation_report(spark, worked_dir):
    assert to_multiset(
        validation_report(spark, worked_dir).drop("context")
    ) == to_multiset(
        [
            (1, "student_padding", "students", "23", "last_name", "Ray Lee "),
            (1, "surname_space", "students", "23", "last_name", "Ray Lee "),
            (1, "double_space", "students", "23", "first_name", "Cy  Al"),
            (2, "student_characters", "students", "24", "first_name", "Ann (A)"),
            (1, "staff_domain", "employees", "23", "email", "una@home.example"),
            (2, "staff_padding", "employees", "42", "email", " VAL@SCHOOL.EXAMPLE"),
            (1, "contact_padding", "family_contacts", "31", "first_name", " Kim"),
            (2, "empty_family", "families", "12", "family_name", "Elsewhere"),
            (1, "empty_class", "classes", "52", "class_name", "Art"),
        ]
    )


def test_email_collisions_are_scoped_to_school_and_counted_before_collect_list(
    spark, worked_dir
):
    collisions = find_address_collisions(Roster.read(spark, worked_dir))
    assert rows_of(collisions) == [(1, ANN_EMAIL.lower(), 2, "21,23", 1)]
    plan = executed_plan(collisions)
    assert plan.rindex("collect_list") < plan.index("Join")


def test_volunteer_shifts_and_buyers_without_shifts(spark, worked_dir):
    expected_shifts = [
        (1, " Kim@x", "Bake", None, None),
        *[(1, "al@x", "", None, None)] * 2,
    ]
    assert to_multiset(csv_sql_filter_project(spark, worked_dir)) == to_multiset(
        expected_shifts
    )
    assert sorted(rows_of(csv_sql_missing_volunteers(spark, worked_dir))) == [
        (1, "jo@x"),
        (2, "kim@x"),
    ]


def test_check_phones_omits_numbers_matching_no_numbering_plan(spark, tmp_path):
    valid_contact = TABLES["family_contacts"][0]
    short_phone_overrides = {
        "contact_id": "33",
        "source_pos": 2,
        "cell_phone": "+44 1234 5678",
        "home_phone": "6175550143",
    }
    contacts = [valid_contact, valid_contact | short_phone_overrides]
    data_dir = write_tables(
        tmp_path, schools=TABLES["schools"][:1], family_contacts=contacts
    )
    roster_feed_v21(spark, data_dir, str(tmp_path / "out"), check_phones=True)
    header, *users = read_csv_file(tmp_path / "out" / "1" / "users.csv")
    assert {user[0]: user[header.index("phone")] for user in users} == {
        "31": "+16175550142",
        "33": "",
    }
    assert read_notice_keys(spark, tmp_path / "out") == {(1, "phone_not_in_plan", "33")}


NONE_3, NONE_5, NONE_6 = ([None] * count for count in (3, 5, 6))
EXPECTED_FULL_RESULTS = {
    "convert_schools": [(1, "007", "First", 1, *NONE_3, "principal@school.example")],
    "convert_teachers": [
        (1, None, None, *["Tom.vonBaer@school.example"] * 2, None, "von Bär", "Tom"),
        (1, None, None, *["u@school.example"] * 2, *NONE_3),
    ],
    "convert_enrollments": [
        (1, None, "01", "NA"),
        (1, None, "01", "NA"),
        (1, None, "02", None),
    ],
    "convert_sections": [(1, "01", None, None, "Choir", *NONE_6, "Active")],
    "convert_students": [
        (
            1,
            "9",
            None,
            "MaryJo.ODay-Lee@student.school.example",
            *NONE_5,
            "Mary Jo",
            "O'Day Lee",
            None,
            None,
        ),
        (1, "8", None, None, *NONE_5, "Bo", *NONE_3),
    ],
    "convert_guardian_users": [
        (1, "k@x", "Kim van", "Lee", None, None),
        (1, "n@x", "", "Nan", None, None),
    ],
    "convert_guardian_links": [(1, "9", "k@x", "Parent"), (1, "9", "n@x", "Aide")],
    "v21_orgs": [(1, "1", "First", "school", None), (2, "2", None, "school", None)],
    "v21_roles": [
        (1, "21", "1", "student", *NONE_5),
        (1, "23", "1", "substitute", *NONE_5),
        (2, "24", "2", "student", *NONE_5),
    ],
    "v21_classes": [
        (1, "51", "1", " Choir", "This", "51", "51"),
        (1, "52", "1", "Art", "This", "52", "52"),
    ],
    "v21_courses": [
        (1, "51", "1", " Choir", "51", "This", "24039", None),
        (1, "52", "1", "Art", "52", "This", "24039", None),
    ],
    "v21_enrollments": [
        *((1, "51", student_id, "student") for student_id in ("21", "22", "23")),
        *[(1, "52", "21", "student"), (2, "52", "24", "student")],
        *[(1, "51", "41", "teacher"), (1, "52", "42", "teacher")],
    ],
    "family_contact_audit": [
        (family_id, finding, school_id, family_code, 0, 0)
        for family_id, school_id, family_code in (
            ("11", 1, "LEE0001"),
            ("12", 2, "RAY0001"),
        )
        for finding in ("no_email", "no_primary")
    ],
    "class_setup_audit": [
        ("52", "no_teacher_name", 1, "Art", 1),
        ("52", "no_room", 1, "Art", 1),
    ],
    "unmapped_values": [(1, "grade", "", 1), (2, "position", "teacher", 1)],
    "failed_lookups": [
        (1, "student_family", "23", "12", 1),
        (2, "student_family", "24", "10", 1),
        (1, "contact_family", "32", "99", 2),
        (1, "contact_family", "21", "99", 1),
        (2, "contact_family", "21", "10", 1),
        (2, "enrollment_class", "24", "52", 1),
        (1, "class_teacher", "52", "42", 1),
    ],
    "class_head_counts": [
        (1, "class", "51", 2, 2, 0, 2, 1),
        (1, "school", "", 2, 2, 0, 2, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_FULL_RESULTS)
def test_job_output_matches_expected_rows(spark, worked_dir, job):
    assert to_multiset(JOBS[job](spark, worked_dir)) == to_multiset(
        EXPECTED_FULL_RESULTS[job]
    )
