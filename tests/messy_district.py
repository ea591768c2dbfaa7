"""Synthetic test data for a small district in which nearly every value is an edge case.

All people, addresses and malformed strings are fictional. IDs come from a narrow range, so they collide across
person types and reference other schools. The data is skewed: one school holds half of all rows, and one family
and one student account for a large share of their tables.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count

from rollbook.functions.codes import GRADE_CODES, KNOWN_RELATIONS
from rollbook.functions.forms import FORM_QUESTIONS
from rollbook.plans.exams.scores import FINAL_HEADINGS
from rollbook.plans.exports.merging import ORDER_COLUMNS, PAYMENT_COLUMNS
from rollbook.plans.feeds import conversion
from rollbook.sources.entities import CHILD_ENTITIES, ROOT_ENTITIES

SCHOOLS = [1, 1, 1, 1, 2, 2, 3, 9]
FIRST_NAMES = [
    "Ann",
    "Ann",
    "ann",
    "Anne",
    " Ann\t",
    "Mary  Jo",
    "D'Arcy",
    '"Bo"',
    "Jörg",
    "仁𠃣",
    "Al (Ali)",
    "\xa0",
    "",
    None,
]
LAST_NAMES = [
    *[
        "Lee",
        "Lee",
        "LEE",
        "Lee\x1f",
        "Müller",
        "Özil",
        "van der Berg",
        "Freiin von Berg zu Tal",
        "Graf zu Stein",
    ],
    *[
        "De La Cruz",
        "Tran Nguyen",
        "O'Neil Smith",
        "Hyde Park",
        "Ray - Kim",
        "Doe, Jr.",
        "Two\nLines",
        " ",
        "",
        None,
    ],
]
EMAILS = [
    *[
        "ann@post.example",
        "Ann@Post.example ",
        "kim@school.example",
        " kim@school.example\xa0",
        "kim@School.example",
    ],
    *["a@school.example@school.example", "no address", " ", "", None],
]
PHONES = [
    "(617) 555-0142",
    "617-555-0142",
    "+1 617.555.0143",
    "+49 30 23125 001",
    "555-0100",
    "ask",
    " ",
    "",
    None,
]
DATES = [
    "2015-03-04",
    "2015-3-4",
    "2016-02-29",
    "2015-02-29",
    "0000-01-01",
    "0099-1-2",
    " 2015-03-04",
    "2015",
    "",
    None,
]
CLASS_NAMES = [
    "Choir",
    "DSD II 1. Jahr",
    "3/4 Jahr",
    "Beginner's Class",
    'The "Quill", Club ',
    "",
    None,
]
STREETS = [
    "12TH MAIN ST.",
    "12th Main St.",
    "12th Main Str.",
    "o'neil-ray rd #2",
    " Mühle 𠃣 ",
    ",",
    "",
    None,
]
CODES = ["LEE1000", "LEE1000", "KIM1009", " ZZ1099", "ÿz9", None]
GRADES = [*GRADE_CODES, "1st ", "Adult", "", None, None]
RELATIONS = [*KNOWN_RELATIONS, "Mother", " Aunt", "mother", None]
AMOUNTS = ["10", "10.5", "24.50", "24.5", "-3.25", "1.234", "1,000", " 5", "NA", ""]
START = datetime(2025, 9, 1, tzinfo=UTC)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    table_names = [name for name in vars(_TableGenerator) if not name.startswith("_")]
    return {name: getattr(generator, name)() for name in table_names}


class _TableGenerator:
    """Seeded test data generator. Each public method returns the rows for the table of the same name."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._serial = count(1)

    def _id(self, upper_bound: int) -> str:
        return str(
            self._pick(
                [
                    1,
                    self._random.randrange(upper_bound),
                    self._random.randrange(upper_bound),
                ]
            )
        )

    def _some(self, factory, max_size: int) -> list | None:
        size = self._random.randrange(-1, max_size + 1)
        return None if size < 0 else [factory() for _ in range(size)]

    def _ids(self, upper_bound: int) -> list | None:
        return self._some(lambda: self._maybe(self._id(upper_bound)), 5)

    def _maybe(self, value):
        return None if self._random.random() < 0.1 else value

    def _row(self, **choices: list) -> dict:
        return {column: self._pick(values) for column, values in choices.items()}

    def _owned(self, record_id: int, **choices: list) -> dict:
        return {
            "school_id": 1 if record_id == 1 else self._pick(SCHOOLS),
            **self._row(**choices),
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return self._random.sample(rows + rows[::6], len(rows) + len(rows[::6]))

    def schools(self) -> list[dict]:
        def make_year(is_current: str | None) -> dict:
            return self._row(
                is_current=[is_current],
                year_name=["2025-2026", "2024", None],
                q1_start=DATES,
                q3_start=DATES[:4],
                end_date=DATES,
            )

        years_by_school = {
            1: [make_year("0"), None, make_year("1"), make_year("1")],
            2: [make_year("1")],
            3: [make_year(None)],
            4: [make_year("1")],
            5: [],
            6: None,
        }
        return [
            {
                "school_id": school_id,
                "school_name": self._maybe(f" School, {school_id}"),
                "school_years": years,
            }
            for school_id, years in years_by_school.items()
        ]

    def families(self) -> list[dict]:
        return [
            self._owned(
                family_id,
                family_code=CODES + [f"F{family_id:06}"] * 4,
                family_name=[
                    "Lee, Ann & Kim",
                    "Lee, Anne & Kim",
                    "LEE,  Ann & Kim ",
                    "Özil",
                    " ",
                    None,
                ],
                address=STREETS,
                address2=STREETS,
                city=["boston", " NEW  TOWN", None],
                state_name=[" massachusetts, USA", "New Hampshire", "ri ", "", None],
                zip=["02134-1234", " 02134", "", None],
            )
            | {
                "family_id": str(family_id),
                "source_pos": family_id * 37 % 61,
                "student_ids": self._ids(130),
            }
            for family_id in range(1, 60)
        ]

    def family_contacts(self) -> list[dict]:
        rows = [
            self._owned(
                0,
                first_name=FIRST_NAMES,
                last_name=LAST_NAMES,
                email=EMAILS,
                relation=RELATIONS,
                primary_parent=[1, 1, 0, 2, None],
                cell_phone=PHONES,
                work_phone=PHONES,
                home_phone=PHONES,
            )
            | {
                "contact_id": self._id(400),
                "family_id": self._id(65),
                "source_pos": position,
            }
            for position in range(0, 1200, 3)
        ]
        return self._with_copies(rows)

    def students(self) -> list[dict]:
        codes = [code and f"{code}-1" for code in CODES] + ["ÿz9", "F000001-2", ""]
        questions = [question for question, _ in FORM_QUESTIONS.values()]

        def make_custom_field() -> dict | None:
            return self._maybe(
                self._row(
                    field_name=[*questions, None],
                    field_value=["Y", " None", "nuts", "", None],
                )
            )

        return [
            self._owned(
                student_id,
                first_name=FIRST_NAMES,
                last_name=LAST_NAMES,
                student_code=codes,
            )
            | {
                "student_id": str(student_id),
                "family_id": self._maybe(self._id(65)),
                "details": self._maybe(
                    self._row(
                        first_name=FIRST_NAMES,
                        last_name=LAST_NAMES[:4] * 4 + LAST_NAMES,
                        grade=GRADES,
                        dob=DATES[:2] * 3 + DATES,
                        email=EMAILS,
                        code=codes,
                    )
                ),
                "custom_fields": self._some(make_custom_field, 5),
            }
            for student_id in range(1, 120)
        ]

    def employees(self) -> list[dict]:
        staff = [
            self._owned(
                employee_id,
                first_name=FIRST_NAMES,
                last_name=LAST_NAMES,
                email=EMAILS,
                job_position=[
                    "Teacher",
                    "Teacher",
                    "Substitute",
                    " Teacher",
                    "teacher",
                    "Cook",
                    None,
                ],
                is_active=[1, 1, 1, 1, 0, 2, None],
                is_current=[1, 1, 1, 0, None],
                manager_id=[
                    "1",
                    str(employee_id - 1),
                    str(employee_id + 1),
                    str(employee_id + 2),
                    None,
                ],
            )
            | {"employee_id": str(employee_id)}
            for employee_id in range(2, 70)
        ]
        managers = [
            (1, "1", "1"),
            (2, "80", "80"),
            (2, "81", "81"),
            (4, "82", "82"),
            (1, "83", "84"),
            (1, "84", "83"),
        ]
        return staff + [
            {
                "school_id": school_id,
                "employee_id": employee_id,
                "manager_id": manager_id,
                "first_name": "Pat",
                "last_name": "Head ",
            }
            for school_id, employee_id, manager_id in managers
        ]

    def classes(self) -> list[dict]:
        return [
            self._owned(
                class_id,
                class_name=CLASS_NAMES,
                section_label=["A", " ", "", None],
                primary_staff_id=["1", "1", self._id(70), self._id(70), "0", "", None],
                primary_teacher=[" Ann  Marie\xa0Lee", "Lee", "\t", "", None],
                term_length=["First", "Second", "Full Year", "first", "", None],
                facility=[{"room": "Room 1 "}, {"room": " "}, {"room": None}, None],
            )
            | {"class_id": str(class_id), "directory_ids": self._ids(130)}
            for class_id in range(1, 50)
        ]

    def student_classes(self) -> list[dict]:
        rows = [
            self._owned(0, class_name=CLASS_NAMES)
            | {
                "student_id": self._id(130),
                "class_id": self._id(55),
                "source_pos": position,
            }
            for position in range(500)
        ]
        return self._with_copies(rows)

    def directory_users(self) -> list[dict]:
        return [
            {
                "school_id": school_id,
                "user_principal_name": f"{name}@{domain}",
                "account_enabled": self._pick([True, False, None]),
            }
            for school_id in (1, 2, 5)
            for name in ("ann.lee", "Ann.Lee", "jörg.lee", " anne.lee", "gone.away")
            for domain in (
                "student.school.example",
                "Student.School.Example",
                "school.example",
                "student.school.example.org",
            )
        ]

    def directory_groups(self) -> list[dict]:
        names = [
            "New Students",
            "new students",
            "Exp0824_Choir",
            "Exp0824xChoir",
            " Exp0824_",
            "exp0824_",
            None,
        ]
        groups = [(school_id, name) for school_id in (1, 1, 2) for name in names] + [
            (3, name) for name in names[1:]
        ]
        return [
            {"group_id": f"g{90 - index}", "school_id": school_id, "display_name": name}
            for index, (school_id, name) in enumerate(groups)
        ]

    def api_replies(self) -> list[dict]:
        responses = []
        for school_id, pull_id in [
            (1, 1),
            (1, 2),
            (1, 3),
            (1, 4),
            (2, 1),
            (2, 2),
            (3, 7),
            (9, 1),
        ]:
            batch = []
            for root in ROOT_ENTITIES:
                ids = [
                    str(number) for number in self._random.choices(range(1, 12), k=10)
                ]
                batch += self._attempts(
                    school_id,
                    pull_id,
                    root,
                    None,
                    [self._record(root, record_id) for record_id in [*ids, None]],
                )
                for child in CHILD_ENTITIES.get(root, []):
                    for parent_id in sorted({*ids, "77"}):
                        batch += self._attempts(
                            school_id,
                            pull_id,
                            child,
                            parent_id,
                            self._child_records(child),
                        )
            responses += (
                batch[: len(batch) // 2] if pull_id == 4 or school_id == 9 else batch
            )
        for entity in ["student_details", "student_classes"] * 150:
            attempts = self._attempts(
                self._pick(SCHOOLS),
                None,
                entity,
                self._maybe(self._id(40)),
                self._child_records(entity),
            )
            responses.append(self._pick(attempts))
        return self._with_copies(responses)

    def _child_records(self, entity: str) -> list[dict] | None:
        if entity in (
            "family_contacts",
            "family_students",
            "student_classes",
            "class_students",
        ):
            return self._some(
                lambda: self._record(entity, self._maybe(self._id(30))), 3
            )
        return self._maybe([self._record(entity, None)])

    def _record(self, entity: str, record_id: str | None) -> dict:
        flags = [1, 1, "1", 0, None]
        names = {"FirstName": FIRST_NAMES, "LastName": LAST_NAMES}
        fields = {
            "years": {"Current": flags},
            "employees": names
            | {
                "Email1": EMAILS,
                "Position": ["Teacher", "Substitute", "Cook"],
                "Active": flags,
                "Current": flags,
            },
            "family_contacts": names
            | {
                "Email": EMAILS,
                "CellPhone": PHONES,
                "HomePhone": PHONES,
                "PrimaryParent": flags,
            },
            "student_details": names
            | {"Grade": ["1st", "1st", "2nd", "", None], "Code": CODES},
            "class_details": {"Facility": [{"Name": "A/1"}, {}, "", None]},
            "student_custom_fields": {
                "Local": [
                    {"General": [{"Name": "Allergies", "Value": True}, [7]]},
                    {"General": []},
                ]
            },
        }
        record = {
            "ID": record_id and self._pick([record_id, int(record_id)])
        } | self._row(**fields.get(entity, {"Name": CLASS_NAMES}))
        if entity == "families":
            record["Code"] = CODES[int(record_id or 0) % 5]
        return {
            key: value
            for key, value in record.items()
            if value is not None or self._pick([True, False])
        }

    def _attempts(
        self,
        school_id: int,
        pull_id: int | None,
        entity: str,
        parent_id: str | None,
        records: list | None,
    ) -> list[dict]:
        """Return a valid response and occasionally a failed or malformed one, timestamped in either order."""
        payload = (
            records[0]
            if records and len(records) == 1
            else records and records + self._pick([[], [], [5, None, "{}"]])
        )
        text = json.dumps(
            {"Period": payload} if entity == "classes" else payload
        ).replace("/", "\\/")
        valid_response = (
            (204, self._pick(["", None, '{"ID": "5"}']))
            if records is None
            else (200, text)
        )
        invalid_responses = [
            (200, text[:-1]),
            (200, text + "]"),
            (200, '"text"'),
            (200, "{'ID': 1}"),
            (200, None),
            (None, text),
            (500, text),
        ]
        invalid_responses.append(
            (200, "\\\\u00e4 \\u00E4 \\u005cu0041 \\ud83d\\ude00 \\u00")
        )
        return [
            {
                "reply_id": next(self._serial) * 7919 % 100_003,
                "school_id": school_id,
                "pull_id": pull_id,
                "entity": entity,
                "parent_id": parent_id,
                "fetched_at": START
                + timedelta(minutes=20 * self._random.randrange(12)),
                "http_status": status,
                "body": body,
            }
            for status, body in [
                valid_response,
                *self._random.sample(invalid_responses, self._pick([0, 0, 1])),
            ]
        ]

    def export_files(self) -> list[dict]:
        layouts = {
            "schools": [*conversion.SCHOOL_COLUMNS, "Principal_email"],
            "teachers": conversion.TEACHER_COLUMNS,
            "sections": conversion.SECTION_COLUMNS,
            "enrollments": conversion.ENROLLMENT_COLUMNS,
            "students": [
                *conversion.STUDENT_COLUMNS,
                *conversion.CONTACT_COLUMNS,
                "Contact_relationship",
            ],
            "Orders": ORDER_COLUMNS,
            "Payments": PAYMENT_COLUMNS,
            "Volunteer_Signups": [
                "Parent Email",
                "Task Name",
                "Shift Date",
                "Shift Hours",
                "Confirmed",
            ],
        }
        suffixes = [
            "_11-12-2025-225308.csv",
            "_01-02-2026-000000.csv",
            "_02-30-2026-120000.csv",
            "_old.csv",
            ".csv.bak",
        ]
        file_contents = {
            (school_id, f"drop/{school_id}/{kind}{suffix}"): self._csv_text(columns)
            for school_id in (1, 2, 3)
            for kind, columns in layouts.items()
            for suffix in suffixes[: 7 - 2 * school_id]
            if (school_id, kind) != (3, "sections")
        }
        file_contents |= {
            (4, f"drop/4/{kind}.csv"): self._pick(
                ["", None, "\ufeff\r\n", "School_id\n"]
            )
            for kind in layouts
        }
        file_contents |= {
            (1, "drop/1/2025_rooms.csv"): "Room,Seats,Area\n+01,18,1.5\n-2,NA,3\n",
            (1, "drop/1/Teachers.csv"): "a\n1\n",
        }
        return [
            {
                "file_path": path,
                "school_id": school_id,
                "landed_at": START,
                "file_text": text,
            }
            for (school_id, path), text in file_contents.items()
        ]

    def _csv_text(self, columns: list[str]) -> str:
        def pick_value(column: str) -> str | None:
            pools = {
                "first": FIRST_NAMES[:3] * 3 + FIRST_NAMES,
                "last": LAST_NAMES[:2] * 6 + LAST_NAMES,
                "contact_name": ["Ann Marie  Lee", " Ann Marie  Lee", "Lee", " ", None],
                "email": EMAILS,
                "relation": RELATIONS,
                "amount": AMOUNTS,
                "hours": ["2", "1.5", "a while", ""],
                "confirmed": ["Yes", "yes", "No", ""],
                "order number": [*"123456789", "10", "NA", ""],
            }
            matching_pools = (
                pool for keyword, pool in pools.items() if keyword in column.lower()
            )
            return self._pick(
                next(
                    matching_pools,
                    ["007", "007", "x\r\ny", ' a, "b"', "NULL", "N/A", ""],
                )
            )

        header = self._random.sample(
            [*columns, "Export Flag"], len(columns) + self._pick([0, 1, 1])
        )
        records = self._with_copies(
            [[pick_value(column) for column in header] for _ in range(18)]
        )
        records[3:3] = [[], ["too few"], ["too many"] * 30, records[0]]
        buffer = io.StringIO()
        quoting = self._pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=self._pick(["\n", "\r\n"]), quoting=quoting
        ).writerows([header, *records])
        return self._pick(["", "\ufeff", "\n"]) + buffer.getvalue()

    def exam_reports(self) -> list[dict]:
        pages = [
            (
                kind,
                self._pick([".html"] * 9 + [".htm"]),
                self._pick([self._page(kind)] * 12 + ["<p>Signed out", "", None]),
            )
            for kind in ["raw", "final"] * 20
        ]
        return [
            self._owned(0)
            | {
                "file_path": f"exams/{index}{suffix}",
                "report_kind": kind,
                "saved_at": START,
                "html": page,
            }
            for index, (kind, suffix, page) in enumerate(pages)
        ]

    def _page(self, kind: str) -> str:
        points = ["66", "66", "71", "0", "1000", "withheld", ""]
        fractions = ["42/50", "42 /50", "42", "1/2/3", ""]
        columns = {
            "Student": [
                "Lee, Ann",
                "<b>Lee</b>,&nbsp; ann",
                "Doe, Jr., Jo",
                "M&uuml;ller, J&#246;rg",
                "Lee",
                "",
            ],
            "Points<br>Total": points,
            "2026 Level 2 Reading": fractions,
            "Exam 2026 Level 3 Listening": fractions,
            "Reading and Listening": fractions,
            "Minutes": ["50"],
        }
        if kind == "final":
            columns = dict.fromkeys(FINAL_HEADINGS.values(), points)
            columns |= {
                "First Name": ["Ann", "J&ouml;rg", "Anne", ""],
                "Last Name": ["Lee", "Müller"],
                "Level": ["2", "2", "3", ""],
            }
        headings = self._random.sample(
            list(columns), len(columns) - self._pick([0, 0, 0, 1])
        )
        cell_tags = ["<td>"] * 12 + [
            "<TD title='a > b'>",
            "<td colspan=2>",
            '<td rowspan="3">',
        ]
        body = "".join(
            "<tr>"
            + "".join(
                self._pick(cell_tags) + self._pick(columns[heading])
                for heading in headings[: self._pick([9, 9, 9, 2])]
            )
            for _ in range(10)
        )
        title_row = "<tr><th colspan=9>Scores</tr>" if kind == "raw" else ""
        header_cells = "".join(f"<th>{heading}</th>" for heading in headings)
        scores_table = (
            f"<table><thead>{title_row}<tr>{header_cells}</thead>{body}</table>"
        )
        layout_tables = "<table><tr><td>Menu</table>" * (6 if kind == "raw" else 1)
        ignored_markup = "<!-- <table> --><script>'<table>'</script>"
        return f"{ignored_markup}{layout_tables}<table><tr><td>Before {scores_table} after</td></tr></table>"
