"""Site-specific configuration for each school operator."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Site:
    """Email domains and constants used in feeds and account plans."""

    staff_domain: str = "school.example"
    student_domain: str = "student.school.example"

    # Written to converted exports. The school number falls back to the owning school's id.
    principal_email: str = "principal@school.example"
    school_number: int | None = None

    # Feed values shared by all schools and courses.
    low_grade: str = "Prekindergarten"
    high_grade: str = "12"
    subject_code: str = "24039"
    subject_name: str = "Language"

    # Properties of every new student account.
    student_license: str = "STANDARDWOFFPACK_STUDENT"
    age_group: str = "Minor"
    usage_location: str = "US"

    @property
    def staff_suffix(self) -> str:
        return f"@{self.staff_domain}"

    @property
    def student_suffix(self) -> str:
        return f"@{self.student_domain}"

    @classmethod
    def from_toml(cls, path: str) -> Site:
        """Load settings from a TOML file keyed by field name. Omitted fields keep their defaults."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_SITE = Site()
