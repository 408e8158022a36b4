"""The campus submission template: its two sheets, their headers and their target tables."""

from __future__ import annotations

from dataclasses import dataclass

from termhouse import tables
from termhouse.tables import TEXT_COLUMNS, Table

# The template's header for each Bronze column.
HEADERS = {
    "academic_year": "Academic Year",
    "semester": "Semester",
    "college_department": "College/Department",
    "program_course": "Program/Course",
    "major": "Major",
    "year_level": "Year Level",
    "gender": "Gender",
    "applicants": "Applicants",
    "accepted_applicants": "Accepted Applicants",
    "total_enrolled": "Total Enrolled",
    "new_students": "New Students",
    "transferees": "Transferees",
    "returnees": "Returnees",
    "graduates": "Graduates",
    "dropouts": "Dropouts",
    "shifters_out": "Shifters Out",
    "shifters_in": "Shifters In",
}

REQUIRED_TEXT_COLUMNS = (
    "academic_year",
    "semester",
    "college_department",
    "program_course",
    "year_level",
)


@dataclass(frozen=True)
class Sheet:
    """One sheet of the template. ``folder`` is the landing folder for its CSV exports."""

    name: str
    folder: str
    counts: tuple[str, ...]
    required: tuple[str, ...]
    bronze: Table
    withdrawals: Table
    silver: Table
    reports: Table
    live: Table
    live_changes: Table
    live_reports: Table

    @property
    def columns(self) -> tuple[str, ...]:
        return TEXT_COLUMNS + self.counts


ENROLLMENT = Sheet(
    name="Enrollment_Flow",
    folder="enrollment_flow",
    counts=tables.ENROLLMENT_COUNTS,
    required=(*REQUIRED_TEXT_COLUMNS, "total_enrolled"),
    bronze=tables.BRONZE_ENROLLMENT,
    withdrawals=tables.ENROLLMENT_WITHDRAWALS,
    silver=tables.SILVER_ENROLLMENT,
    reports=tables.ENROLLMENT_REPORTS,
    live=tables.LIVE_ENROLLMENT,
    live_changes=tables.LIVE_ENROLLMENT_CHANGES,
    live_reports=tables.LIVE_ENROLLMENT_REPORTS,
)
OUTCOMES = Sheet(
    name="Student_Outcomes",
    folder="student_outcomes",
    counts=tables.OUTCOME_COUNTS,
    required=REQUIRED_TEXT_COLUMNS,
    bronze=tables.BRONZE_OUTCOMES,
    withdrawals=tables.OUTCOME_WITHDRAWALS,
    silver=tables.SILVER_OUTCOMES,
    reports=tables.OUTCOME_REPORTS,
    live=tables.LIVE_OUTCOMES,
    live_changes=tables.LIVE_OUTCOME_CHANGES,
    live_reports=tables.LIVE_OUTCOME_REPORTS,
)
SHEETS = (ENROLLMENT, OUTCOMES)
