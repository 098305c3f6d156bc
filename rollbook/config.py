"""Configuration for the report date and the school's business rules."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum

# Delivery modes as coded in ``dw_class.class_type``. They are powers of two, so a set of modes
# fits in a bitmask.
ONLINE = "1"
DUAL_TEACHER = "2"
IN_PERSON = "4"
MODES = (ONLINE, DUAL_TEACHER, IN_PERSON)
CLASSROOM_MODES = (DUAL_TEACHER, IN_PERSON)


class RefundBounds(StrEnum):
    """The range of lessons credited to a student who withdrew from a class in progress."""

    INCLUSIVE = "inclusive"
    """From the first purchased lesson up to and including the first refunded lesson."""

    EXCLUSIVE = "exclusive"
    """From the first purchased lesson up to the last lesson that was not refunded."""

    LITERAL = "literal"
    """The chained comparison ``end >= n >= start`` as evaluated by a permissive SQL engine.

    Useful only for reconciling with metrics that were computed that way.
    """


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by all reports.

    Attributes:
        as_of: Inclusive cutoff date. Status flags always use their current values.
        terms: Term codes of regular classes: spring, summer, autumn, winter and short courses.
        student_handouts: Handouts a student receives per lesson.
        staff_handouts: Handouts a teacher or tutor is credited with per lesson.
        lesson_hours: Lesson duration in hours.
        refund_bounds: How lessons are credited after a withdrawal.
    """

    as_of: date = date(2018, 1, 8)
    terms: tuple[str, ...] = ("1", "2", "3", "4", "5")
    student_handouts: int = 11
    staff_handouts: int = 23
    lesson_hours: float = 2.6
    refund_bounds: RefundBounds = RefundBounds.INCLUSIVE

    def __post_init__(self) -> None:
        if type(self.as_of) is not date:
            raise TypeError(
                f"as_of must be a date without a time of day, not {self.as_of!r}"
            )
        if self.lesson_hours <= 0:
            raise ValueError(f"lesson_hours must be positive, not {self.lesson_hours}")
        object.__setattr__(self, "refund_bounds", RefundBounds(self.refund_bounds))

    @property
    def lesson_minutes(self) -> int:
        """Lesson duration, rounded to the nearest minute."""
        return round(self.lesson_hours * 60)

    def on(self, as_of: date) -> ReportConfig:
        """Return a copy of this config with the given report date."""
        return replace(self, as_of=as_of)


DEFAULT_CONFIG = ReportConfig()
