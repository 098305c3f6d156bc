"""Metrics derived from lesson counts and delivery modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, create_map, lit, struct, try_element_at

# Maps each delivery mode bitmask to its segment code.
SEGMENTS = {
    1: "2",  # online only
    2: "4",  # dual-teacher only
    3: "6",  # online and dual-teacher
    4: "1",  # in person only
    5: "3",  # online and in person
    6: "5",  # dual-teacher and in person
    7: "7",  # all three
}


def hours(lesson_count: Column, lesson_hours: float) -> Column:
    """Convert a lesson count to hours, rounded to two decimal places."""
    return F.round(lesson_count * float(lesson_hours), 2)


def mode_mask(mode_column: str = "class_type") -> Column:
    """Aggregate a group's delivery modes into a bitmask."""
    return bit_or(col(mode_column).try_cast("long"))


def mode_segment(mask: Column) -> Column:
    """Map a delivery mode bitmask to its segment code, or null if the mask is unknown."""
    segment_map = create_map(
        *(lit(part) for entry in SEGMENTS.items() for part in entry)
    )
    return try_element_at(segment_map, mask.try_cast("int"))


def min_struct(*fields: Column | str) -> Column:
    """Aggregate a group to its minimum struct of ``fields``, ordering nulls first.

    Unlike filtering on ``row_number``, this supports map-side partial aggregation and runs in the
    same pass as other aggregates.
    """
    return F.min(struct(*fields))
