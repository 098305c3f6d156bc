"""Cleaning and formatting of names, ids and labels for the reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nullif, regexp_replace, translate

# Added at data entry to disambiguate names: ASCII digits, commas, half- and full-width parentheses.
_NAME_ANNOTATION_CHARS = "0-9,()（）"
_WHITE_SPACE = " \t\n\r\u3000"


def clean_name(name: Column | str) -> Column:
    """Strip annotation characters from a name for display, keeping text inside parentheses."""
    return regexp_replace(name, f"[{_NAME_ANNOTATION_CHARS}]", "")


def name_key(name: Column | str) -> Column:
    """Build a match key by stripping annotation characters and whitespace and lowercasing A-Z."""
    stripped = regexp_replace(name, f"[{_NAME_ANNOTATION_CHARS}{_WHITE_SPACE}]", "")
    return translate(stripped, ascii_uppercase, ascii_lowercase)


def normalise_name(name: Column | str) -> Column:
    """Return the lowercased letters before any opening parenthesis, or null if there are none."""
    return nullif(lower(regexp_replace(name, r"(?s)[(（].*|\P{L}", "")), lit(""))


def report_id(local_id: Column | str) -> Column:
    """Build a person's report id by concatenating ``city_id`` and their branch-local id.

    There is no separator, so ids of different people can collide. Never use it as a join key.
    """
    return concat("city_id", local_id)


def percent_label(rank: Column, population: Column) -> Column:
    """Format the share of ``population`` below ``rank``, e.g. ``66.67%``, ``12.5%`` or ``-50.0%``.

    Casting to decimal avoids ``-0.0`` and scientific notation in the output.
    """
    percent = ((1 - rank / population) * 100).cast("decimal(24, 2)")
    return concat(regexp_replace(percent.cast("string"), "0$", ""), lit("%"))
