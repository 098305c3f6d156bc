"""Row filters that are not tied to one table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null.

    Unlike ``dropna``, this matches the filter Spark infers from join keys. Applying it up front
    keeps the plans of a table's consumers identical, so they reuse one scan and shuffle.
    """
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
