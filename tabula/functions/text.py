"""Text normalisation used by the web and registry jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_event_name(col: Column) -> Column:
    """Trimmed, lower case, spaces replaced by underscores."""
    return F.replace(F.lower(F.trim(col)), F.lit(" "), F.lit("_"))


def strip_trailing_slashes(col: Column) -> Column:
    return F.regexp_replace(col, "/+$", "")


def page_without_query(col: Column) -> Column:
    """Page path up to, not including, the first ``?``."""
    return F.substring_index(col, "?", 1)


def normalize_state(col: Column) -> Column:
    """Two-letter state code, trimmed and upper case; null unless exactly ``[A-Z]{2}``."""
    s = F.upper(F.trim(col))
    return F.when(s.rlike(r"^[A-Z]{2}\z"), s)
