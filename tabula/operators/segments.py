"""Population segments: one table variant per caller-supplied row predicate."""

from __future__ import annotations

from collections.abc import Mapping

from tabula.spec import TableSpec

DEFAULT_SEGMENT = "default"

# Segments of the contract population: up to date and overdue. ``default`` is unfiltered.
CONTRACT_SEGMENTS = {
    "default": None,
    "em_dia": "days_past_due = 0",
    "em_atraso": "days_past_due > 0",
}


def segment_table_name(base: str, segment: str) -> str:
    return base if segment == DEFAULT_SEGMENT else f"{base}_{segment}"


def segment_spec(base: TableSpec, segment: str, predicate: str | None) -> TableSpec:
    """The base spec restricted to rows matching ``predicate`` (SQL), under its own name and location.

    The template is wrapped, not edited: the period parameters bind exactly as
    in the base template, and the filter sits above them, where the optimizer
    pushes it down into each source scan.
    """
    name = segment_table_name(base.table_name, segment)
    location = base.location.rsplit("/", 1)[0] + "/" + name
    query = base.select_query if predicate is None else f"SELECT * FROM ({base.select_query}) WHERE {predicate}"
    return base.with_(table_name=name, location=location, select_query=query)


def segment_specs(base: TableSpec, segments: Mapping[str, str | None] = CONTRACT_SEGMENTS) -> dict[str, TableSpec]:
    return {s: segment_spec(base, s, p) for s, p in segments.items()}
