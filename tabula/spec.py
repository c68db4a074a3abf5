"""Table specification: everything a build needs to know about one table.

A spec is the row of a table registry turned into arguments. The writer's rules
are checked in :func:`check_spec` before anything is deleted or written.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Row
from pyspark.sql.types import StructType

# Accepted storage formats, compression codecs and write modes.
FORMATS = ("parquet", "csv", "json")
CODECS = ("snappy", "gzip", "bzip2")
MODES = ("overwrite", "append")

_YYYYMM = re.compile(r"^[0-9]{4}(0[1-9]|1[0-2])$")


@dataclass(frozen=True)
class TableSpec:
    """A table to build.

    ``columns`` is a Spark DDL list of the data columns (``None`` means infer
    from the written files); ``partition_types`` is the DDL of the partition
    columns, whose names are ``partition_cols``. ``compression`` ``None`` means
    uncompressed. ``column_comments`` maps column names to descriptions.
    ``catalog`` names the catalog of the database, the session's current one if
    ``None``. ``nested_locations`` are other tables' locations below this one;
    with any, the table is neither replaced nor dropped.
    """

    table_name: str
    database: str
    location: str
    select_query: str | None = None
    columns: str | None = None
    partition_cols: tuple[str, ...] = ()
    partition_types: str | None = None
    file_format: str = "parquet"
    compression: str | None = "snappy"
    write_mode: str = "overwrite"
    description: str | None = None
    column_comments: Mapping[str, str | None] = field(default_factory=dict)
    table_id: str | None = None
    depends_on: tuple[str, ...] = ()
    catalog: str | None = None
    nested_locations: tuple[str, ...] = ()

    @property
    def qualified_name(self) -> str:
        parts = (self.catalog, self.database, self.table_name)
        return ".".join(f"`{p}`" for p in parts if p is not None)

    def partition_schema(self) -> StructType:
        if not self.partition_cols:
            return StructType([])
        if not self.partition_types or not self.partition_types.strip():
            raise ValueError(f"{self.table_name}: partition columns without types")
        return StructType.fromDDL(self.partition_types)

    def data_schema(self) -> StructType | None:
        return StructType.fromDDL(self.columns) if self.columns else None

    def with_(self, **changes) -> TableSpec:
        return replace(self, **changes)


def spec_from_row(row: Row | Mapping, *, database: str | None = None, location: str | None = None,
                  columns: str | None = None, column_comments: Mapping[str, str | None] | None = None) -> TableSpec:
    """Spec from a registry row (``table_specs`` layout); database and location may be rebased."""
    r = row.asDict() if isinstance(row, Row) else dict(row)
    loc = location if location is not None else r["location"]
    return TableSpec(
        table_name=r["table_name"],
        database=database or r["database_name"],
        location=loc.rstrip("/"),
        select_query=r.get("select_query"),
        columns=columns,
        partition_cols=tuple(r.get("partition_cols") or ()),
        partition_types=r.get("partition_types"),
        file_format=r.get("file_format"),
        compression=r.get("compression"),
        write_mode=r.get("write_mode"),
        description=r.get("description"),
        column_comments=dict(column_comments or {}),
        table_id=r.get("table_id"),
        depends_on=tuple(r.get("depends_on") or ()),
    )


def spec_problems(spec: TableSpec, periods: list[str] | None = None) -> list[str]:
    """Reason codes that make a spec unbuildable (sorted, distinct).

    The same codes as the registry-wide check in :mod:`tabula.plans.registry`,
    except ``nested_location``, which needs the whole registry.
    """
    out = set()
    if spec.file_format not in FORMATS:
        out.add("bad_format")
    if spec.compression is not None and spec.compression not in CODECS:
        out.add("bad_compression")
    if spec.write_mode not in MODES:
        out.add("bad_mode")
    if spec.partition_cols and (spec.partition_types is None or not spec.partition_types.strip()):
        out.add("untyped_partitions")
    if spec.file_format == "parquet" and spec.compression == "bzip2":
        out.add("parquet_bzip2")
    if periods is not None:
        if len(set(periods)) != len(periods):
            out.add("repeated_period")
        if any(not isinstance(p, str) or not _YYYYMM.fullmatch(p) for p in periods):
            out.add("bad_period")
    return sorted(out)


def check_spec(spec: TableSpec, periods: list[str] | None = None) -> None:
    """Raise ``ValueError`` naming every broken rule."""
    problems = spec_problems(spec, periods)
    if problems:
        raise ValueError(f"{spec.table_name}: invalid table spec: {', '.join(problems)}")
