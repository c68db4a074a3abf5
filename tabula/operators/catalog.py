"""Catalog operations on real tables: create, infer, comment, repair, add partitions, drop.

Tables are external: a catalog entry plus files under a location with their own
lifetime. Dropping an external table leaves its files (and a later repair would
bring dropped partitions back), so :func:`drop_table` deletes the files first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tabula.operators.sinks import table_options
from tabula.session import created_in_this_run, made_in_this_run
from tabula.spec import TableSpec


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    escaped = (
        text.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("\n", "\\n")
        .replace("\r", "\\r")
        .replace("\t", "\\t")
    )
    return f"'{escaped}'"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def _norm(path: str) -> str:
    return path.rstrip("/")


def guard_location(location: str, other_locations: Iterable[str] = (), read_paths: Iterable[str] = ()) -> None:
    """Refuse to delete a file-system root, another table's parent, or a path being read."""
    loc = _norm(location)
    if not urlparse(loc).path.strip("/"):
        raise ValueError(f"refusing to delete a file-system root: {location!r}")
    for other in other_locations:
        o = _norm(other)
        if o != loc and o.startswith(loc + "/"):
            raise ValueError(f"refusing to delete {location!r}: it contains the table location {other!r}")
    for rp in read_paths:
        r = _norm(rp)
        if r == loc or r.startswith(loc + "/"):
            raise ValueError(f"refusing to delete {location!r}: the build reads {rp!r}")


def delete_location(spark: SparkSession, location: str) -> bool:
    """Delete every object under ``location`` (recursively). True if something existed.

    Only folders inside a sandbox created by this run are ever deleted; any
    other path (one that came from an argument, a setting or the data) is
    refused, so a rebuild can never remove files it did not write.
    """
    if not created_in_this_run(location):
        raise PermissionError(f"refusing to delete {location!r}: not a folder created by this run")
    fs, jpath = _fs(spark, location)
    if fs.exists(jpath):
        return bool(fs.delete(jpath, True))
    return False


def drop_table(spark: SparkSession, spec: TableSpec, *, other_locations: Iterable[str] = (),
               read_paths: Iterable[str] = ()) -> None:
    """Delete the table's files, then its catalog entry. A missing table is fine."""
    guard_location(spec.location, [*other_locations, *spec.nested_locations], read_paths)
    delete_location(spark, spec.location)
    spark.sql(f"DROP TABLE IF EXISTS {spec.qualified_name}")


def new_folder(location: str) -> str:
    """A name beside ``location`` that no other run uses."""
    fresh = f"{location.rstrip('/')}-{uuid.uuid4().hex[:10]}"
    made_in_this_run(fresh)
    return fresh


def free_location(spark: SparkSession, location: str) -> str:
    """``location`` if nothing lies there yet, else a new folder beside it.

    A rebuild writes there and then points the table at it, so it deletes no
    file that another run wrote and the old rows stay readable until the end.
    """
    fs, path = _fs(spark, location)
    if not fs.exists(path) or not fs.listStatus(path):
        return location
    return new_folder(location)


def _data_files(fs, path) -> list:
    """Files below a folder that readers see: no name on the way begins with ``_`` or ``.``."""
    out, found = [], fs.listFiles(path, True)
    skip = len(path.toUri().getPath().rstrip("/")) + 1
    while found.hasNext():
        file = found.next()
        if not any(part[:1] in "_." for part in file.getPath().toUri().getPath()[skip:].split("/")):
            out.append(file)
    return out


def data_files(spark: SparkSession, location: str) -> list[tuple[str, int]]:
    """Path and size of every data file below a folder."""
    fs, path = _fs(spark, location)
    return [(f.getPath().toString(), f.getLen()) for f in _data_files(fs, path)] if fs.exists(path) else []


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files below ``source``, a folder of this run, to the same places below ``target``.

    If one cannot be moved, those moved before it go back, so ``target`` gets all or none.
    """
    fs, start = _fs(spark, source)
    new_path, root = spark._jvm.org.apache.hadoop.fs.Path, start.toUri().getPath().rstrip("/")
    moved, made = [], set()
    make_dirs(spark, target)
    try:
        for file in _data_files(fs, start):
            old = file.getPath()
            new = new_path(target.rstrip("/") + old.toUri().getPath()[len(root):])
            if new.getParent().toString() not in made:
                fs.mkdirs(new.getParent())
                made.add(new.getParent().toString())
            if not fs.rename(old, new):
                raise OSError(f"cannot move {old} to {new}")
            moved.append((old, new))
    except Exception:
        for old, new in moved:
            fs.rename(new, old)
        raise
    delete_location(spark, source)


def current_location(spark: SparkSession, spec: TableSpec) -> str:
    """Where the registered table's files lie; the spec's location for a missing table."""
    if not spark.catalog.tableExists(spec.qualified_name):
        return spec.location
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified_name}").where("col_name = 'Location'").collect()
    return rows[-1]["data_type"] if rows else spec.location


def _stored_partitions(spark: SparkSession, spec: TableSpec, folder: str) -> dict[str, tuple[str, str]]:
    """Partition folders below ``folder``: their SQL clause and location by name (``anomes=202411``)."""
    fs, path = _fs(spark, folder)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "/".join(f"{c}=*" for c in spec.partition_cols)))
    out = {}
    for status in found or []:
        location = status.getPath().toString()
        parts = location.split("/")[-len(spec.partition_cols):]
        values = [unquote(part.split("=", 1)[1]) for part in parts]
        pairs = [f"`{c}` = {'null' if v == '__HIVE_DEFAULT_PARTITION__' else sql_string(v)}" for c, v in zip(spec.partition_cols, values)]
        out["/".join(parts)] = (f"PARTITION ({', '.join(pairs)})", location)
    return out


def point_partitions(spark: SparkSession, spec: TableSpec, folder: str) -> set[str]:
    """Make the table read the partitions written below ``folder`` from there, in place of older ones; their names."""
    stored = _stored_partitions(spark, spec, folder)
    for part, location in stored.values():
        spark.sql(f"ALTER TABLE {spec.qualified_name} ADD IF NOT EXISTS {part} LOCATION {sql_string(location)}")
        spark.sql(f"ALTER TABLE {spec.qualified_name} {part} SET LOCATION {sql_string(location)}")
    spark.catalog.refreshTable(spec.qualified_name)
    return set(stored)


def forget_partition(spark: SparkSession, spec: TableSpec, values: Mapping[str, str]) -> None:
    """Remove one partition from the catalog; its files stay."""
    part = ", ".join(f"`{k}` = {sql_string(v)}" for k, v in values.items())
    spark.sql(f"ALTER TABLE {spec.qualified_name} DROP IF EXISTS PARTITION ({part})")


def create_table(spark: SparkSession, spec: TableSpec, columns: StructType | None = None,
                 if_not_exists: bool = False) -> None:
    """Register an external table with declared columns, partitions, format and comments.

    Writes no rows. ``columns`` overrides the spec's data columns (used when
    they were inferred from files). Partition columns follow the data columns.
    """
    data = columns if columns is not None else spec.data_schema()
    if data is None:
        raise ValueError(f"{spec.table_name}: no declared columns")
    part = spec.partition_schema()
    part_names = {f.name.lower() for f in part.fields}
    fields: list[StructField] = [f for f in data.fields if f.name.lower() not in part_names] + list(part.fields)
    defs = []
    for f in fields:
        comment = spec.column_comments.get(f.name)
        d = f"`{f.name}` {f.dataType.simpleString()}"
        if comment is not None:
            d += f" COMMENT {sql_string(comment)}"
        defs.append(d)
    opts = table_options(spec.file_format, spec.compression)
    ddl = [
        f"CREATE TABLE {'IF NOT EXISTS ' if if_not_exists else ''}{spec.qualified_name} ({', '.join(defs)})",
        f"USING {spec.file_format}",
        "OPTIONS (" + ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in opts.items()) + ")",
    ]
    if spec.partition_cols:
        ddl.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_cols) + ")")
    ddl.append(f"LOCATION {sql_string(spec.location)}")
    if spec.description is not None:
        ddl.append(f"COMMENT {sql_string(spec.description)}")
    make_dirs(spark, spec.location)
    spark.sql("\n".join(ddl))


def repair_table(spark: SparkSession, spec: TableSpec) -> None:
    """Register partitions present in storage (adds only). Unpartitioned tables are skipped.

    Registered partitions keep their location, which a restart may have moved
    to another folder; some catalogs would set it back if they were added again.
    """
    if not spec.partition_cols:
        return
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {spec.qualified_name}").collect()}
    if not known:
        spark.catalog.recoverPartitions(spec.qualified_name)
        return
    new = [f"{part} LOCATION {sql_string(location)}"
           for name, (part, location) in _stored_partitions(spark, spec, spec.location).items() if name not in known]
    if new:
        spark.sql(f"ALTER TABLE {spec.qualified_name} ADD IF NOT EXISTS " + " ".join(new))
    spark.catalog.refreshTable(spec.qualified_name)


def partition_locations(spark: SparkSession, spec: TableSpec) -> list[tuple[dict[str, str], str]]:
    """Values and folder of every registered partition."""
    out = []
    for values in registered_partitions(spark, spec):
        part = ", ".join(f"`{k}` = {sql_string(v)}" for k, v in values.items())
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {spec.qualified_name} PARTITION ({part})").where("col_name = 'Location'").collect()
        out.append((values, rows[0]["data_type"]))
    return out


def add_partitions(spark: SparkSession, spec: TableSpec, values: Sequence[Mapping[str, str]]) -> None:
    """Register listed partitions without listing storage; registered ones are kept."""
    if not values:
        return
    specs = []
    for v in values:
        kv = ", ".join(f"`{k}` = {sql_string(str(x))}" for k, x in v.items())
        loc = spec.location + "/" + "/".join(f"{k}={x}" for k, x in v.items())
        specs.append(f"PARTITION ({kv}) LOCATION {sql_string(loc)}")
    spark.sql(f"ALTER TABLE {spec.qualified_name} ADD IF NOT EXISTS " + " ".join(specs))


def infer_columns(spark: SparkSession, spec: TableSpec, fallback: StructType | None = None) -> StructType:
    """Data columns inferred from the files under the location, all files merged.

    Conflicting types across files raise instead of being silently resolved.
    Partition directories are excluded: their types come from the spec, text
    by default, because ``anomes=202501`` would otherwise be inferred as int.
    """
    reader = spark.read.format(spec.file_format)
    if spec.file_format == "parquet":
        reader = reader.option("mergeSchema", "true")
    try:
        schema = reader.load(spec.location).schema
    except Exception as exc:
        if fallback is not None and "UNABLE_TO_INFER_SCHEMA" in str(exc):
            # An empty load leaves no data file; the query's own schema stands in.
            schema = fallback
        else:
            raise ValueError(f"{spec.table_name}: cannot infer columns from {spec.location}: {exc}") from exc
    part = {c.lower() for c in spec.partition_cols}
    return StructType([f for f in schema.fields if f.name.lower() not in part])


def infer_table(spark: SparkSession, spec: TableSpec, fallback: StructType | None = None) -> StructType:
    """Register a table over files already written, with inferred columns, then its partitions.

    ``fallback`` is used when no data file exists (every period loaded zero rows).
    """
    if spec.partition_cols and not spec.partition_types:
        spec = spec.with_(partition_types=", ".join(f"`{c}` string" for c in spec.partition_cols))
    columns = infer_columns(spark, spec, fallback)
    create_table(spark, spec, columns=columns)
    repair_table(spark, spec)
    return columns


def catalog_columns(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The table's columns as the catalog reports them: data columns, then partitions."""
    cols = spark.catalog.listColumns(spec.qualified_name)
    rows = [
        (i + 1, c.name, c.dataType.lower(), bool(c.isPartition), c.description)
        for i, c in enumerate(sorted(cols, key=lambda c: bool(c.isPartition)))
    ]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, is_partition boolean, comment string"
    )


def table_comment(spark: SparkSession, spec: TableSpec) -> str | None:
    return spark.catalog.getTable(spec.qualified_name).description


def registered_partitions(spark: SparkSession, spec: TableSpec) -> list[dict[str, str]]:
    """Partition values registered in the catalog (metadata, one row per partition)."""
    if not spec.partition_cols:
        return []
    out = []
    for r in spark.sql(f"SHOW PARTITIONS {spec.qualified_name}").collect():
        out.append(dict(kv.split("=", 1) for kv in r[0].split("/")))
    return out
