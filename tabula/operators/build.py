"""Build a period-partitioned table: check, delete, create, load every period, register, report.

The load of all periods is one Spark job: each period's bound template is a
branch of a union, and an ``Observation`` on each branch counts its rows in the
same pass. Periods are isolated from each other's failures: a template that
does not analyse fails only its period; if the single job fails at run time
(it then commits nothing), the periods are written one at a time so that only
the bad ones fail. Every build returns a load report, one row per period.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StructType

from tabula.operators import catalog
from tabula.functions.months import in_month
from tabula.operators.periods import bind_period, normalize_periods, query_id
from tabula.operators.sinks import LossyTextError, unload
from tabula.session import created_in_this_run, plain_path
from tabula.spec import TableSpec, check_spec

REPORT_SCHEMA = "table_name string, query_id string, state string, n_rows bigint, error string"

SUCCESS = "success"
FAIL = "fail"
SKIPPED = "skipped"

# Temporary views belong to the whole session, so builds take turns while theirs are in use.
_VIEWS = Lock()


@dataclass
class BuildResult:
    """Outcome of a build: the table's state and the per-period load report."""

    table_name: str
    state: str
    report: DataFrame


@dataclass
class _Load:
    period: dict[str, str]
    query_id: str
    frame: DataFrame | None = None
    state: str | None = None
    n_rows: int | None = None
    error: str | None = None


def report_frame(spark: SparkSession, table_name: str, loads: Sequence[_Load]) -> DataFrame:
    rows = [(table_name, ld.query_id, ld.state, ld.n_rows, ld.error) for ld in loads]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _message(exc: BaseException) -> str:
    """The whole error text without the JVM's stack trace."""
    return str(exc).split("\n\nJVM stacktrace:")[0].strip() or type(exc).__name__


_WHOLE = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
# Digits that the binary fractions hold exactly.
_FRACTIONS = {"float": 7, "double": 15}


def widens(source: DataType, target: DataType) -> bool:
    """True when every number of ``source`` fits ``target`` without loss."""
    a, b = source.simpleString(), target.simpleString()

    def digits(kind: DataType, name: str) -> tuple[int, int]:
        """Digits before and after the point."""
        return (kind.precision - kind.scale, kind.scale) if isinstance(kind, DecimalType) else (_WHOLE[name], 0)

    if a in _FRACTIONS:
        return b in _FRACTIONS and _FRACTIONS[a] <= _FRACTIONS[b]
    before, after = digits(source, a)
    if b in _FRACTIONS:
        return before + after <= _FRACTIONS[b]
    if b in _WHOLE:
        return after == 0 and (_WHOLE[a] <= _WHOLE[b] if a in _WHOLE else before < _WHOLE[b])
    return before <= digits(target, b)[0] and after <= digits(target, b)[1]


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, refusing missing, extra or incompatible ones.

    Numeric columns may widen; any other type change is refused here, before
    the build deletes anything, instead of failing the insert afterwards.
    """
    declared = spec.data_schema()
    part = spec.partition_schema() if spec.partition_cols else StructType([])
    if declared is None:
        return df
    part_names = {f.name.lower() for f in part.fields}
    wanted = [f for f in declared.fields if f.name.lower() not in part_names] + list(part.fields)
    have = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    cols = []
    for f in wanted:
        src = have.get(f.name.lower())
        if src is None:
            problems.append(f"missing column {f.name}")
            continue
        if src.dataType == f.dataType:
            cols.append(F.col(f"`{src.name}`").alias(f.name))
        elif isinstance(src.dataType, NumericType) and isinstance(f.dataType, NumericType) and widens(src.dataType, f.dataType):
            cols.append(F.col(f"`{src.name}`").cast(f.dataType).alias(f.name))
        else:
            problems.append(f"column {f.name} is {src.dataType.simpleString()}, declared {f.dataType.simpleString()}")
    extra = set(have) - {f.name.lower() for f in wanted}
    if extra:
        problems.append("undeclared columns " + ", ".join(sorted(extra)))
    if problems:
        raise ValueError(f"{spec.table_name}: query output does not match the declared schema: " + "; ".join(problems))
    return df.select(*cols)


def _bind_all(spark: SparkSession, spec: TableSpec, periods: list[dict[str, str]],
              params: Mapping[str, Any] | None, range_column: str | None = None,
              sources: Mapping[str, DataFrame] | None = None) -> list[_Load]:
    if sources:
        # A bound template keeps the frames it was analysed with, whatever the names mean later.
        with _VIEWS:
            for name, frame in sources.items():
                frame.createOrReplaceTempView(name)
            return _bind_all(spark, spec, periods, params, range_column)
    loads = []
    for p in periods:
        ld = _Load(period=p, query_id=query_id(spec.table_name, p))
        try:
            ld.frame = bind_period(spark, spec.select_query, p, params)
            if range_column is not None:
                # Same rows as the template's own month test, but as a date range on a column
                # the template passes through, which the optimizer pushes into the source scan.
                ld.frame = ld.frame.where(in_month(F.col(range_column), p["anomes"]))
        except Exception as exc:
            ld.state, ld.error = FAIL, _message(exc)
        loads.append(ld)
    return loads


def _write(spec: TableSpec, loads: list[_Load], target: str, conform_to_spec: bool) -> list[str]:
    """Write the analysed periods: one job, or one job per period after a run-time failure.

    A job can fail after some of its files are in place, so every further
    attempt has a folder of its own. Returns the folders that hold the rows of
    the successful periods and nothing else.
    """
    todo = [ld for ld in loads if ld.frame is not None and ld.state is None]
    if not todo:
        return []

    def prepared(ld: _Load) -> tuple[DataFrame, Observation]:
        obs = Observation()
        df = conform(ld.frame, spec) if conform_to_spec else ld.frame
        return df.observe(obs, F.count(F.lit(1)).alias("n")), obs

    def write(df: DataFrame, path: str) -> None:
        # No rebalance: each branch holds its own period's rows, and without a shuffle the
        # per-period observations run in the write stage, whose tasks count once even when
        # an executor is lost and work is redone.
        unload(df, path, spec.file_format, spec.compression, spec.partition_cols, mode="append", rebalance=False)

    branches = [prepared(ld) for ld in todo]
    try:
        write(reduce(DataFrame.unionByName, [b[0] for b in branches]), target)
        for ld, (_, obs) in zip(todo, branches):
            ld.state, ld.n_rows = SUCCESS, int(obs.get.get("n", 0))
        return [target]
    except Exception as exc:
        if len(todo) == 1 or isinstance(exc, LossyTextError):
            for ld in todo:
                ld.state, ld.error = FAIL, _message(exc)
            # Files with lost text stay for review where no table stands yet.
            return [target] if isinstance(exc, LossyTextError) else []
    folders = []
    for ld in todo:
        df, obs = prepared(ld)
        folder = catalog.new_folder(target)
        try:
            write(df, folder)
            ld.state, ld.n_rows = SUCCESS, int(obs.get.get("n", 0))
            folders.append(folder)
        except Exception as exc:
            ld.state, ld.error = FAIL, _message(exc)
    return folders


def build_table(
    spark: SparkSession,
    spec: TableSpec,
    periods: Iterable[Any] = (),
    *,
    params: Mapping[str, Any] | None = None,
    missing_sources: DataFrame | None = None,
    other_locations: Iterable[str] = (),
    read_paths: Iterable[str] = (),
    previous_report: DataFrame | None = None,
    period_range_column: str | None = None,
    sources: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Build ``spec`` for ``periods`` and return its state and load report.

    * ``overwrite``: load into a folder without files, then replace the catalog
      entry by a table over that folder, with the declared columns or with
      columns inferred from the files. Files of an earlier build go if this
      process wrote them. If no period loads, an existing table stays.
    * ``append``: create the table only if missing, load, register new
      partitions; nothing is deleted.
    * ``previous_report`` (a load report of an interrupted run): only periods
      neither successful nor skipped are loaded, into a new folder that their
      partitions then point to; the others are reported skipped. The periods'
      keys must be the partition columns.

    Any error on the way, also in the catalog, gives the state ``fail`` and a
    report; the build does not raise once its spec is accepted.

    ``sources`` maps names in the template to the frames they stand for; they
    become views of the session while the template is analysed.

    ``period_range_column`` names an output column (a date or timestamp passed
    through unchanged from a source) that the template already restricts to
    the period's month, for example with ``date_format(ts, 'yyyyMM') = :anomes``;
    restating that as a range lets the scan skip other months' data.

    Nothing is deleted unless the spec is valid, every period's template
    analyses and conforms to the declared columns, and ``missing_sources``
    (required source months that hold no rows) is empty.
    An unpartitioned table (no partition columns) is loaded once with no
    period; ``periods`` must then be empty.
    """
    plist = normalize_periods(periods) if spec.partition_cols else []
    check_spec(spec, [p.get("anomes") for p in plist if "anomes" in p] or None)
    if not spec.partition_cols and not plist:
        plist = [{}]

    resumed: set[str] = set()
    if previous_report is not None:
        done = previous_report.where(F.lower(F.trim("state")).isin(SUCCESS, SKIPPED)).select("query_id").distinct().collect()
        resumed = {r[0] for r in done}

    loads = _bind_all(spark, spec, [p for p in plist if query_id(spec.table_name, p) not in resumed], params,
                      period_range_column, sources)
    skipped = [_Load(period=p, query_id=query_id(spec.table_name, p), state=SKIPPED)
               for p in plist if query_id(spec.table_name, p) in resumed]

    def finish(all_loads: list[_Load]) -> BuildResult:
        order = {query_id(spec.table_name, p): i for i, p in enumerate(plist)}
        all_loads = sorted(all_loads, key=lambda ld: order.get(ld.query_id, 0))
        failed = any(ld.state == FAIL for ld in all_loads)
        return BuildResult(spec.table_name, FAIL if failed else SUCCESS, report_frame(spark, spec.table_name, all_loads))

    def stop_all(reason: str) -> BuildResult:
        for ld in loads:
            if ld.state is None:
                ld.state, ld.error = FAIL, reason
        return finish(loads + skipped)

    destructive = spec.write_mode == "overwrite" and previous_report is None
    if destructive and any(ld.state == FAIL for ld in loads):
        return stop_all("build stopped before deleting: another period's template failed")

    if missing_sources is not None:
        gaps = missing_sources.collect()  # at most one row per source and period
        if gaps:
            listed = ", ".join("/".join(str(v) for v in r) for r in gaps)
            return stop_all(f"sources not ready: {listed}")

    declared = spec.data_schema() is not None
    if declared:
        try:
            for ld in loads:
                if ld.frame is not None:
                    conform(ld.frame, spec)
        except ValueError as exc:
            return stop_all(_message(exc))

    if previous_report is not None and any(set(ld.period) != set(spec.partition_cols) for ld in loads):
        return stop_all("a restart needs periods whose keys are the partition columns")

    try:
        if destructive:
            _replace(spark, spec, loads, declared, other_locations, read_paths)
        else:
            _add(spark, spec, loads, declared, restart=previous_report is not None)
    except Exception as exc:
        for ld in loads:
            ld.state, ld.n_rows, ld.error = FAIL, None, ld.error or _message(exc)
    return finish(loads + skipped)


def _replace(spark: SparkSession, spec: TableSpec, loads: list[_Load], declared: bool,
             other_locations: Iterable[str], read_paths: Iterable[str]) -> None:
    """Load the periods into an empty folder and register the table over it.

    The old files go last, if this run made them. When no period loads, a table
    that exists stays as it is.
    """
    catalog.guard_location(spec.location, [*other_locations, *spec.nested_locations], read_paths)
    exists, old = spark.catalog.tableExists(spec.qualified_name), catalog.current_location(spark, spec)
    target = catalog.free_location(spark, spec.location)
    folders = _write(spec, loads, target, declared)
    if exists and not _any_loaded(loads):
        return
    if folders != [target]:
        target = catalog.new_folder(spec.location)
        for folder in folders:
            catalog.move_files(spark, folder, target)
    _switch(spark, spec.with_(location=target), loads, declared, old)


def _any_loaded(loads: list[_Load]) -> bool:
    return any(ld.state == SUCCESS for ld in loads)


def _switch(spark: SparkSession, spec: TableSpec, loads: list[_Load], declared: bool, old: str) -> None:
    """Register the table over its new files and delete those of the old one, if this run made them."""
    spark.sql(f"DROP TABLE IF EXISTS {spec.qualified_name}")
    if declared:
        catalog.create_table(spark, spec)
        catalog.repair_table(spark, spec)
    elif _any_loaded(loads):
        catalog.infer_table(spark, spec, fallback=next(ld.frame for ld in loads if ld.frame is not None).schema)
    if plain_path(old) != plain_path(spec.location) and created_in_this_run(old):
        catalog.delete_location(spark, old)


def _add(spark: SparkSession, spec: TableSpec, loads: list[_Load], declared: bool, restart: bool) -> None:
    """Load the periods next to what the table has; a restart replaces what they left unfinished."""
    spec = spec.with_(location=catalog.current_location(spark, spec))
    if declared:
        catalog.create_table(spark, spec, if_not_exists=True)
    known = declared or spark.catalog.tableExists(spec.qualified_name)
    folders = _write(spec, loads, catalog.new_folder(spec.location), declared)
    folders = folders if _any_loaded(loads) else []
    if not (restart and known):
        # Only complete loads reach the table's folder, so a failed one leaves no rows that count twice.
        for folder in folders:
            catalog.move_files(spark, folder, spec.location)
        if known:
            catalog.repair_table(spark, spec)
        elif _any_loaded(loads):
            catalog.infer_table(spark, spec, fallback=next(ld.frame for ld in loads if ld.frame is not None).schema)
        return
    # The interrupted run may have stopped before it registered its finished periods.
    catalog.repair_table(spark, spec)
    for ld in loads:
        catalog.forget_partition(spark, spec, ld.period)
    for folder in folders:
        catalog.point_partitions(spark, spec, folder)


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The finished table, read through the catalog."""
    return spark.table(spec.qualified_name)



def backfill(spark: SparkSession, spec: TableSpec, periods: Iterable[Any], *,
             params: Mapping[str, Any] | None = None) -> BuildResult:
    """Run the template once per period into ``spec.location`` with one write, no catalog.

    The result at the path is the bag union of all periods: no deduplication
    and no ordering across periods. Periods may have several keys; each gets
    the query id ``table/k=v/...``.
    """
    plist = normalize_periods(periods)
    check_spec(spec)
    loads = _bind_all(spark, spec, plist, params)
    folders = _write(spec, loads, catalog.new_folder(spec.location), conform_to_spec=False)
    for folder in folders if _any_loaded(loads) else []:
        catalog.move_files(spark, folder, spec.location)
    failed = any(ld.state == FAIL for ld in loads)
    return BuildResult(spec.table_name, FAIL if failed else SUCCESS, report_frame(spark, spec.table_name, loads))


def build_from_frame(spark: SparkSession, spec: TableSpec, frame: DataFrame, periods: Iterable[Any] = (), *,
                     other_locations: Iterable[str] = (), read_paths: Iterable[str] = ()) -> BuildResult:
    """Build ``spec``'s table from a DataFrame computed by code rather than a template.

    The frame is restricted to the periods (by its partition columns), checked
    against the declared columns before anything is deleted, and written in
    one job, so the pipeline that produces it runs once for all periods. The
    per-period row counts of the report are then read from the written table.
    """
    plist = normalize_periods(periods) if spec.partition_cols else [{}]
    check_spec(spec, [p.get("anomes") for p in plist if "anomes" in p] or None)
    loads = [_Load(period=p, query_id=query_id(spec.table_name, p)) for p in plist]

    def fail_all(reason: str) -> BuildResult:
        for ld in loads:
            ld.state, ld.error = FAIL, reason
        return BuildResult(spec.table_name, FAIL, report_frame(spark, spec.table_name, loads))

    df = frame
    if spec.partition_cols and plist != [{}]:
        keep = F.lit(False)
        for p in plist:
            match = F.lit(True)
            for k, v in p.items():
                match = match & (F.col(k) == F.lit(v))
            keep = keep | match
        df = df.where(keep)
    try:
        df = conform(df, spec)
    except ValueError as exc:
        return fail_all(_message(exc))

    try:
        old = catalog.current_location(spark, spec)
        if spec.write_mode == "overwrite":
            catalog.guard_location(spec.location, [*other_locations, *spec.nested_locations], read_paths)
            spec = spec.with_(location=catalog.free_location(spark, spec.location))
            unload(df, spec.location, spec.file_format, spec.compression, spec.partition_cols)
            _switch(spark, spec, loads, True, old)
        else:
            spec = spec.with_(location=old)
            folder = catalog.new_folder(old)
            unload(df, folder, spec.file_format, spec.compression, spec.partition_cols)
            catalog.move_files(spark, folder, old)
            catalog.create_table(spark, spec, if_not_exists=True)
            catalog.repair_table(spark, spec)
    except Exception as exc:
        return fail_all(_message(exc))

    keys = sorted({k for p in plist for k in p})
    counts: dict[tuple, int] = {}
    if keys:
        table = read_table(spark, spec)
        wanted = {tuple(p[k] for k in keys) for p in plist}
        for r in table.groupBy(*keys).count().collect():
            key = tuple(r[k] for k in keys)
            if key in wanted:
                counts[key] = r["count"]
    else:
        counts[()] = read_table(spark, spec).count()
    for ld in loads:
        ld.state, ld.n_rows = SUCCESS, counts.get(tuple(ld.period[k] for k in keys), 0)
    return BuildResult(spec.table_name, SUCCESS, report_frame(spark, spec.table_name, loads))


def replace_partitions(spark: SparkSession, spec: TableSpec, frame: DataFrame | None, periods: Iterable[Any]) -> DataFrame:
    """Replace single partitions of a registered table by the rows of ``frame`` and return the load report.

    The new rows are written to a folder of their own, to which the partitions
    then point one after the other: a reader finds each partition wholly old or
    wholly new, and the files of all other partitions stay as they are. A
    period without rows loses its partition. Replaced files stay until the
    table is rebuilt, for the readers that began before.
    """
    plist = normalize_periods(periods)
    if not plist:
        return report_frame(spark, spec.table_name, [])
    if any(set(p) != set(spec.partition_cols) for p in plist):
        raise ValueError("the keys of a period must be the partition columns")
    wanted = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(k) == v for k, v in p.items()]) for p in plist])
    folder = catalog.new_folder(catalog.current_location(spark, spec))
    unload(conform(frame.where(wanted), spec), folder, spec.file_format, spec.compression, spec.partition_cols)
    catalog.make_dirs(spark, folder)
    filled = catalog.point_partitions(spark, spec, folder)
    for p in plist:
        if "/".join(f"{c}={p[c]}" for c in spec.partition_cols) not in filled:
            catalog.forget_partition(spark, spec, p)
    counts = {tuple(r[c] for c in spec.partition_cols): r["count"]
              for r in read_table(spark, spec).where(wanted).groupBy(*spec.partition_cols).count().collect()}
    loads = [_Load(period=p, query_id=query_id(spec.table_name, p), state=SUCCESS,
                   n_rows=counts.get(tuple(p[c] for c in spec.partition_cols), 0)) for p in plist]
    return report_frame(spark, spec.table_name, loads)
