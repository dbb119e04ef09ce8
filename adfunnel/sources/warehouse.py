"""The warehouse catalog: layered databases of day-partitioned Parquet tables.

Three layers hold the tables: ``funnel_raw`` (the raw log), ``funnel_detail``
(detail) and ``funnel_mart`` (marts).  Tables are declared once with explicit
locations under a warehouse root, so any session pointed at the same root
(and the same optional database prefix) reads and writes them by name.

A day is replaced in two steps.  Its rows are first written to a new folder under the
table, which no reader looks at.  Only when they are complete does the day's partition
switch to that folder.  A run that dies at any point leaves each day as it was or as it
should be, and a job may read the days that it replaces.  A small log beside the
folders tells which one holds each day, for sessions whose catalog starts empty.
Replaced folders stay for readers that still use them; :func:`superseded_folders`
lists them for the storage's own clean-up.

* :func:`publish_days` replaces the named days, and clears those without rows;
* :func:`overwrite_partitions` replaces exactly the days present in the new
  rows and keeps every other day;
* :func:`replace_day` replaces one named day;
* :func:`append_partitions` adds rows, so a rerun duplicates them.

Columns are always matched by name, never by position.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adfunnel.schemas import DAY, LAYERS, TABLES, table_columns, table_ddl

# Under a table's location: one folder for each write, and the log of which day lies in which.
_FOLDERS, _LOG = ".days", ".days/log"
# ``folder`` is NULL for a cleared day; ``inputs`` names what a day was computed from, if known.
_LOG_SCHEMA = f"{DAY} string, folder string, at bigint, inputs string"
# Makes Spark remove a query's shuffle files when it ends, not when the driver next collects garbage.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Warehouse:
    """Names and locations of the warehouse tables under one root.

    ``prefix`` is prepended to every database name, so several independent
    warehouses (for example one per test) can share a session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, name: str) -> str:
        """Qualified name of ``layer.table`` or of a bare table name from the layout.

        An already qualified name of this warehouse is returned unchanged.
        """
        if "." in name:
            layer, short = name.split(".", 1)
            if layer not in LAYERS and self.prefix and layer[len(self.prefix):] in LAYERS:
                layer = layer[len(self.prefix):]
        else:
            matches = [key for key in TABLES if key.split(".", 1)[1] == name]
            if len(matches) != 1:
                raise KeyError(f"unknown warehouse table {name!r}")
            layer, short = matches[0].split(".", 1)
        return f"{self.database(layer)}.{short}"

    def location(self, layer: str, short: str | None = None) -> str:
        base = f"{self.root}/{self.database(layer)}.db"
        return base if short is None else f"{base}/{short}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.table(self.table(name))


def create_warehouse(spark: SparkSession, root: str, prefix: str = "", recover: bool = True) -> Warehouse:
    """Declare the three layers and every day-partitioned table of the layout.

    Idempotent: existing databases and tables are kept.  With ``recover``, tables that
    the catalog doesn't know yet get the day partitions already present on storage
    (skip it only for a root known to be new and empty).
    """
    wh = Warehouse(spark, root, prefix)
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database(layer)} LOCATION '{wh.location(layer)}'")
    declared = []
    for name in TABLES:
        layer, short = name.split(".", 1)
        if spark.catalog.tableExists(wh.table(name)):
            continue
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.table(name)} ({table_ddl(name)}) "
            f"USING parquet PARTITIONED BY ({DAY}) LOCATION '{wh.location(layer, short)}'"
        )
        declared.append(name)
    if recover and declared:
        published = _published(spark, [f"{wh.root}/{wh.prefix}*.db/*/{_LOG}"])
        found = {}
        for row in published.collect() if published else []:
            found.setdefault(row["location"].rpartition("/")[2], {})[row[DAY]] = row["folder"]
        for name in declared:
            layer, short = name.split(".", 1)
            _recover_partitions(spark, wh.table(name))
            _switch_days(spark, wh.table(name), wh.location(layer, short), found.get(short, {}))
    return wh


def _recover_partitions(spark: SparkSession, table: str) -> None:
    """Register day folders already on storage; a table with no folder yet has none."""
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as exc:
        if "does not exist" not in str(exc) and "FileNotFound" not in str(exc):
            raise


def describe_warehouse(wh: Warehouse) -> DataFrame:
    """One row per declared table: layer, table, column count and stored day partitions."""
    rows = []
    for name in TABLES:
        layer, short = name.split(".", 1)
        days = wh.spark.sql(f"SHOW PARTITIONS {wh.table(name)}").count()
        rows.append((layer, short, wh.table(name), len(table_columns(name)), days, wh.location(layer, short)))
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, qualified_name string, column_count int, "
        "partition_count bigint, location string"
    )


def scan_table(
    spark: SparkSession,
    table: str,
    days: Iterable[str] | None = None,
    where: Column | str | None = None,
    exprs: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table whole, filtered to ``days`` and ``where``, then projected by ``exprs``.

    The day filter prunes partitions; ``where`` is pushed to the Parquet scan.
    """
    df = spark.read.table(table)
    if days is not None:
        df = df.where(F.col(DAY).isin(list(days)))
    if where is not None:
        df = df.where(where)
    return df.selectExpr(*exprs) if exprs else df


def _location(spark: SparkSession, table: str) -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return about["data_type"].rstrip("/")


def _published(spark: SparkSession, logs: list[str]) -> DataFrame | None:
    """The latest log entry of each table location and day; None where nothing was published yet."""
    try:
        entries = spark.read.schema(_LOG_SCHEMA).json(logs)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    location = F.substring_index("_metadata.file_path", f"/{_LOG}/", 1).alias("location")
    latest = F.max_by(F.struct("folder", "at", "inputs"), "at").alias("entry")
    return entries.groupBy(location, DAY).agg(latest).select("location", DAY, "entry.*")


def _write_log(spark: SparkSession, location: str, folders: Mapping[str, str | None], inputs: Mapping[str, str]) -> None:
    at = time.time_ns()
    days = F.map_from_arrays(F.array(*map(F.lit, folders)), F.array(*map(F.lit, folders.values())).cast("array<string>"))
    sources = F.create_map(*[F.lit(text) for pair in inputs.items() for text in pair]) if inputs else F.lit(None).cast("map<string,string>")
    entries = spark.range(0, 1, 1, 1).select(F.explode(days).alias(DAY, "folder"), F.lit(at).alias("at"), sources.alias("inputs"))
    entries.withColumn("inputs", F.col("inputs")[F.col(DAY)]).write.mode("append").json(f"{location}/{_LOG}")


def _switch_days(spark: SparkSession, table: str, location: str, folders: Mapping[str, str | None]) -> None:
    """Point each day's partition to its new folder, one day in one step; remove days that have none."""
    known = set(stored_days(spark, table))
    new, gone = [], []
    for day, folder in folders.items():
        partition = f"PARTITION ({DAY} = '{_day_literal(day)}')"
        place = f"LOCATION '{location}/{_FOLDERS}/{folder}/{DAY}={day}'"
        if folder and day in known:
            spark.sql(f"ALTER TABLE {table} {partition} SET {place}")
        elif folder:
            new.append(f"{partition} {place}")
        elif day in known:
            gone.append(partition)
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(gone)}")


def _by_name(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    fields = spark.read.table(table).schema.fields
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows for {table} lack columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files, so a job of many writes needs disk for one at a time."""
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)


def _write_folder(rows: DataFrame, location: str) -> tuple[str, set[str]]:
    """Write rows to a new folder under ``location``; return its name and the days it holds."""
    folder = uuid.uuid4().hex
    path = f"{location}/{_FOLDERS}/{folder}"
    with _shuffles_removed(rows.sparkSession):
        rows.write.partitionBy(DAY).parquet(path, compression="zstd")
    files = rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
    return folder, {re.search(f"/{DAY}=([^/]*)/", file)[1] for file in files}


def publish_days(
    df: DataFrame, table: str, days: Iterable[str] | None = None, rebalance: bool = True,
    cluster_by: Sequence[str] = (), inputs: Mapping[str, str] | None = None,
) -> list[str]:
    """Replace ``days`` of ``table`` with the rows of ``df``, and clear those without rows.

    Without ``days``, the days present in ``df`` are replaced.  A row of another day, or
    of none, fails the write, which then leaves the table as it was.  ``rebalance`` lets
    AQE size the write tasks per day, so a day is written as a few well-filled files
    however the rows were partitioned upstream.  ``cluster_by`` sorts each write task's
    rows by these columns (after the day), so Parquet row-group statistics let later
    filters on them skip most of a day's data.  ``inputs`` is kept in the log for each
    day; see :func:`day_states`.  Returns the days that were cleared.
    """
    spark = df.sparkSession
    days = None if days is None else sorted(set(days))
    day = F.col(DAY)
    known = day.isNotNull() if days is None else day.isin(days)
    problem = F.lit(f"{table}: a row's day isn't among those to replace: ")
    stray = F.raise_error(F.concat(problem, F.coalesce(day, F.lit("NULL"))))
    rows = _by_name(spark, df, table).withColumn(DAY, F.when(known, day).otherwise(stray))
    if rebalance:
        rows = rows.hint("rebalance", DAY)
    if cluster_by:
        rows = rows.sortWithinPartitions(DAY, *cluster_by)
    location = _location(spark, table)
    folder, found = _write_folder(rows, location)
    folders = {d: folder if d in found else None for d in (days or sorted(found))}
    _publish(spark, table, location, folders, inputs or {})
    return [d for d, f in folders.items() if f is None]


def _publish(spark: SparkSession, table: str, location: str, folders: Mapping[str, str | None], inputs: Mapping[str, str]) -> None:
    if folders:
        for day in folders:
            _day_literal(day)
        _write_log(spark, location, folders, inputs)
        _switch_days(spark, table, location, folders)


def overwrite_partitions(df: DataFrame, table: str, rebalance: bool = True, cluster_by: Sequence[str] = ()) -> None:
    """Replace the days present in ``df`` and keep all other days of ``table``; see :func:`publish_days`."""
    publish_days(df, table, None, rebalance, cluster_by)


def replace_day(df: DataFrame, table: str, day: str) -> None:
    """Replace one day of ``table`` with ``df``'s rows; an empty ``df`` clears the day.

    Rows of another day, or of none, raise an error and change nothing.
    """
    publish_days(df, table, [_day_literal(day)])


def day_states(wh: Warehouse) -> dict[str, dict[str, tuple[str, str | None]]]:
    """For each table, by its name without the layer: a mark for each day that every write changes, and its ``inputs``."""
    published = _published(wh.spark, [f"{wh.root}/{wh.prefix}*.db/*/{_LOG}"])
    states: dict[str, dict[str, tuple[str, str | None]]] = {}
    for row in published.collect() if published else []:
        states.setdefault(row["location"].rpartition("/")[2], {})[row[DAY]] = (f"{row['folder']}-{row['at']}", row["inputs"])
    return states


def superseded_folders(spark: SparkSession, table: str) -> DataFrame:
    """Folders of replaced and cleared days of ``table``, which only readers that started before still need."""
    location = _location(spark, table)
    current = _published(spark, [f"{location}/{_LOG}"])
    if current is None:
        return spark.createDataFrame([], "path string")
    entries = spark.read.schema(_LOG_SCHEMA).json(f"{location}/{_LOG}").where("folder is not null").select(DAY, "folder").distinct()
    return entries.join(current, [DAY, "folder"], "left_anti").select(
        F.concat(F.lit(f"{location}/{_FOLDERS}/"), "folder", F.lit(f"/{DAY}="), DAY).alias("path")
    )


def stored_days(spark: SparkSession, table: str) -> list[str]:
    """The day partitions ``table`` holds, in order, read from the catalog."""
    names = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted(name.split("=", 1)[1] for name in names if name.startswith(f"{DAY}="))


def clear_days(spark: SparkSession, table: str, days: Iterable[str]) -> None:
    """Remove the given days of ``table``, where it has them."""
    stored = set(stored_days(spark, table))
    _publish(spark, table, _location(spark, table), {day: None for day in days if day in stored}, {})


def append_partitions(df: DataFrame, table: str) -> None:
    """Append rows to their days; running twice stores them twice.

    The rows are written once to a new folder.  Days that the table lacks switch to it;
    for the others the written rows are copied to the day's own folder.
    """
    spark = df.sparkSession
    location = _location(spark, table)
    rows = _by_name(spark, df, table).where(F.col(DAY).isNotNull())
    folder, found = _write_folder(rows, location)
    known = found & set(stored_days(spark, table))
    if known:
        written = spark.read.schema(rows.schema).parquet(f"{location}/{_FOLDERS}/{folder}")
        written.where(F.col(DAY).isin(sorted(known))).select(*rows.columns).write.insertInto(table, overwrite=False)
    published = _published(spark, [f"{location}/{_LOG}"]) if known else None
    places = {row[DAY]: row["folder"] for row in published.collect()} if published else {}
    if again := {day: places[day] for day in known if places.get(day)}:
        _write_log(spark, location, again, {})
    _publish(spark, table, location, {day: folder for day in sorted(found - known)}, {})


def snapshot_table(
    df: DataFrame,
    table: str,
    mode: str = "overwrite",
    files: int | None = None,
    path: str | None = None,
    counted: Observation | None = None,
) -> None:
    """Create, replace or append to an unpartitioned table with ``df``'s schema.

    ``files`` fixes the number of output files; by default AQE sizes them.
    ``path`` stores the table at an explicit location.  ``counted`` receives the number of
    ``rows`` written; it counts in the tasks that write, whose repetitions Spark leaves out.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
    rows = df.repartition(files) if files else df.hint("rebalance")
    if counted is not None:
        rows = rows.observe(counted, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def _day_literal(day: str) -> str:
    if not (isinstance(day, str) and len(day) == 8 and day.isdigit()):
        raise ValueError(f"a day must be yyyyMMdd text, got {day!r}")
    return day
