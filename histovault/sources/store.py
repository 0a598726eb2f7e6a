"""Warehouse state as Parquet directories, one partition per load period.

Layout under a state root::

    <root>/<table>/load_year=<Y>/...                      period-partitioned tables
    <root>/<table>/load_year=<Y>/state=opened/...          history tables: rows opened in Y, open after it
    <root>/<table>/load_year=<Y>/state=closed/...          history tables: rows closed in Y, with their end
    <root>/completed_periods/load_year=<Y>/...             row counts of a finished period

A period writes only what it opened or closed.  The open set after period ``Y``
is every row opened up to ``Y`` less those closed since, matched on the key and
start of a version; a history table is that set and all rows closed up to ``Y``.
Nothing is overwritten while it is read, and every period can be redone from
the partitions before it.

History tables are bucketed by key: rows of a key are in files of the same number in
every partition.  So the open set is found, and joined with a period's batch, where its
rows lie; only the batch is shuffled, and not even that where the batch is bucketed by the
same key.  ``<root>/buckets=<N>`` keeps the number of buckets.

Nothing here deletes data other than a partition of the period being
(re)written, which a load made itself.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

PERIOD_COLUMN = "load_year"
STATE_COLUMN = "state"
CLOSED = "closed"
OPENED = "opened"
COMPLETED = "completed_periods"
BUCKETS = "buckets"


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for warehouse state, which all executors must reach.

    That is ``spark.checkpoint.dir`` or, where it is unset, a folder in the session's warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_state_root(spark: SparkSession, label: str = "state") -> str:
    """A fresh, unique state folder under the shared work folder."""
    return os.path.join(shared_work_dir(spark), f"histovault-{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to a fresh folder and read from there, for plans that need them repeatedly."""
    path = new_state_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of files or folders; those that don't exist have none."""
    found = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    systems = [path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) for path in found]
    return sum(fs.getContentSummary(path).getLength() for fs, path in zip(systems, found) if fs.exists(path))


def make_dir(spark: SparkSession, path: str) -> None:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def finished_writes(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers N of the folders ``name=N`` under ``path`` that were written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{name}=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


class StateStore:
    """Reads and writes the per-period state of warehouse tables under one root.

    ``schemas`` maps table names to their declared column lists; tables read
    with a declared schema skip inference, and a table with no rows yet reads
    as empty.  ``versions`` maps history tables to the columns that tell their
    versions apart: the key, then the start time.  A table whose rows never
    close has none.  ``keys`` maps further tables to the columns by which they are
    bucketed.  ``buckets`` is the number of buckets of a new root; an existing one keeps its own.

    Spark reads buckets through its catalog only, so the bucketed tables are entered there, as external
    tables named after the root.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str],
                 versions: dict[str, list[str]] | None = None, buckets: int = 8, keys: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root
        self.schemas = schemas
        self.versions = versions or {}
        self.keys = {**(keys or {}), **{table: version[:-1] for table, version in self.versions.items() if version}}
        known = [int(d.split("=")[1]) for d in list_dirs(spark, root) if d.startswith(BUCKETS + "=")]
        self.buckets = known[0] if known else buckets
        if not known:
            make_dir(spark, os.path.join(root, f"{BUCKETS}={buckets}"))

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def partition_path(self, table: str, year: int) -> str:
        return os.path.join(self.path(table), f"{PERIOD_COLUMN}={year}")

    def years_written(self, table: str) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path(table)):
            if name.startswith(PERIOD_COLUMN + "="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def has(self, table: str) -> bool:
        return bool(self.years_written(table))

    # -- writing -----------------------------------------------------------------------
    def write_partition(self, df: DataFrame, table: str, year: int) -> None:
        """Replace the period's partition of a period-partitioned table, also with no rows."""
        self._write(df.write, table, year)

    def write_history(self, changes: DataFrame, table: str, year: int) -> None:
        """Write the rows opened and closed in the period, told apart by their ``state`` column.

        The period's directory exists afterwards even when nothing changed.
        """
        self._write(changes.write.partitionBy(STATE_COLUMN), table, year)

    def _write(self, writer: DataFrameWriter, table: str, year: int) -> None:
        # Most of what is stored are hashes in hexadecimal digits, which only an entropy coder makes smaller.
        path, writer = self.partition_path(table, year), writer.mode("overwrite").option("compression", "zstd")
        if table not in self.keys:
            return writer.parquet(path)
        # Spark writes buckets only into tables; dropping an external one leaves its files.
        name = f"histovault_{uuid.uuid4().hex}"
        writer.bucketBy(self.buckets, *self.keys[table]).option("path", path).saveAsTable(name, format="parquet")
        self.spark.sql(f"DROP TABLE {name}")

    # -- reading -----------------------------------------------------------------------
    def _read(self, table: str, first: int | None = None, last: int | None = None) -> DataFrame:
        """Stored rows of a range of load years; partitions outside it are not even listed."""
        schema = f"{self.schemas[table]}, {PERIOD_COLUMN} int, {STATE_COLUMN} string"
        paths = [self.partition_path(table, y) for y in self.years_written(table)
                 if (first is None or y >= first) and (last is None or y <= last)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths)

    def partitions(self, table: str, first: int | None = None, last: int | None = None) -> DataFrame:
        """Rows of a period-partitioned table, optionally limited to a range of load years."""
        return self._read(table, first, last).drop(STATE_COLUMN)

    def partition(self, table: str, year: int) -> DataFrame:
        return self.partitions(table, year, year)

    def _added(self, table: str) -> Column:
        """Whether a stored row started in its partition's year; else it closes one that started earlier."""
        version = self.versions[table]
        if not version:
            return F.lit(True)
        return (F.col(STATE_COLUMN) == OPENED) | (F.year(version[-1]) >= F.col(PERIOD_COLUMN))

    def catalog_name(self, table: str) -> str:
        return f"histovault_{hashlib.md5(self.root.encode()).hexdigest()}_{table}"

    def _bucketed(self, table: str, last: int, first: int | None = None) -> DataFrame:
        """Stored rows of a bucketed table for a range of load years, read by bucket.

        Only partitions of these periods are looked up, as later ones may be written again meanwhile.
        """
        name, has_state = self.catalog_name(table), table in self.versions
        partitions = {PERIOD_COLUMN: "int", **({STATE_COLUMN: "string"} if has_state else {})}
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({self.schemas[table]}, {", ".join(f"{c} {t}" for c, t in partitions.items())})
            USING parquet PARTITIONED BY ({", ".join(partitions)})
            CLUSTERED BY ({", ".join(self.keys[table])}) INTO {self.buckets} BUCKETS LOCATION '{self.path(table)}'""")
        years = [y for y in self.years_written(table) if (first is None or y >= first) and y <= last]
        written = [f"{PERIOD_COLUMN} = {y}" for y in years]
        if has_state:
            written = [f"{PERIOD_COLUMN} = {y}, {STATE_COLUMN} = '{d.split('=')[1]}'" for y in years
                       for d in list_dirs(self.spark, self.partition_path(table, y)) if d.startswith(STATE_COLUMN + "=")]
        if written:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'PARTITION ({p})' for p in written)}")
        self.spark.catalog.refreshTable(name)  # a period written again has other files
        return self.spark.table(name).where(F.col(PERIOD_COLUMN).between(first if first is not None else min(years, default=last), last))

    def batch(self, table: str, year: int) -> DataFrame:
        """What a period wrote to a period-partitioned table, read by bucket where it has buckets."""
        rows = self._bucketed(table, year, year) if table in self.keys else self.partition(table, year)
        return rows.drop(PERIOD_COLUMN)

    def open_rows(self, table: str, year: int) -> DataFrame:
        """Open set of a history table after period ``year``."""
        version = self.versions[table]
        if table not in self.keys or not any(y <= year for y in self.years_written(table)):
            return self._read(table, last=year).where(F.col(STATE_COLUMN) == OPENED).drop(PERIOD_COLUMN, STATE_COLUMN)
        stored = self._bucketed(table, year)
        rows = stored.where(F.col(STATE_COLUMN) == OPENED).drop(PERIOD_COLUMN, STATE_COLUMN)
        if version:
            # Only the few versions that ended are hashed, and nothing is sorted.  Buckets join without a shuffle if
            # their keys are the only ones compared for equality, so the start is compared as a range.
            *keys, start = version
            ended = stored.where((F.col(STATE_COLUMN) == CLOSED) & ~self._added(table)).select(*[F.col(c).alias("_" + c) for c in version])
            same = reduce(Column.__and__, [F.col(c) == F.col("_" + c) for c in keys])
            rows = rows.join(ended.hint("shuffle_hash"), same & F.col(start).between(F.col("_" + start), F.col("_" + start)), "left_anti")
        return rows

    def closed_rows(self, table: str, last: int, first: int | None = None) -> DataFrame:
        rows = self._read(table, first, last).where(F.col(STATE_COLUMN) == CLOSED)
        return rows.drop(PERIOD_COLUMN, STATE_COLUMN)

    def started_rows(self, table: str, year: int) -> DataFrame:
        """Rows of a history table that period ``year`` added, open or closed again within it."""
        return self._read(table, year, year).where(self._added(table)).drop(PERIOD_COLUMN, STATE_COLUMN)

    def history(self, table: str, year: int) -> DataFrame:
        """All rows of a history table after period ``year``: closed up to it plus its open set."""
        opened = self.open_rows(table, year)
        return opened.unionByName(self.closed_rows(table, year)) if self.versions[table] else opened

    def changes(self, table: str, last: int, first: int | None = None) -> DataFrame:
        """What each period added to a table and closed in it, with ``load_year`` and ``change``.

        A ``closed`` row ends one that an earlier period left open, found by key and start.  Applied in
        order, the changes of a range of periods turn the table before it into the table after it.
        """
        added = self._added(table) if self.versions.get(table) else F.lit(True)
        return self._read(table, first, last).withColumn("change", F.when(added, "added").otherwise(CLOSED)).drop(STATE_COLUMN)

    def row_count(self, table: str, year: int) -> int:
        """Rows of a history table after period ``year``; each is counted where it was added."""
        return self._read(table, last=year).where(self._added(table)).count()

    # -- completion log ------------------------------------------------------------------
    def completed_years(self) -> list[int]:
        return self.years_written(COMPLETED)

    def mark_completed(self, year: int, counts: list[tuple[str, int]], tech_dt) -> None:
        rows = [(name, tech_dt, int(n)) for name, n in counts]
        df = self.spark.createDataFrame(rows, "table_name string, tech_dt timestamp_ntz, row_count bigint")
        df.coalesce(1).write.mode("overwrite").parquet(self.partition_path(COMPLETED, year))

    def completion_log(self) -> DataFrame:
        return self.partitions(COMPLETED).drop(PERIOD_COLUMN)
