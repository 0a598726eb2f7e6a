"""Keep a fact store current from a staging feed read as a stream.

Each micro-batch is stamped with its event-time period and appended under
its batch id.  Writing by batch id makes a replayed batch (after a failure
between the write and the checkpoint commit) overwrite its own output, so a
restart neither loses nor repeats rows.  A row arriving a year late still lands
in its event-time period and can change which row of its key is live.

Compaction folds the batches received so far into one file set per load year,
duplicate flags included.  Readers work out flags only for years that later
batches touch.  Layout under a store's root::

    rows/batch_id=<N>/load_year=<Y>/         rows as they came
    compacted/version=<V>/load_year=<Y>/     rows of a year with their flags
    manifests/version=<V>/                   which version holds each year, and the last batch folded

A manifest counts once it is written to the end, so a reader sees a compaction
wholly or not at all.  Batches and versions that the latest manifest doesn't
need stay where they are, for readers that began before it.
"""

from __future__ import annotations

import os
from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from histovault.functions.periods import Period
from histovault.operators.ods import assign_period, flag_duplicates
from histovault.plans.schemas import TABLE_DDL
from histovault.plans.store_model import FACT_COLUMNS, FACT_STORES
from histovault.sources.staging import staging_schema
from histovault.sources.store import PERIOD_COLUMN, finished_writes, list_dirs

BATCH_COLUMN = "batch_id"
VERSION_COLUMN = "version"
#: Rows in a compacted file, about.
FILE_ROWS = 5_000_000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _rows_path(root: str) -> str:
    return os.path.join(root, "rows")


def staged_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The staging files at ``source``, a folder or a single file, as a stream."""
    reader = spark.readStream.schema(staging_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        return reader.parquet(source)
    parent, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def start_store_stream(spark: SparkSession, source: str, store: str, root: str, periods: list[Period],
                       checkpoint: str | None = None, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream from staging files at ``source`` into the store kept under ``root``."""
    fs = FACT_STORES[store]
    stream = staged_stream(spark, source, fs.staging, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        df = batch
        for old, new in fs.rename.items():
            df = df.withColumnRenamed(old, new)
        df = assign_period(df, fs.event_time(), periods)
        cols = [c for c in FACT_COLUMNS[store] if c != "del_ind"]
        out = df.select(*cols, F.year("tech_dt").alias("load_year"))
        path = os.path.join(_rows_path(root), f"{BATCH_COLUMN}={batch_id}")
        out.write.mode("overwrite").partitionBy("load_year").parquet(path)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint or os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class StoredStream:
    """What a reader of a streamed store needs: the compacted years and the batches since."""

    def __init__(self, spark: SparkSession, store: str, root: str):
        self.spark, self.store, self.root = spark, store, root
        self.manifest = max(finished_writes(spark, self._path("manifests"), VERSION_COLUMN), default=0)
        self.folded_through, self.years = -1, {}
        if self.manifest:
            rows = spark.read.parquet(self._path("manifests", f"{VERSION_COLUMN}={self.manifest}")).collect()  # one a year
            self.folded_through, self.years = rows[0]["folded_through"], {r[PERIOD_COLUMN]: r[VERSION_COLUMN] for r in rows}
        self.batches = [b for b in finished_writes(spark, _rows_path(root), BATCH_COLUMN) if b > self.folded_through]
        self.touched = {int(d.split("=")[1]) for b in self.batches
                        for d in list_dirs(spark, os.path.join(_rows_path(root), f"{BATCH_COLUMN}={b}")) if d.startswith(PERIOD_COLUMN)}

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _read(self, base: str, paths: list[str], partition: str) -> DataFrame:
        schema = f"{TABLE_DDL[self.store]}, {partition} bigint, {PERIOD_COLUMN} int"
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, file string").drop(partition)
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        return rows.withColumn("file", F.col("_metadata.file_path")).drop(partition)

    def files(self) -> tuple[DataFrame, DataFrame]:
        """Stored rows with ``load_year`` and ``file``: of compacted years, and of the batches since."""
        base = self._path("compacted")
        paths = [os.path.join(base, f"{VERSION_COLUMN}={v}", f"{PERIOD_COLUMN}={y}") for y, v in sorted(self.years.items())]
        batches = [os.path.join(_rows_path(self.root), f"{BATCH_COLUMN}={b}") for b in self.batches]
        return self._read(base, paths, VERSION_COLUMN), self._read(_rows_path(self.root), batches, BATCH_COLUMN)

    def rows(self) -> tuple[DataFrame, DataFrame]:
        """Rows with their flags: of the years without new batches, and of those with some."""
        compacted, new = self.files()
        touched = F.col(PERIOD_COLUMN).isin(*self.touched) if self.touched else F.lit(False)
        fs, columns = FACT_STORES[self.store], FACT_COLUMNS[self.store]
        mixed = compacted.where(touched).unionByName(new).select(*[c for c in columns if c != "del_ind"])
        return compacted.where(~touched).select(*columns), flag_duplicates(mixed, fs.keys, fs.order()).select(*columns)


def stream_store(spark: SparkSession, store: str, root: str) -> DataFrame:
    """The store kept by a stream: all rows received so far with current duplicate flags."""
    settled, changed = StoredStream(spark, store, root).rows()
    return settled.unionByName(changed)


def files_by_year(spark: SparkSession, store: str, root: str) -> DataFrame:
    """How many data files a reader of each load year needs."""
    return reduce(DataFrame.unionByName, StoredStream(spark, store, root).files()).groupBy(PERIOD_COLUMN).agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("row_count"))


def file_number(pieces: dict[int, int], keys: list[str]) -> Column:
    """The file of a row, where each load year has so many; numbered through, so that a task writes only one."""
    first = dict(zip(pieces, accumulate(pieces.values(), initial=0)))
    first_of, number_of = (F.create_map(*[F.lit(x) for pair in by_year.items() for x in pair])[F.col(PERIOD_COLUMN)] for by_year in (first, pieces))
    return (first_of + F.pmod(F.xxhash64(*keys), number_of)).cast("int")


def compact_store(spark: SparkSession, store: str, root: str) -> None:
    """Fold the batches since the last compaction into one file set for each load year they touch.

    No row or flag changes.  Other years keep their files; without new batches nothing is written.
    The stream may go on meanwhile: it only adds batches, which the next compaction folds.
    """
    stored = StoredStream(spark, store, root)
    if not stored.touched:
        return
    # One row a year: no more files than there were, and none much larger than FILE_ROWS.
    pieces = {r[PERIOD_COLUMN]: min(r["files"], ceil(r["row_count"] / FILE_ROWS)) for r in files_by_year(spark, store, root).collect()}
    version = stored.manifest + 1
    _, changed = stored.rows()
    changed = changed.withColumn(PERIOD_COLUMN, F.year("tech_dt"))
    (changed.repartitionById(sum(pieces.values()), file_number(pieces, FACT_STORES[store].keys)).write.mode("overwrite")
     .partitionBy(PERIOD_COLUMN).parquet(os.path.join(root, "compacted", f"{VERSION_COLUMN}={version}")))
    years = {**stored.years, **dict.fromkeys(stored.touched, version)}
    manifest = spark.createDataFrame([(max(stored.batches), y, v) for y, v in sorted(years.items())],
                                     f"folded_through bigint, {PERIOD_COLUMN} int, {VERSION_COLUMN} bigint")
    manifest.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "manifests", f"{VERSION_COLUMN}={version}"))


def compact_and_report(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Compact the streamed stores kept under ``roots``; rows, flags and files of every load year."""
    reports = []
    for store, root in roots.items():
        before = files_by_year(spark, store, root).select(PERIOD_COLUMN, F.col("files").alias("files_before")).collect()  # one a year
        compact_store(spark, store, root)
        after = files_by_year(spark, store, root).select(PERIOD_COLUMN, F.col("files").alias("files_after"))
        rows = stream_store(spark, store, root).groupBy("tech_dt", F.year("tech_dt").alias(PERIOD_COLUMN)).agg(
            F.count("*").alias("row_count"), F.sum("del_ind").alias("flagged"))
        counted = rows.join(spark.createDataFrame(before, f"{PERIOD_COLUMN} int, files_before bigint"), PERIOD_COLUMN).join(after, PERIOD_COLUMN)
        reports.append(counted.select(F.lit(store).alias("table_name"), "tech_dt", "row_count", "flagged", "files_before", "files_after"))
    return reduce(DataFrame.unionByName, reports)


def run_store_stream(spark: SparkSession, folder: str, store: str, root: str, periods: list[Period],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a staging table as a stream until it is drained, then return the store it keeps."""
    fs = FACT_STORES[store]
    source = os.path.join(folder, f"{fs.staging}.parquet")
    q = start_store_stream(spark, source, store, root, periods, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return stream_store(spark, store, root)


def traffic_stream_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream usage records into the traffic store and return it once the feed is drained."""
    from histovault.plans.yearly_load import LoadOptions
    from histovault.sources.store import new_state_root

    return run_store_stream(spark, folder, "ods_traffic", new_state_root(spark, "traffic-stream"),
                            LoadOptions().periods)


def payment_stream_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payments into the payment store and return it once the feed is drained."""
    from histovault.plans.yearly_load import LoadOptions
    from histovault.sources.store import new_state_root

    return run_store_stream(spark, folder, "ods_payment", new_state_root(spark, "payment-stream"),
                            LoadOptions().periods)
