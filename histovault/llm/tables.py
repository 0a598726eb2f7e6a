"""Reading corpus tables, and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many keys are sent to every task; beyond it both sides of a join are shuffled.
BROADCAST_KEYS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which all executors reach."""
    if spark.sparkContext.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table of keys for broadcasting if it has at most BROADCAST_KEYS rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_KEYS else df


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation and values that
    depend on the order of reading stay as they are.  The folder is the one that
    ``spark.checkpoint.dir`` names; where that is unset, the session's warehouse folder is used.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
