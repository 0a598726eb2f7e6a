"""The five staging feeds, read with declared schemas (never inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = "src_name string, load_dttm timestamp_ntz"

# Declared schemas of the staging feeds, by table name.
STAGING_SCHEMAS: dict[str, str] = {
    "stg_payment": (
        "user_id bigint, pay_doc_type string, pay_doc_num bigint, account string, phone string, "
        "billing_period string, pay_date timestamp_ntz, sum decimal(18,2), " + _COMMON
    ),
    "stg_billing": (
        "user_id bigint, billing_period string, service string, tariff string, sum decimal(18,2), "
        "created_at timestamp_ntz, " + _COMMON
    ),
    "stg_traffic": (
        "user_id bigint, timestamp timestamp_ntz, device_id string, device_ip_addr string, "
        "bytes_sent bigint, bytes_received bigint, " + _COMMON
    ),
    "stg_issue": (
        "user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, title string, "
        "description string, service string, hashsum string, " + _COMMON
    ),
    "mdm_user_snapshot": (
        "snapshot_dt timestamp_ntz, user_id bigint, legal_type string, district string, "
        "registered_at timestamp_ntz, billing_mode string, is_vip boolean, hashsum string, " + _COMMON
    ),
}

STAGING_TABLES = tuple(STAGING_SCHEMAS)


def staging_schema(name: str) -> StructType:
    return StructType.fromDDL(STAGING_SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    """Location of a staging table inside ``folder`` (a ``<name>.parquet`` file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_staging(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one staging feed with its declared schema."""
    return spark.read.schema(staging_schema(name)).parquet(table_path(folder, name))


class StagingFeeds:
    """The staging feeds of one source folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_staging(self.spark, self.folder, name)
        return self._cache[name]

    def replaced(self, tables: dict[str, DataFrame]) -> StagingFeeds:
        """The same feeds with other rows for some tables."""
        feeds = StagingFeeds(self.spark, self.folder)
        feeds._cache = {**self._cache, **tables}
        return feeds

    @property
    def payment(self) -> DataFrame:
        return self["stg_payment"]

    @property
    def billing(self) -> DataFrame:
        return self["stg_billing"]

    @property
    def traffic(self) -> DataFrame:
        return self["stg_traffic"]

    @property
    def issue(self) -> DataFrame:
        return self["stg_issue"]

    @property
    def snapshot(self) -> DataFrame:
        return self["mdm_user_snapshot"]
