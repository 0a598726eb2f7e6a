"""Operational store: how each staging feed becomes a period-partitioned store table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histovault.functions.periods import Period, ts_lit
from histovault.operators.ods import assign_period, flag_duplicates

# Columns of the four fact stores, in output order.
FACT_COLUMNS: dict[str, list[str]] = {
    "ods_payment": ["user_id", "pay_doc_type", "pay_doc_num", "account", "phone", "billing_period", "pay_date",
                    "sum", "src_name", "load_dttm", "tech_dt", "del_ind"],
    "ods_billing": ["user_id", "billing_period", "service", "tariff", "sum", "created_at", "src_name",
                    "load_dttm", "tech_dt", "del_ind"],
    "ods_traffic": ["user_id", "timestamp_src", "device_id", "device_ip_addr", "bytes_sent", "bytes_received",
                    "src_name", "load_dttm", "tech_dt", "del_ind"],
    "ods_issue": ["user_id", "start_time", "end_time", "title", "description", "service", "hashsum",
                  "src_name", "load_dttm", "tech_dt", "del_ind"],
}

MDM_COLUMNS = ["user_id", "legal_type", "district", "registered_at", "billing_mode", "is_vip", "hashsum",
               "src_name", "load_dttm", "eff_dttm", "exp_dttm", "del_ind"]


@dataclass(frozen=True)
class FactStore:
    """How one staging feed is sliced into periods and de-duplicated."""

    name: str
    staging: str
    event_time: Callable[[], Column]
    keys: list[str]
    order: Callable[[], list[Column]]
    rename: dict[str, str]

    def rows(self, staging: DataFrame, periods: list[Period], buckets: int | None = None) -> DataFrame:
        """Store rows of ``periods``: every staged row of those periods, flagged.

        With ``buckets``, they are dealt over so many tasks by key, as a table with these buckets is written.
        """
        df = staging
        for old, new in self.rename.items():
            df = df.withColumnRenamed(old, new)
        df = assign_period(df, self.event_time(), periods)
        if buckets:
            df = df.repartition(buckets, *self.keys)
        df = flag_duplicates(df, self.keys, self.order())
        return df.select(*FACT_COLUMNS[self.name])


def _issue_activity() -> Column:
    return F.greatest(F.col("start_time"), F.coalesce(F.col("end_time"), ts_lit("1900-01-01 00:00:00")))


FACT_STORES: dict[str, FactStore] = {
    # Per payment document the latest pay_date wins; the document type is not part of the key.
    "ods_payment": FactStore("ods_payment", "stg_payment", lambda: F.col("pay_date"), ["pay_doc_num"],
                             lambda: [F.col("pay_date").desc()], {}),
    # Per user, billing period, service and tariff the latest created_at wins.
    "ods_billing": FactStore("ods_billing", "stg_billing", lambda: F.col("created_at"),
                             ["user_id", "billing_period", "service", "tariff"],
                             lambda: [F.col("created_at").desc()], {}),
    # Per user, time and device the largest byte total wins; an unknown total ranks first.
    "ods_traffic": FactStore("ods_traffic", "stg_traffic", lambda: F.col("timestamp_src"),
                             ["user_id", "timestamp_src", "device_id"],
                             lambda: [(F.col("bytes_sent") + F.col("bytes_received")).desc_nulls_first()],
                             {"timestamp": "timestamp_src"}),
    # Tickets load by last activity; per ticket the latest end_time wins, an open ticket ranks first.
    "ods_issue": FactStore("ods_issue", "stg_issue", _issue_activity, ["hashsum"],
                           lambda: [F.col("end_time").desc_nulls_first()], {}),
}

# Natural key of each fact store, for reports.
STORE_KEYS: dict[str, list[str]] = {name: fs.keys for name, fs in FACT_STORES.items()}


def snapshot_at(snapshots: DataFrame, period: Period) -> DataFrame:
    """The master-data snapshot taken at ``D``, one row per user (copies count once)."""
    cols = [c for c in MDM_COLUMNS if c not in ("eff_dttm", "exp_dttm", "del_ind")]
    return (snapshots.where(F.col("snapshot_dt") == period.start_col())
            .select(*cols).dropDuplicates(["user_id"]))
