"""Small staging tables written by tests (all values are made up for the tests)."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from histovault.sources.staging import STAGING_SCHEMAS

_ARROW = {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
          "decimal(18,2)": pa.decimal128(18, 2), "boolean": pa.bool_()}


def _schema(name: str) -> pa.Schema:
    fields = []
    for part in STAGING_SCHEMAS[name].split(", "):
        col, dtype = part.split(" ", 1)
        fields.append(pa.field(col, _ARROW[dtype]))
    return pa.schema(fields)


def ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if ":" in text else "%Y-%m-%d")
    return datetime.strptime(text, fmt)


DEFAULTS = {
    "stg_payment": dict(user_id=1, pay_doc_type="CARD", pay_doc_num=1, account="ACC", phone="PH",
                        billing_period="2013-01", sum=Decimal("1.00"), src_name="pay"),
    "stg_billing": dict(user_id=1, billing_period="2013-01", service="MOBILE", tariff="T1", sum=Decimal("1.00"),
                        src_name="bill"),
    "stg_traffic": dict(user_id=1, device_id="D1", device_ip_addr="10.0.0.1", bytes_sent=0, bytes_received=0,
                        src_name="net"),
    "stg_issue": dict(user_id=1, title="t", description="d", service="MOBILE", hashsum="h1", src_name="crm",
                      end_time=None),
    "mdm_user_snapshot": dict(legal_type="B2C", district="X", registered_at=datetime(2010, 5, 1),
                              billing_mode="PREPAID", is_vip=False, src_name="mdm"),
}
EVENT = {"stg_payment": "pay_date", "stg_billing": "created_at", "stg_traffic": "timestamp",
         "stg_issue": "start_time", "mdm_user_snapshot": "snapshot_dt"}


def write_staging(folder: str, **rows) -> str:
    """Write each staging table from a list of dicts; unspecified tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name in STAGING_SCHEMAS:
        schema = _schema(name)
        full = []
        for r in rows.get(name, []):
            row = {**DEFAULTS[name], **r}
            if "load_dttm" not in row:
                row["load_dttm"] = row[EVENT[name]]
            if name == "mdm_user_snapshot" and "hashsum" not in row:
                row["hashsum"] = "|".join(str(row[c]) for c in ("legal_type", "district", "registered_at",
                                                                "billing_mode", "is_vip"))
            full.append({f.name: row.get(f.name) for f in schema})
        table = pa.Table.from_pylist(full, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
