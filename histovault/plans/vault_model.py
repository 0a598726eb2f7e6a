"""The telecom Data Vault: keyed views and the 37 vault tables as configuration.

Surrogate keys are MD5 hashes of the natural-key text, so hubs, links and
satellites compute them independently.  Keyed views add natural keys,
surrogate keys and attribute hashes to the store rows a load reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from histovault.functions.keys import key_text
from histovault.functions.period_text import period_year, period_year_month, year_month_text

BILLING_KEY = ["user_id", "billing_period", "service", "tariff"]
TRAFFIC_KEY = ["user_id", "timestamp_src", "device_id"]

_TS = {"timestamp_src": TimestampNTZType()}


def text_key(col: str) -> Column:
    """Surrogate key of a single-column natural key (its text as written)."""
    return F.md5(F.col(col).cast("string"))


def billing_nkey() -> Column:
    return key_text(*BILLING_KEY)


def traffic_nkey() -> Column:
    return key_text(*TRAFFIC_KEY, types=_TS)


def reg_per_text() -> Column:
    return year_month_text(F.col("registered_at"))


def mdm_user_user_key() -> Column:
    """Key of the five-way master-data link: a function of its five hub keys."""
    return F.md5(key_text(F.col("user_key"), F.col("segment_key"), F.col("distr_key"), F.col("reg_per_key"),
                          F.col("billing_mode_key")))


# --------------------------------------------------------------------------------------
# Table definitions
# --------------------------------------------------------------------------------------
@dataclass(frozen=True)
class Hub:
    name: str
    source: str                 # keyed view: payment, billing, traffic, issue, mdm
    key: str
    nkey: str
    nkey_expr: object           # callable -> Column
    parts: list[str]
    extras: list[str] = field(default_factory=list)

    @property
    def recurs(self) -> bool:
        """Whether a key can come again in a later period; one that holds its event's time can't."""
        return "timestamp_src" not in self.parts

    @property
    def columns(self) -> list[str]:
        return [self.key, self.nkey, *self.extras, "load_dttm", "src_name", "eff_dt"]


@dataclass(frozen=True)
class DrivingLink:
    name: str
    source: str
    driving: list[str]
    partner: list[str]
    keys: dict                  # surrogate column -> callable over natural columns
    columns: list[str]
    ddl: str

    @property
    def recurs(self) -> bool:
        return "timestamp_src" not in self.driving


@dataclass(frozen=True)
class PeriodLink:
    name: str
    source: str
    pair: list[str]
    keys: dict
    columns: list[str]
    ddl: str


@dataclass(frozen=True)
class EventHistory:
    """Satellite (or link) versioned at event-time resolution from runs of equal values."""

    name: str
    source: str
    keys: list[str]
    time: str
    attrs: dict                 # output column -> source column
    key_columns: dict           # surrogate column -> callable
    ddl: str
    one_row_per_key: bool = False
    hashed: bool = True
    ties: tuple = ()            # source columns that order rows of one instant

    @property
    def recurs(self) -> bool:
        return "timestamp_src" not in self.keys


@dataclass(frozen=True)
class DeltaSatellite:
    name: str
    source: str
    key: str                    # key column as output
    key_source: str
    attrs: dict                 # output column -> callable over source columns
    key_columns: dict
    ddl: str
    close_missing: bool = False


@dataclass(frozen=True)
class SnapshotSatellite:
    name: str
    key: str
    key_expr: object
    attrs: dict
    key_columns: dict
    ddl: str


_LINK_TAIL = "load_dttm timestamp_ntz, eff_dt timestamp_ntz, exp_dt timestamp_ntz"
_SAT_TAIL = "load_dttm timestamp_ntz, eff_dt timestamp_ntz, exp_dt timestamp_ntz, hashsum string"
_BILLING_DDL = "user_id bigint, billing_period string, service string, tariff string"

HUBS: list[Hub] = [
    Hub("dds_hub_payment", "payment", "payment_key", "payment_nkey", lambda: F.col("pay_doc_num").cast("string"),
        ["pay_doc_num"]),
    Hub("dds_hub_issue", "issue", "issue_key", "issue_nkey", lambda: F.col("hashsum"), ["hashsum"]),
    Hub("dds_hub_billing", "billing", "billing_key", "billing_nkey", billing_nkey, BILLING_KEY, BILLING_KEY),
    Hub("dds_hub_traffic", "traffic", "traffic_key", "traffic_nkey", traffic_nkey, TRAFFIC_KEY, TRAFFIC_KEY),
    Hub("dds_hub_device", "traffic", "device_key", "device_nkey", lambda: F.col("device_id"), ["device_id"]),
    Hub("dds_hub_tariff", "billing", "tariff_key", "tariff_nkey", lambda: F.col("tariff"), ["tariff"]),
    Hub("dds_hub_service", "billing", "service_key", "service_nkey", lambda: F.col("service"), ["service"]),
    Hub("dds_hub_billing_per", "billing", "billing_per_key", "billing_per_nkey", lambda: F.col("billing_period"),
        ["billing_period"]),
    Hub("dds_hub_payment_doc_type", "payment", "payment_doc_type_key", "payment_doc_type_nkey",
        lambda: F.col("pay_doc_type"), ["pay_doc_type"]),
    Hub("dds_hub_segment", "mdm", "segment_key", "segment_nkey", lambda: F.col("legal_type"), ["legal_type"]),
    Hub("dds_hub_distr", "mdm", "distr_key", "distr_nkey", lambda: F.col("district"), ["district"]),
    Hub("dds_hub_reg_per", "mdm", "reg_per_key", "reg_per_nkey", reg_per_text, ["registered_at"]),
    Hub("dds_hub_billing_mode", "mdm", "billing_mode_key", "billing_mode_nkey", lambda: F.col("billing_mode"),
        ["billing_mode"]),
    Hub("dds_hub_users", "mdm", "user_key", "user_nkey", lambda: F.col("user_id").cast("string"), ["user_id"]),
]

_K = {
    "payment_key": lambda: text_key("pay_doc_num"),
    "user_key": lambda: text_key("user_id"),
    "issue_key": lambda: text_key("hashsum"),
    "billing_key": lambda: F.md5(billing_nkey()),
    "traffic_key": lambda: F.md5(traffic_nkey()),
    "device_key": lambda: text_key("device_id"),
    "tariff_key": lambda: text_key("tariff"),
    "service_key": lambda: text_key("service"),
    "billing_per_key": lambda: text_key("billing_period"),
    "payment_doc_type_key": lambda: text_key("pay_doc_type"),
}


def _keys(*names: str) -> dict:
    return {n: _K[n] for n in names}


def _ddl_cols(ddl: str) -> list[str]:
    """Column names of a ``name type, ...`` list (types may hold commas in parentheses)."""
    names, depth, token = [], 0, ""
    for ch in ddl + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split()[0])
            token = ""
        else:
            token += ch
    return names


def schema_of(ddl: str) -> StructType:
    """Spark schema of a column list (needs an active session)."""
    return StructType.fromDDL(ddl)


def _link(name, source, driving, partner, keys, natural_ddl) -> DrivingLink:
    ddl = ", ".join([*(f"{k} string" for k in keys), natural_ddl, _LINK_TAIL])
    return DrivingLink(name, source, driving, partner, _keys(*keys), _ddl_cols(ddl), ddl)


DRIVING_LINKS: list[DrivingLink] = [
    _link("dds_link_payment_users", "payment", ["pay_doc_num"], ["user_id"], ["payment_key", "user_key"],
          "pay_doc_num bigint, user_id bigint"),
    _link("dds_link_issue_users", "issue", ["hashsum"], ["user_id"], ["issue_key", "user_key"],
          "hashsum string, user_id bigint"),
    _link("dds_link_billing_users", "billing", BILLING_KEY, ["user_id"], ["billing_key", "user_key"], _BILLING_DDL),
    _link("dds_link_traffic_users", "traffic", TRAFFIC_KEY, ["user_id"], ["traffic_key", "user_key"],
          "user_id bigint, timestamp_src timestamp_ntz, device_id string"),
    _link("dds_link_billing_per_billing", "billing", BILLING_KEY, ["billing_period"],
          ["billing_key", "billing_per_key"], _BILLING_DDL),
    _link("dds_link_payment_doc_type_payment", "payment", ["pay_doc_num"], ["pay_doc_type"],
          ["payment_key", "payment_doc_type_key"], "pay_doc_num bigint, pay_doc_type string"),
    _link("dds_link_tariff_billing", "billing", BILLING_KEY, ["tariff"], ["billing_key", "tariff_key"], _BILLING_DDL),
    _link("dds_link_service_billing", "billing", BILLING_KEY, ["service"], ["billing_key", "service_key"],
          _BILLING_DDL),
    _link("dds_link_billing_per_payment", "payment", ["pay_doc_num"], ["billing_period"],
          ["payment_key", "billing_per_key"], "pay_doc_num bigint, billing_period string"),
    _link("dds_link_service_issue", "issue", ["hashsum"], ["service"], ["issue_key", "service_key"],
          "hashsum string, service string"),
]


def _plink(name, pair, keys, natural_ddl) -> PeriodLink:
    ddl = ", ".join([*(f"{k} string" for k in keys), natural_ddl, _LINK_TAIL])
    return PeriodLink(name, "billing", pair, _keys(*keys), _ddl_cols(ddl), ddl)


PERIOD_LINKS: list[PeriodLink] = [
    _plink("dds_link_tariff_users", ["user_id", "tariff"], ["user_key", "tariff_key"], "user_id bigint, tariff string"),
    _plink("dds_link_service_users", ["user_id", "service"], ["user_key", "service_key"],
           "user_id bigint, service string"),
]

EVENT_HISTORIES: list[EventHistory] = [
    EventHistory("dds_sat_user_prop", "payment", ["user_id"], "pay_date",
                 {"user_account": "account", "user_phone": "phone"}, _keys("user_key"),
                 "user_key string, user_id bigint, user_account string, user_phone string, " + _SAT_TAIL,
                 ties=("pay_doc_type", "pay_doc_num")),
    EventHistory("dds_sat_payment_prop", "payment", ["pay_doc_num"], "pay_date",
                 {"payment_sum_rub": "sum", "payment_dttm": "pay_date"}, _keys("payment_key"),
                 "payment_key string, pay_doc_num bigint, payment_sum_rub decimal(18,2), "
                 "payment_dttm timestamp_ntz, " + _SAT_TAIL, one_row_per_key=True),
    EventHistory("dds_sat_billing_prop", "billing", BILLING_KEY, "created_at",
                 {"billing_sum_rub": "sum", "billing_dttm": "created_at"}, _keys("billing_key"),
                 "billing_key string, " + _BILLING_DDL + ", billing_sum_rub decimal(18,2), "
                 "billing_dttm timestamp_ntz, " + _SAT_TAIL, one_row_per_key=True),
    EventHistory("dds_sat_traffic_prop", "traffic", TRAFFIC_KEY, "timestamp_src",
                 {"traffic_dttm": "timestamp_src", "traffic_in_b": "bytes_received", "traffic_out_b": "bytes_sent"},
                 _keys("traffic_key"),
                 "traffic_key string, user_id bigint, timestamp_src timestamp_ntz, device_id string, "
                 "traffic_dttm timestamp_ntz, traffic_in_b bigint, traffic_out_b bigint, " + _SAT_TAIL,
                 one_row_per_key=True),
    EventHistory("dds_sat_device", "traffic", ["device_id"], "timestamp_src", {"device_ip_addr": "device_ip_addr"},
                 _keys("device_key"),
                 "device_key string, device_id string, device_ip_addr string, " + _SAT_TAIL, ties=("user_id",)),
    EventHistory("dds_link_device_users", "traffic", ["device_id"], "timestamp_src", {"user_id": "user_id"},
                 _keys("device_key", "user_key"),
                 "device_key string, user_key string, device_id string, user_id bigint, " + _LINK_TAIL,
                 hashed=False),
]

_BP_ATTRS = {
    "billing_year": lambda: period_year(F.col("billing_period")),
    "billing_year_month": lambda: period_year_month(F.col("billing_period")),
}
_BP_DDL = ("billing_per_key string, billing_period string, billing_year int, billing_year_month int, "
           + _SAT_TAIL)

DELTA_SATELLITES: list[DeltaSatellite] = [
    DeltaSatellite("dds_sat_issue_prop", "issue", "hashsum_src", "hashsum",
                   {"issue_start_dttm": lambda: F.col("start_time"), "issue_end_dttm": lambda: F.col("end_time"),
                    "issue_title": lambda: F.col("title"), "issue_note": lambda: F.col("description")},
                   {"issue_key": lambda: text_key("hashsum_src")},
                   "issue_key string, hashsum_src string, issue_start_dttm timestamp_ntz, "
                   "issue_end_dttm timestamp_ntz, issue_title string, issue_note string, " + _SAT_TAIL),
    DeltaSatellite("dds_sat_billing_per", "billing", "billing_period", "billing_period", _BP_ATTRS,
                   {"billing_per_key": lambda: text_key("billing_period")}, _BP_DDL),
    DeltaSatellite("dds_sat_billing_per_close_missing", "billing", "billing_period", "billing_period", _BP_ATTRS,
                   {"billing_per_key": lambda: text_key("billing_period")}, _BP_DDL, close_missing=True),
]

SNAPSHOT_SATELLITES: list[SnapshotSatellite] = [
    SnapshotSatellite("dds_sat_reg_per", "reg_per", reg_per_text,
                      {"reg_year": lambda: F.year("registered_at"),
                       "reg_year_month": lambda: F.date_format("registered_at", "yyyyMM").cast("int")},
                      {"reg_per_key": lambda: text_key("reg_per")},
                      "reg_per_key string, reg_per string, reg_year int, reg_year_month int, " + _SAT_TAIL),
    SnapshotSatellite("dds_sat_user_mdm", "user_id", lambda: F.col("user_id"),
                      {"user_reg_dt": lambda: F.col("registered_at"), "premial_type": lambda: F.col("is_vip")},
                      {"user_key": lambda: text_key("user_id")},
                      "user_key string, user_id bigint, user_reg_dt timestamp_ntz, premial_type boolean, "
                      + _SAT_TAIL),
]

MIRROR_LINK_NAME = "dds_link_mdm_user_user"
MIRROR_LINK_DDL = ("mdm_user_user_key string, user_key string, segment_key string, distr_key string, "
                   "reg_per_key string, billing_mode_key string, user_id bigint, legal_type string, "
                   "district string, reg_per string, billing_mode string, " + _LINK_TAIL)

VAULT_TABLES: list[str] = ([h.name for h in HUBS] + [s.name for s in SNAPSHOT_SATELLITES]
                           + [s.name for s in EVENT_HISTORIES if s.name.startswith("dds_sat")]
                           + [s.name for s in DELTA_SATELLITES]
                           + [link.name for link in DRIVING_LINKS]
                           + [s.name for s in EVENT_HISTORIES if s.name.startswith("dds_link")]
                           + [link.name for link in PERIOD_LINKS] + [MIRROR_LINK_NAME])

# Which keyed view each vault table reads.
VAULT_SOURCE: dict[str, str] = {
    **{h.name: h.source for h in HUBS},
    **{s.name: "mdm" for s in SNAPSHOT_SATELLITES},
    **{s.name: s.source for s in EVENT_HISTORIES},
    **{s.name: s.source for s in DELTA_SATELLITES},
    **{link.name: link.source for link in DRIVING_LINKS},
    **{link.name: link.source for link in PERIOD_LINKS},
    MIRROR_LINK_NAME: "mdm",
}

SOURCE_STORE = {"payment": "ods_payment", "billing": "ods_billing", "traffic": "ods_traffic",
                "issue": "ods_issue", "mdm": "ods_mdm_user"}

# What tells the versions of a history table apart: the key, then the start.  Rows of tables without
# such columns never close: their partner is part of the key, or the key can't come again.
VERSIONS: dict[str, list[str]] = {
    "ods_mdm_user": ["user_id", "eff_dttm"],
    MIRROR_LINK_NAME: ["user_id", "eff_dt"],
    **{s.name: [s.key, "eff_dt"] for s in [*SNAPSHOT_SATELLITES, *DELTA_SATELLITES]},
    **{s.name: [*s.keys, "eff_dt"] if s.recurs else [] for s in EVENT_HISTORIES},
    **{link.name: [] if set(link.partner) <= set(link.driving) else [*link.driving, "eff_dt"]
       for link in DRIVING_LINKS},
}

# Columns by which further tables are bucketed: stores and the links whose rows never close but whose key can come again.
BUCKET_KEYS: dict[str, list[str]] = {
    "ods_payment": ["pay_doc_num"],
    "ods_billing": BILLING_KEY,
    "ods_issue": ["hashsum"],
    **{link.name: link.driving for link in DRIVING_LINKS if link.recurs},
}
