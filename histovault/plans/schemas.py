"""Declared schemas of every stored warehouse table, so state is read without inference."""

from __future__ import annotations

from histovault.plans.store_model import FACT_COLUMNS
from histovault.plans.vault_model import (DELTA_SATELLITES, DRIVING_LINKS, EVENT_HISTORIES, HUBS, MIRROR_LINK_DDL,
                                          MIRROR_LINK_NAME, PERIOD_LINKS, SNAPSHOT_SATELLITES)
from histovault.sources.staging import STAGING_SCHEMAS

_TS = "timestamp_ntz"


def _staging_types() -> dict[str, str]:
    types: dict[str, str] = {}
    for ddl in STAGING_SCHEMAS.values():
        for part in _split(ddl):
            name, dtype = part.split(None, 1)
            types[name] = dtype
    types["timestamp_src"] = _TS
    types["tech_dt"] = _TS
    types["del_ind"] = "int"
    return types


def _split(ddl: str) -> list[str]:
    out, depth, token = [], 0, ""
    for ch in ddl + ",":
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            out.append(token.strip())
            token = ""
        else:
            token += ch
    return out


_T = _staging_types()

MDM_DDL = ("user_id bigint, legal_type string, district string, registered_at timestamp_ntz, "
           "billing_mode string, is_vip boolean, hashsum string, src_name string, load_dttm timestamp_ntz, "
           "eff_dttm timestamp_ntz, exp_dttm timestamp_ntz, del_ind int")

MEASURE_DDL = {
    "billing_by_user_year": "tech_dt timestamp_ntz, user_id bigint, billing_year int, "
                            "billing_sum_rub_th decimal(38,5)",
    "payment_by_user_year": "tech_dt timestamp_ntz, user_id bigint, billing_year int, "
                            "payment_sum_rub_th decimal(38,5)",
    "issue_count_by_user_year": "tech_dt timestamp_ntz, user_id bigint, year int, issue_cnt bigint",
    "traffic_gb_by_user_year": "tech_dt timestamp_ntz, user_id bigint, year int, traffic_amount_gb decimal(38,12)",
    "billing_year_calendar": "tech_dt timestamp_ntz, billing_year int",
    "user_year_measures": "tech_dt timestamp_ntz, user_id bigint, year int, billing_sum_rub_th decimal(38,5), "
                          "payment_sum_rub_th decimal(38,5), issue_cnt decimal(38,0), "
                          "traffic_amount_gb decimal(38,12)",
}

MART_DDL = {
    "dm_tfct_agg_year": "year int, segment_key string, distr_key string, billing_mode_key string, "
                        "reg_per_key string, legal_type string, district string, billing_mode string, "
                        "reg_per string, is_premial_type boolean, billing_sum_rub_th decimal(38,5), "
                        "payment_sum_rub_th decimal(38,5), issue_cnt decimal(38,0), "
                        "traffic_amount_gb decimal(38,12), load_dttm timestamp_ntz, tech_dt timestamp_ntz",
    "dm_dim_segment": "segment_key string, segment_name string, load_dttm timestamp_ntz",
    "dm_dim_distr": "distr_key string, distr_name string, load_dttm timestamp_ntz",
    "dm_dim_billing_mode": "billing_mode_key string, billing_mode_name string, load_dttm timestamp_ntz",
    "dm_dim_reg_per": "reg_per_key string, reg_year int, reg_year_month int, load_dttm timestamp_ntz",
}


def _hub_ddl(h) -> str:
    extras = [f"{c} {_T[c]}" for c in h.extras]
    return ", ".join([f"{h.key} string", f"{h.nkey} string", *extras, "load_dttm timestamp_ntz",
                      "src_name string", "eff_dt timestamp_ntz"])


TABLE_DDL: dict[str, str] = {
    **{name: ", ".join(f"{c} {_T[c]}" for c in cols) for name, cols in FACT_COLUMNS.items()},
    "ods_mdm_user": MDM_DDL,
    **{h.name: _hub_ddl(h) for h in HUBS},
    **{x.name: x.ddl for x in [*DRIVING_LINKS, *PERIOD_LINKS, *EVENT_HISTORIES, *DELTA_SATELLITES,
                               *SNAPSHOT_SATELLITES]},
    MIRROR_LINK_NAME: MIRROR_LINK_DDL,
    **MEASURE_DDL,
    **MART_DDL,
    "completed_periods": "table_name string, tech_dt timestamp_ntz, row_count bigint",
}
