"""SQL for DuckDB: independent, set-based statements of what the warehouse tables hold.

Each statement runs over the staging tables registered as views under their
own names and computes a table for all periods at once, without the yearly
state the Spark loads carry from period to period.  Tests compare the Spark
results with them.  Ties that the table definitions leave open are broken
the same way as in the Spark loads (remaining columns ascending, nulls last).
"""

from __future__ import annotations

from histovault.plans.vault_model import BILLING_KEY, TRAFFIC_KEY

FIRST, NEXT = "TIMESTAMP '2013-01-01 00:00:00'", "TIMESTAMP '2020-01-01 00:00:00'"
OPEN = "TIMESTAMP '2999-12-31 00:00:00'"


def _year(ts: str) -> str:
    return f"make_timestamp(year({ts}), 1, 1, 0, 0, 0)"


# Store tables with flags as loaded: (select list, event time, key, order, tie-break columns).
_STORE = {
    "ods_payment": ("user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, \"sum\", "
                    "src_name, load_dttm", "pay_date", "pay_doc_num", "pay_date DESC",
                    "user_id, pay_doc_type, account, phone, billing_period, pay_date, \"sum\", src_name, load_dttm",
                    "stg_payment"),
    "ods_billing": ("user_id, billing_period, service, tariff, \"sum\", created_at, src_name, load_dttm",
                    "created_at", "user_id, billing_period, service, tariff", "created_at DESC",
                    "\"sum\", created_at, src_name, load_dttm", "stg_billing"),
    "ods_traffic": ("user_id, \"timestamp\" AS timestamp_src, device_id, device_ip_addr, bytes_sent, bytes_received, "
                    "src_name, load_dttm", "\"timestamp\"", "user_id, timestamp_src, device_id",
                    "(bytes_sent + bytes_received) DESC NULLS FIRST",
                    "device_ip_addr, bytes_sent, bytes_received, src_name, load_dttm", "stg_traffic"),
    "ods_issue": ("user_id, start_time, end_time, title, description, service, hashsum, src_name, load_dttm",
                  "greatest(start_time, coalesce(end_time, TIMESTAMP '1900-01-01 00:00:00'))", "hashsum",
                  "end_time DESC NULLS FIRST",
                  "user_id, start_time, end_time, title, description, service, src_name, load_dttm", "stg_issue"),
}


def store_cte(name: str) -> str:
    """``<name>_loaded``: store rows of all periods with flags as loaded."""
    cols, event, key, order, tie, stg = _STORE[name]
    tie_order = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in tie.split(","))
    return f"""{name}_sliced AS (
  SELECT {cols}, {_year(event)} AS tech_dt FROM {stg}
  WHERE {event} >= {FIRST} AND {event} < {NEXT}
), {name}_loaded AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY tech_dt, {key} ORDER BY {order}, {tie_order}) = 1
                 THEN 0 ELSE 1 END AS del_ind
  FROM {name}_sliced
)"""


def _store_sql(name: str) -> str:
    cols = _STORE[name][0].replace("\"timestamp\" AS timestamp_src", "timestamp_src")
    if name == "ods_issue":
        return (f"WITH {store_cte(name)}\nSELECT {cols}, tech_dt, CASE WHEN max(tech_dt) OVER (PARTITION BY hashsum) "
                f"> tech_dt THEN 1 ELSE del_ind END AS del_ind FROM {name}_loaded")
    return f"WITH {store_cte(name)}\nSELECT {cols}, tech_dt, del_ind FROM {name}_loaded"


def _escape(expr: str) -> str:
    return f"replace(replace({expr}, '\\', '\\\\'), '|', '\\|')"


def _text(col: str, ts: bool = False) -> str:
    if ts:
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({col} AS VARCHAR)"


def composite_text(cols: list[str], ts_cols: tuple[str, ...] = ()) -> str:
    """Canonical key text of several parts: escaped, null-marked, joined with '|'."""
    parts = [f"coalesce({_escape(_text(c, c in ts_cols))}, '\\N')" for c in cols]
    return "concat_ws('|', " + ", ".join(parts) + ")"


# Hubs over store tables: (store, natural-key text, null-checked parts, extra columns).
_FACT_HUBS = {
    "dds_hub_payment": ("ods_payment", "CAST(pay_doc_num AS VARCHAR)", ["pay_doc_num"], []),
    "dds_hub_issue": ("ods_issue", "hashsum", ["hashsum"], []),
    "dds_hub_billing": ("ods_billing", composite_text(BILLING_KEY), BILLING_KEY, BILLING_KEY),
    "dds_hub_traffic": ("ods_traffic", composite_text(TRAFFIC_KEY, ("timestamp_src",)), TRAFFIC_KEY, TRAFFIC_KEY),
    "dds_hub_device": ("ods_traffic", "device_id", ["device_id"], []),
    "dds_hub_tariff": ("ods_billing", "tariff", ["tariff"], []),
    "dds_hub_service": ("ods_billing", "service", ["service"], []),
    "dds_hub_billing_per": ("ods_billing", "billing_period", ["billing_period"], []),
    "dds_hub_payment_doc_type": ("ods_payment", "pay_doc_type", ["pay_doc_type"], []),
}
# Hubs over master data: a value is first seen in the first snapshot holding it.
_MDM_HUBS = {
    "dds_hub_segment": ("legal_type", ["legal_type"]),
    "dds_hub_distr": ("district", ["district"]),
    "dds_hub_reg_per": ("strftime(registered_at, '%Y%m')", ["registered_at"]),
    "dds_hub_billing_mode": ("billing_mode", ["billing_mode"]),
    "dds_hub_users": ("CAST(user_id AS VARCHAR)", ["user_id"]),
}


def _hub_sql(name: str) -> str:
    entity = name.replace("dds_hub_", "")
    entity = "user" if entity == "users" else entity
    if name in _FACT_HUBS:
        store, nkey, parts, extras = _FACT_HUBS[name]
        src = f"{store}_loaded WHERE del_ind = 0"
        cte = store_cte(store) + ", "
        period = "tech_dt"
    else:
        nkey, parts = _MDM_HUBS[name]
        extras = []
        src = (f"stg_snapshot WHERE snapshot_dt IN (SELECT d FROM dates)")
        cte = ("dates AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS d FROM range(2013, 2020) t(y)), "
               "stg_snapshot AS (SELECT * FROM mdm_user_snapshot), ")
        period = "snapshot_dt"
    not_null = " AND ".join(f"{p} IS NOT NULL" for p in parts)
    extra_cols = "".join(f", {c}" for c in extras)
    key = "user" if name == "dds_hub_users" else entity
    return f"""WITH {cte}src AS (
  SELECT {nkey} AS nkey{extra_cols}, load_dttm, src_name, {period} AS p FROM {src} AND {not_null}
), firsts AS (
  SELECT nkey, min(p) AS eff_dt FROM src GROUP BY nkey
), pick AS (
  SELECT s.*, f.eff_dt, row_number() OVER (PARTITION BY s.nkey ORDER BY s.load_dttm, s.src_name) AS rn
  FROM src s JOIN firsts f ON s.nkey = f.nkey AND s.p = f.eff_dt
)
SELECT md5(nkey) AS {key}_key, nkey AS {key}_nkey{extra_cols}, load_dttm, src_name, eff_dt FROM pick WHERE rn = 1"""


# Driving links: (store, driving key, partner, key expressions, natural columns in output order).
_K = {
    "payment_key": "md5(CAST(pay_doc_num AS VARCHAR))",
    "user_key": "md5(CAST(user_id AS VARCHAR))",
    "issue_key": "md5(hashsum)",
    "billing_key": f"md5({composite_text(BILLING_KEY)})",
    "traffic_key": f"md5({composite_text(TRAFFIC_KEY, ('timestamp_src',))})",
    "billing_per_key": "md5(billing_period)",
    "payment_doc_type_key": "md5(pay_doc_type)",
    "tariff_key": "md5(tariff)",
    "service_key": "md5(service)",
}
_DRIVING = {
    "dds_link_payment_users": ("ods_payment", ["pay_doc_num"], ["user_id"], ["payment_key", "user_key"],
                               ["pay_doc_num", "user_id"]),
    "dds_link_issue_users": ("ods_issue", ["hashsum"], ["user_id"], ["issue_key", "user_key"],
                             ["hashsum", "user_id"]),
    "dds_link_billing_users": ("ods_billing", BILLING_KEY, ["user_id"], ["billing_key", "user_key"], BILLING_KEY),
    "dds_link_traffic_users": ("ods_traffic", TRAFFIC_KEY, ["user_id"], ["traffic_key", "user_key"], TRAFFIC_KEY),
    "dds_link_billing_per_billing": ("ods_billing", BILLING_KEY, ["billing_period"],
                                     ["billing_key", "billing_per_key"], BILLING_KEY),
    "dds_link_payment_doc_type_payment": ("ods_payment", ["pay_doc_num"], ["pay_doc_type"],
                                          ["payment_key", "payment_doc_type_key"], ["pay_doc_num", "pay_doc_type"]),
    "dds_link_tariff_billing": ("ods_billing", BILLING_KEY, ["tariff"], ["billing_key", "tariff_key"], BILLING_KEY),
    "dds_link_service_billing": ("ods_billing", BILLING_KEY, ["service"], ["billing_key", "service_key"],
                                 BILLING_KEY),
    "dds_link_billing_per_payment": ("ods_payment", ["pay_doc_num"], ["billing_period"],
                                     ["payment_key", "billing_per_key"], ["pay_doc_num", "billing_period"]),
    "dds_link_service_issue": ("ods_issue", ["hashsum"], ["service"], ["issue_key", "service_key"],
                               ["hashsum", "service"]),
}


def _driving_sql(name: str) -> str:
    store, driving, partner, keys, natural = _DRIVING[name]
    cols = list(dict.fromkeys([*driving, *partner]))
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    d = ", ".join(driving)
    p_change = " OR ".join(f"prev_{c} IS DISTINCT FROM {c}" for c in partner)
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY {d} ORDER BY tech_dt) AS prev_{c}" for c in partner)
    key_cols = ", ".join(f"{_K[k]} AS {k}" for k in keys)
    return f"""WITH {store_cte(store)}, src AS (
  SELECT {", ".join(cols)}, min(load_dttm) AS load_dttm, tech_dt FROM {store}_loaded
  WHERE del_ind = 0 AND {not_null} GROUP BY ALL
), marked AS (
  SELECT *, {lags}, row_number() OVER (PARTITION BY {d} ORDER BY tech_dt) AS rn FROM src
), starts AS (
  SELECT * FROM marked WHERE rn = 1 OR {p_change}
)
SELECT {key_cols}, {", ".join(natural)}, load_dttm, tech_dt AS eff_dt,
  coalesce(lead(tech_dt) OVER (PARTITION BY {d} ORDER BY tech_dt) - INTERVAL 1 SECOND, {OPEN}) AS exp_dt
FROM starts"""


def _period_link_sql(pair: list[str], keys: list[str]) -> str:
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in pair)
    key_cols = ", ".join(f"{_K[k]} AS {k}" for k in keys)
    return f"""WITH {store_cte('ods_billing')}
SELECT {key_cols}, {", ".join(pair)}, min(load_dttm) AS load_dttm, tech_dt AS eff_dt,
  tech_dt + INTERVAL 1 YEAR - INTERVAL 1 SECOND AS exp_dt
FROM ods_billing_loaded WHERE del_ind = 0 AND {not_null}
GROUP BY {", ".join(pair)}, tech_dt"""


_PERIOD_OK = "regexp_full_match({c}, '[0-9]{{4}}-?(0[1-9]|1[0-2])')"


def _period_year(c: str) -> str:
    return f"CASE WHEN {_PERIOD_OK.format(c=c)} THEN CAST(substr({c}, 1, 4) AS INTEGER) END"


def _period_year_month(c: str) -> str:
    return (f"CASE WHEN {_PERIOD_OK.format(c=c)} THEN CAST(replace({c}, '-', '') AS INTEGER) END")


BILLING_PERIOD_PARTS = f"""WITH t AS (
  SELECT billing_period, true AS b, false AS p FROM stg_billing WHERE billing_period IS NOT NULL
  UNION ALL
  SELECT billing_period, false, true FROM stg_payment WHERE billing_period IS NOT NULL
)
SELECT billing_period, {_period_year('billing_period')} AS billing_year,
  {_period_year_month('billing_period')} AS billing_year_month, bool_or(b) AS in_billing, bool_or(p) AS in_payment
FROM t GROUP BY billing_period"""

DUPLICATE_FLAG_SUMMARY = "WITH " + ", ".join(store_cte(n) for n in _STORE) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, tech_dt, count(*) AS row_count, CAST(sum(del_ind) AS BIGINT) AS flagged, "
    f"count(DISTINCT {composite_text(k.split(', '), ('timestamp_src',)) if ',' in k else _text(k)}) "
    f"+ CASE WHEN {'false' if ',' in k else f'bool_or({k} IS NULL)'} THEN 1 ELSE 0 END AS key_count "
    f"FROM {n}_loaded GROUP BY tech_dt"
    for n, k in ((n, _STORE[n][2]) for n in _STORE))

PAYMENT_DOCUMENTS_ACROSS_YEARS = f"""WITH {store_cte('ods_payment')}
SELECT pay_doc_num, CAST(min(year(tech_dt)) AS INTEGER) AS first_year, CAST(max(year(tech_dt)) AS INTEGER) AS last_year,
  CAST(count(DISTINCT tech_dt) AS INTEGER) AS year_count, count(DISTINCT user_id) > 1 AS user_changed
FROM ods_payment_loaded WHERE del_ind = 0 GROUP BY pay_doc_num HAVING count(DISTINCT tech_dt) >= 2"""

DEVICE_SHARING_BY_YEAR = f"""WITH {store_cte('ods_traffic')}
SELECT tech_dt, device_id, count(DISTINCT user_id) AS user_count, count(*) AS record_count
FROM ods_traffic_loaded WHERE del_ind = 0 GROUP BY tech_dt, device_id HAVING count(DISTINCT user_id) >= 2"""

TICKET_LATEST_STATE = f"""WITH {store_cte('ods_issue')}, final AS (
  SELECT *, max(tech_dt) OVER (PARTITION BY hashsum) AS last_dt FROM ods_issue_loaded
)
SELECT hashsum, user_id, start_time, end_time, title, service, description, tech_dt, end_time IS NULL AS is_open
FROM final WHERE del_ind = 0 AND tech_dt = last_dt"""

_PRESENCE = """presence AS (
  SELECT DISTINCT user_id, snapshot_dt, year(snapshot_dt) AS y FROM mdm_user_snapshot
  WHERE snapshot_dt IN (SELECT make_timestamp(y, 1, 1, 0, 0, 0) FROM range(2013, 2020) t(y))
), years AS (SELECT y FROM range(2013, 2020) t(y))"""

REGISTERED_USERS_BY_YEAR = f"""WITH {_PRESENCE}, firsts AS (
  SELECT user_id, min(y) AS fy FROM presence GROUP BY user_id
)
SELECT make_timestamp(years.y, 1, 1, 0, 0, 0) AS tech_dt,
  (SELECT count(*) FROM firsts WHERE fy <= years.y) AS known_users,
  (SELECT count(*) FROM presence WHERE presence.y = years.y) AS live_users,
  (SELECT count(*) FROM firsts WHERE fy <= years.y)
    - (SELECT count(*) FROM presence WHERE presence.y = years.y) AS deleted_users
FROM years"""

MASTER_DATA_CHANGES_BY_YEAR = f"""WITH {_PRESENCE}, h AS (
  SELECT user_id, y, min(hashsum) AS hashsum FROM mdm_user_snapshot s JOIN presence p USING (user_id, snapshot_dt)
  GROUP BY user_id, y
), grid AS (
  SELECT u.user_id, years.y FROM (SELECT user_id, min(y) AS fy FROM presence GROUP BY user_id) u
  JOIN years ON years.y >= u.fy
), states AS (
  SELECT g.user_id, g.y, h.hashsum IS NOT NULL AS here, h.hashsum,
    lag(h.hashsum IS NOT NULL) OVER (PARTITION BY g.user_id ORDER BY g.y) AS was_here,
    lag(h.hashsum) OVER (PARTITION BY g.user_id ORDER BY g.y) AS prev_hash,
    row_number() OVER (PARTITION BY g.user_id ORDER BY g.y) AS k
  FROM grid g LEFT JOIN h ON h.user_id = g.user_id AND h.y = g.y
), classes AS (
  SELECT y, CASE
    WHEN here AND k = 1 THEN 'new'
    WHEN here AND NOT was_here THEN 'returned'
    WHEN here AND prev_hash = hashsum THEN 'same'
    WHEN here THEN 'changed'
    WHEN was_here THEN 'deleted'
    ELSE 'absent' END AS change
  FROM states
)
SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS snapshot_dt, change, count(*) AS user_count FROM classes GROUP BY y, change"""

BILLING_YEAR_CALENDAR = f"""WITH {store_cte('ods_billing')}, firsts AS (
  SELECT {_period_year('billing_period')} AS billing_year, min(year(tech_dt)) AS fy
  FROM ods_billing_loaded WHERE del_ind = 0 GROUP BY 1
)
SELECT make_timestamp(years.y, 1, 1, 0, 0, 0) AS tech_dt, billing_year
FROM firsts JOIN range(2013, 2020) years(y) ON years.y >= firsts.fy WHERE billing_year IS NOT NULL"""

BILLING_BY_USER_YEAR = f"""WITH {store_cte('ods_billing')}
SELECT tech_dt, user_id, {_period_year('billing_period')} AS billing_year,
  CAST(sum("sum") / 1000 AS DECIMAL(38,5)) AS billing_sum_rub_th
FROM ods_billing_loaded
WHERE del_ind = 0 AND user_id IS NOT NULL AND billing_period IS NOT NULL AND service IS NOT NULL
  AND tariff IS NOT NULL AND {_PERIOD_OK.format(c='billing_period')}
GROUP BY tech_dt, user_id, 3"""

TRAFFIC_GB_BY_USER_YEAR = f"""WITH {store_cte('ods_traffic')}
SELECT tech_dt, user_id, CAST(year(tech_dt) AS INTEGER) AS year,
  CAST(round(CAST(sum(bytes_received + bytes_sent) AS DECIMAL(38,0)) * 1000000000000 / 1073741824) / 1000000000000
       AS DECIMAL(38,12)) AS traffic_amount_gb
FROM ods_traffic_loaded WHERE del_ind = 0 GROUP BY tech_dt, user_id"""

ISSUE_COUNT_BY_USER_YEAR = f"""WITH {store_cte('ods_issue')}, live AS (
  SELECT * FROM ods_issue_loaded WHERE del_ind = 0
), per_year AS (
  SELECT make_timestamp(years.y, 1, 1, 0, 0, 0) AS tech_dt, years.y, l.hashsum, l.user_id, l.tech_dt AS loaded,
    row_number() OVER (PARTITION BY years.y, l.hashsum ORDER BY l.tech_dt DESC) AS rn
  FROM live l JOIN range(2013, 2020) years(y) ON year(l.tech_dt) <= years.y
  WHERE l.start_time >= make_timestamp(years.y, 1, 1, 0, 0, 0)
    AND l.start_time <= make_timestamp(years.y, 12, 31, 23, 59, 59)
)
SELECT tech_dt, user_id, CAST(y AS INTEGER) AS year, count(DISTINCT hashsum) AS issue_cnt
FROM per_year WHERE rn = 1 GROUP BY tech_dt, user_id, y"""

def attribute_hash_sql(cols: list[str], ts_cols: tuple[str, ...] = ()) -> str:
    """The satellites' change hash: MD5 of the escaped, null-marked attribute texts."""
    return "md5(" + composite_text(cols, ts_cols) + ")"


# Satellites with one live row per key and period: every changed row opens a version at its
# event time (cut to the second) that lasts until the key's next version.
_EVENT_SATS = {
    "dds_sat_payment_prop": ("ods_payment", ["pay_doc_num"], "pay_date",
                             [("payment_sum_rub", '"sum"'), ("payment_dttm", "pay_date")], ["payment_key"]),
    "dds_sat_billing_prop": ("ods_billing", BILLING_KEY, "created_at",
                             [("billing_sum_rub", '"sum"'), ("billing_dttm", "created_at")], ["billing_key"]),
    "dds_sat_traffic_prop": ("ods_traffic", TRAFFIC_KEY, "timestamp_src",
                             [("traffic_dttm", "timestamp_src"), ("traffic_in_b", "bytes_received"),
                              ("traffic_out_b", "bytes_sent")], ["traffic_key"]),
}


def _event_sat_sql(name: str) -> str:
    store, keys, time, attrs, key_cols = _EVENT_SATS[name]
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    attr_sel = ", ".join(f"{src} AS {out}" for out, src in attrs)
    ts_attrs = tuple(out for out, src in attrs if src in ("pay_date", "created_at", "timestamp_src"))
    h = attribute_hash_sql([out for out, _ in attrs], ts_attrs)
    return f"""WITH {store_cte(store)}, src AS (
  SELECT {k}, {attr_sel}, load_dttm, tech_dt, date_trunc('second', {time}) AS eff_dt FROM {store}_loaded
  WHERE del_ind = 0 AND {not_null}
), hashed AS (
  SELECT *, {h} AS hashsum FROM src
), marked AS (
  SELECT *, lag(hashsum) OVER (PARTITION BY {k} ORDER BY tech_dt) AS prev FROM hashed
), versions AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev <> hashsum
)
SELECT {", ".join(f"{_K[c]} AS {c}" for c in key_cols)}, {k}, {", ".join(out for out, _ in attrs)}, load_dttm,
  eff_dt, coalesce(lead(eff_dt) OVER (PARTITION BY {k} ORDER BY eff_dt) - INTERVAL 1 SECOND, {OPEN}) AS exp_dt,
  hashsum
FROM versions"""


DDS_SAT_ISSUE_PROP = f"""WITH {store_cte('ods_issue')}, src AS (
  SELECT hashsum AS hashsum_src, start_time AS issue_start_dttm, end_time AS issue_end_dttm, title AS issue_title,
    description AS issue_note, load_dttm, tech_dt FROM ods_issue_loaded WHERE del_ind = 0 AND hashsum IS NOT NULL
), hashed AS (
  SELECT *, {attribute_hash_sql(['issue_start_dttm', 'issue_end_dttm', 'issue_title', 'issue_note'],
                                ('issue_start_dttm', 'issue_end_dttm'))} AS hashsum FROM src
), marked AS (
  SELECT *, lag(hashsum) OVER (PARTITION BY hashsum_src ORDER BY tech_dt) AS prev FROM hashed
), versions AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev <> hashsum
)
SELECT md5(hashsum_src) AS issue_key, hashsum_src, issue_start_dttm, issue_end_dttm, issue_title, issue_note,
  load_dttm, tech_dt AS eff_dt,
  coalesce(lead(tech_dt) OVER (PARTITION BY hashsum_src ORDER BY tech_dt) - INTERVAL 1 SECOND, {OPEN}) AS exp_dt,
  hashsum
FROM versions"""


def _billing_per_sql(close_missing: bool) -> str:
    """Billing-period versions: attributes follow from the text, so a version changes only by absence."""
    end = ("CASE WHEN max(y) = 2019 THEN " + OPEN + " ELSE make_timestamp(CAST(max(y) AS BIGINT), 12, 31, 23, 59, 59) END"
           if close_missing else OPEN)
    group = "billing_period, y - rn" if close_missing else "billing_period"
    return f"""WITH {store_cte('ods_billing')}, src AS (
  SELECT billing_period, year(tech_dt) AS y, min(load_dttm) AS load_dttm FROM ods_billing_loaded
  WHERE del_ind = 0 AND billing_period IS NOT NULL GROUP BY billing_period, y
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY billing_period ORDER BY y) AS rn FROM src
), versions AS (
  SELECT billing_period, min(y) AS fy, arg_min(load_dttm, y) AS load_dttm, {end} AS exp_dt
  FROM numbered GROUP BY {group}
), parts AS (
  SELECT *, {_period_year('billing_period')} AS billing_year, {_period_year_month('billing_period')} AS billing_year_month
  FROM versions
)
SELECT md5(billing_period) AS billing_per_key, billing_period, billing_year, billing_year_month, load_dttm,
  make_timestamp(CAST(fy AS BIGINT), 1, 1, 0, 0, 0) AS eff_dt, exp_dt,
  {attribute_hash_sql(['billing_year', 'billing_year_month'])} AS hashsum
FROM parts"""


_SNAP_DATES = "(SELECT make_timestamp(y, 1, 1, 0, 0, 0) FROM range(2013, 2020) t(y))"
_MDM_COLS = "user_id, legal_type, district, registered_at, billing_mode, is_vip, hashsum, src_name, load_dttm"

# Master-data history from the yearly snapshots: islands of consecutive presence with equal hash are
# live versions; a gap after a version is one tombstone copying it.
ODS_MDM_USER = f"""WITH snaps AS (
  SELECT DISTINCT {_MDM_COLS}, CAST(year(snapshot_dt) AS BIGINT) AS y FROM mdm_user_snapshot
  WHERE snapshot_dt IN {_SNAP_DATES}
), marked AS (
  SELECT *, CASE WHEN lag(y) OVER w IS NULL OR lag(y) OVER w <> y - 1 OR lag(hashsum) OVER w IS DISTINCT FROM hashsum
                 THEN 1 ELSE 0 END AS is_start
  FROM snaps WINDOW w AS (PARTITION BY user_id ORDER BY y)
), grouped AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY y) AS grp FROM marked
), spans AS (
  SELECT *, max(y) OVER (PARTITION BY user_id, grp) AS ly FROM grouped
), versions AS (
  SELECT *, lead(y) OVER (PARTITION BY user_id ORDER BY y) AS nfy FROM spans WHERE is_start = 1
)
SELECT {_MDM_COLS}, make_timestamp(y, 1, 1, 0, 0, 0) AS eff_dttm,
  CASE WHEN ly = 2019 THEN {OPEN} ELSE make_timestamp(ly, 12, 31, 23, 59, 59) END AS exp_dttm, 0 AS del_ind
FROM versions
UNION ALL
SELECT {_MDM_COLS}, make_timestamp(ly + 1, 1, 1, 0, 0, 0),
  CASE WHEN nfy IS NULL THEN {OPEN} ELSE make_timestamp(nfy - 1, 12, 31, 23, 59, 59) END, 1
FROM versions WHERE ly < 2019 AND (nfy IS NULL OR nfy > ly + 1)"""

PAYMENT_BY_USER_YEAR = f"""WITH {store_cte('ods_payment')}, {store_cte('ods_billing')}, live AS (
  SELECT pay_doc_num, tech_dt, "sum",
    last_value(user_id IGNORE NULLS) OVER w AS uid,
    last_value(billing_period IGNORE NULLS) OVER w AS bp
  FROM ods_payment_loaded WHERE del_ind = 0
  WINDOW w AS (PARTITION BY pay_doc_num ORDER BY tech_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), billed AS (
  SELECT billing_period, min(tech_dt) AS first_dt FROM ods_billing_loaded
  WHERE del_ind = 0 AND billing_period IS NOT NULL GROUP BY billing_period
)
SELECT l.tech_dt, l.uid AS user_id, {_period_year('l.bp')} AS billing_year,
  CAST(sum(l."sum") / 1000 AS DECIMAL(38,5)) AS payment_sum_rub_th
FROM live l JOIN billed b ON b.billing_period = l.bp AND b.first_dt <= l.tech_dt
WHERE l.uid IS NOT NULL AND {_PERIOD_OK.format(c='l.bp')}
GROUP BY l.tech_dt, l.uid, 3"""

USER_YEAR_MEASURES = f"""WITH b AS ({BILLING_BY_USER_YEAR}), p AS ({PAYMENT_BY_USER_YEAR}),
i AS ({ISSUE_COUNT_BY_USER_YEAR}), t AS ({TRAFFIC_GB_BY_USER_YEAR}),
cal AS ({BILLING_YEAR_CALENDAR}),
known AS (
  SELECT make_timestamp(years.y, 1, 1, 0, 0, 0) AS tech_dt, f.user_id
  FROM (SELECT user_id, min(year(snapshot_dt)) AS fy FROM mdm_user_snapshot WHERE snapshot_dt IN {_SNAP_DATES}
        GROUP BY user_id) f JOIN range(2013, 2020) years(y) ON years.y >= f.fy
), u AS (
  SELECT tech_dt, user_id, billing_year AS year, billing_sum_rub_th AS bs, NULL AS ps, NULL AS ic, NULL AS tg FROM b
  UNION ALL SELECT tech_dt, user_id, billing_year, NULL, payment_sum_rub_th, NULL, NULL FROM p
  UNION ALL SELECT tech_dt, user_id, year, NULL, NULL, issue_cnt, NULL FROM i
  UNION ALL SELECT tech_dt, user_id, year, NULL, NULL, NULL, traffic_amount_gb FROM t
)
SELECT u.tech_dt, u.user_id, CAST(u.year AS INTEGER) AS year,
  CAST(coalesce(sum(bs), 0) AS DECIMAL(38,5)) AS billing_sum_rub_th,
  CAST(coalesce(sum(ps), 0) AS DECIMAL(38,5)) AS payment_sum_rub_th,
  CAST(coalesce(sum(ic), 0) AS DECIMAL(38,0)) AS issue_cnt,
  CAST(coalesce(sum(tg), 0) AS DECIMAL(38,12)) AS traffic_amount_gb
FROM u
WHERE EXISTS (SELECT 1 FROM known k WHERE k.tech_dt = u.tech_dt AND k.user_id = u.user_id)
  AND EXISTS (SELECT 1 FROM cal c WHERE c.tech_dt = u.tech_dt AND c.billing_year = u.year)
GROUP BY u.tech_dt, u.user_id, u.year"""

# The yearly fact without its run-clock column: measures summed by the attributes of the user's
# master-data version valid at the end of the load year.
DM_TFCT_AGG_YEAR_MEASURES = f"""WITH m AS ({USER_YEAR_MEASURES}), hist AS ({ODS_MDM_USER}), attrs AS (
  SELECT h.user_id, make_timestamp(years.y, 1, 1, 0, 0, 0) AS tech_dt, h.legal_type, h.district, h.billing_mode,
    strftime(h.registered_at, '%Y%m') AS reg_per, h.is_vip
  FROM hist h JOIN range(2013, 2020) years(y)
    ON h.del_ind = 0 AND h.eff_dttm <= make_timestamp(years.y, 12, 31, 23, 59, 59)
   AND h.exp_dttm >= make_timestamp(years.y, 12, 31, 23, 59, 59)
)
SELECT m.year, md5(a.legal_type) AS segment_key, md5(a.district) AS distr_key, md5(a.billing_mode) AS billing_mode_key,
  md5(a.reg_per) AS reg_per_key, a.legal_type, a.district, a.billing_mode, a.reg_per, a.is_vip AS is_premial_type,
  CAST(sum(m.billing_sum_rub_th) AS DECIMAL(38,5)) AS billing_sum_rub_th,
  CAST(sum(m.payment_sum_rub_th) AS DECIMAL(38,5)) AS payment_sum_rub_th,
  CAST(sum(m.issue_cnt) AS DECIMAL(38,0)) AS issue_cnt,
  CAST(sum(m.traffic_amount_gb) AS DECIMAL(38,12)) AS traffic_amount_gb, m.tech_dt
FROM m JOIN attrs a ON a.user_id = m.user_id AND a.tech_dt = m.tech_dt
GROUP BY m.tech_dt, m.year, a.legal_type, a.district, a.billing_mode, a.reg_per, a.is_vip"""

ORACLE_SQL: dict[str, str] = {
    "ods_mdm_user": ODS_MDM_USER,
    "payment_by_user_year": PAYMENT_BY_USER_YEAR,
    "user_year_measures": USER_YEAR_MEASURES,
    **{n: _event_sat_sql(n) for n in _EVENT_SATS},
    "dds_sat_issue_prop": DDS_SAT_ISSUE_PROP,
    "dds_sat_billing_per": _billing_per_sql(False),
    "dds_sat_billing_per_close_missing": _billing_per_sql(True),
    **{n: _store_sql(n) for n in _STORE},
    **{n: _hub_sql(n) for n in [*_FACT_HUBS, *_MDM_HUBS]},
    **{n: _driving_sql(n) for n in _DRIVING},
    "dds_link_tariff_users": _period_link_sql(["user_id", "tariff"], ["user_key", "tariff_key"]),
    "dds_link_service_users": _period_link_sql(["user_id", "service"], ["user_key", "service_key"]),
    "billing_period_parts": BILLING_PERIOD_PARTS,
    "duplicate_flag_summary": DUPLICATE_FLAG_SUMMARY,
    "payment_documents_across_years": PAYMENT_DOCUMENTS_ACROSS_YEARS,
    "device_sharing_by_year": DEVICE_SHARING_BY_YEAR,
    "ticket_latest_state": TICKET_LATEST_STATE,
    "registered_users_by_year": REGISTERED_USERS_BY_YEAR,
    "master_data_changes_by_year": MASTER_DATA_CHANGES_BY_YEAR,
    "billing_year_calendar": BILLING_YEAR_CALENDAR,
    "billing_by_user_year": BILLING_BY_USER_YEAR,
    "traffic_gb_by_user_year": TRAFFIC_GB_BY_USER_YEAR,
    "issue_count_by_user_year": ISSUE_COUNT_BY_USER_YEAR,
}
