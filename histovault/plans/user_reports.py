"""Reports about users: their balance per billing period and their state at each year's end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.functions.period_text import period_year_month
from histovault.functions.periods import OPEN, Period, ts_lit
from histovault.operators.ods import flag_duplicates
from histovault.plans.store_model import FACT_STORES
from histovault.plans.tables import load_history
from histovault.plans.yearly_load import LoadOptions
from histovault.sources.staging import StagingFeeds

AMOUNT = "decimal(38,2)"


# --------------------------------------------------------------------------------------
# Balance
# --------------------------------------------------------------------------------------
def balances(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Billed, paid and the balance carried forward, per user and billing period.

    ``bills`` and ``payments`` are staged rows of any year.  Of bill lines or payment documents that
    were sent again only the latest row counts.  Malformed and missing periods form the null period,
    which comes first; rows without a user form a user of their own.  Amounts are summed per period
    before the running sum, so a user with many rows has few in its window.
    """
    moves = []
    for name, staged in (("ods_billing", bills), ("ods_payment", payments)):
        store = FACT_STORES[name]
        last = flag_duplicates(staged, store.keys, store.order(), scope=[]).where("del_ind = 0")
        billed, paid = (F.col("sum") if name == side else F.lit(0) for side in ("ods_billing", "ods_payment"))
        moves.append(last.select("user_id", period_year_month(F.col("billing_period")).alias("period"),
                                 billed.cast(AMOUNT).alias("billed"), paid.cast(AMOUNT).alias("paid")))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c) for c in ("billed", "paid")}
    per_period = moves[0].unionByName(moves[1]).groupBy("user_id", "period").agg(*total.values())
    so_far = Window.partitionBy("user_id").orderBy(F.col("period").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return per_period.withColumn("balance", F.sum(F.col("billed") - F.col("paid")).over(so_far).cast(AMOUNT))


def user_balance_by_billing_period(spark: SparkSession, folder: str) -> DataFrame:
    """What each user was billed against what they paid, with the balance carried forward."""
    feeds = StagingFeeds(spark, folder)
    return balances(feeds.billing, feeds.payment)


USER_BALANCE_BY_BILLING_PERIOD = """
WITH bill AS (
  SELECT user_id, billing_period, sum AS amount FROM stg_billing
  QUALIFY row_number() OVER (PARTITION BY user_id, billing_period, service, tariff
    ORDER BY created_at DESC, sum NULLS LAST, src_name NULLS LAST, load_dttm NULLS LAST) = 1),
payment AS (
  SELECT user_id, billing_period, -sum AS amount FROM stg_payment
  QUALIFY row_number() OVER (PARTITION BY pay_doc_num
    ORDER BY pay_date DESC, user_id NULLS LAST, pay_doc_type NULLS LAST, account NULLS LAST, phone NULLS LAST,
      billing_period NULLS LAST, sum NULLS LAST) = 1),
moves AS (SELECT *, true AS is_bill FROM bill UNION ALL SELECT *, false FROM payment),
periods AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(billing_period, '[0-9]{4}-?(0[1-9]|1[0-2])')
      THEN replace(billing_period, '-', '')::INT END AS period,
    coalesce(sum(amount) FILTER (is_bill), 0) AS billed, coalesce(-sum(amount) FILTER (NOT is_bill), 0) AS paid
  FROM moves GROUP BY ALL)
SELECT *, sum(billed - paid) OVER (PARTITION BY user_id ORDER BY period NULLS FIRST) AS balance FROM periods
"""


# --------------------------------------------------------------------------------------
# Profile
# --------------------------------------------------------------------------------------
PROFILE_TABLES = ["dds_hub_users", "dds_link_mdm_user_user", "dds_sat_user_mdm", "dds_sat_user_prop",
                  "dds_link_device_users", "dds_link_tariff_users", "dds_link_service_users"]


def at_year_ends(rows: DataFrame, periods: list[Period]) -> DataFrame:
    """Each row once per period at whose end it is valid, with the period's start as ``tech_dt``."""
    ends = F.array(*[F.struct(p.start_col().alias("tech_dt"), p.end_col().alias("end")) for p in periods])
    valid = F.filter(ends, lambda p: (F.col("eff_dt") <= p["end"]) & (F.col("exp_dt") >= p["end"]))
    return rows.withColumn("tech_dt", F.explode(valid["tech_dt"]))


def user_profiles(tables: dict[str, DataFrame], periods: list[Period]) -> DataFrame:
    """State of every registered user at the end of each period, from the vault tables about users.

    Users deleted by then are there too, with ``is_live`` false.  All joins are on period and user.
    """
    key = ["tech_dt", "user_id"]
    users = tables["dds_hub_users"].withColumn("exp_dt", ts_lit(OPEN))
    users = at_year_ends(users, periods).select("tech_dt", F.col("user_nkey").cast("bigint").alias("user_id"))
    master = at_year_ends(tables["dds_link_mdm_user_user"], periods).select(
        *key, F.lit(True).alias("is_live"), "legal_type", "district", "reg_per", "billing_mode")
    premial = at_year_ends(tables["dds_sat_user_mdm"], periods).select(*key, "premial_type")
    contact = at_year_ends(tables["dds_sat_user_prop"], periods).select(*key, "user_account", "user_phone")
    counts = [at_year_ends(tables[f"dds_link_{what}_users"], periods).groupBy(*key).agg(F.count("*").alias(f"{what}_count"))
              for what in ("device", "tariff", "service")]
    joined = reduce(lambda left, right: left.join(right, key, "left"), [master, premial, contact, *counts], users)
    filled = joined.fillna(False, ["is_live"]).fillna(0, ["device_count", "tariff_count", "service_count"])
    return filled.select(*key, "is_live", "legal_type", "district", "reg_per", "billing_mode", "premial_type",
                         "user_account", "user_phone", "device_count", "tariff_count", "service_count")


def user_profile_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every known user's state at each year's end, so that reports need no validity intervals."""
    load = load_history(spark, folder, PROFILE_TABLES, label="profile")
    return user_profiles({t: load.final(t) for t in PROFILE_TABLES}, LoadOptions().periods)
