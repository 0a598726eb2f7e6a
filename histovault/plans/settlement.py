"""Which payment paid which bill: each user's money settles their bills, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.operators.ods import flag_duplicates
from histovault.operators.spread import BUSIEST_KEYS, busiest, fill_forward, running_sum, slice_busiest
from histovault.plans.store_model import FACT_STORES
from histovault.sources.staging import StagingFeeds
from histovault.sources.store import stored

AMOUNT = "decimal(38,2)"
#: More than anyone can owe.
ENDLESS = "1" + "0" * 30


def _latest(staged: DataFrame, store: str) -> DataFrame:
    """Of bill lines or payment documents that were sent again, the latest row."""
    return flag_duplicates(staged, FACT_STORES[store].keys, FACT_STORES[store].order(), scope=[]).where("del_ind = 0").drop("del_ind")


def _moves(rows: DataFrame, name: str, time: str, known_by: list[str], owed_if: str) -> DataFrame:
    """What a table's rows add to a user's debts and money; ``known_by`` tells rows of one time apart."""
    return rows.where("sum != 0").select(
        "user_id", F.struct(*known_by, time).alias(name), F.col(time).alias("at"), F.expr(owed_if).alias("owed"),
        (F.col("sum") < 0).alias("reversed"), F.abs("sum").cast(AMOUNT).alias("amount"))


def allocate(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Parts of bill lines with the payment that paid each, null for the part still owed.

    ``bills`` and ``payments`` are staged rows of any year, of which the latest per line and document
    counts.  A refund takes money in its turn like a bill line, a negative bill line gives some like a
    payment; neither gives rows.  Payments without a user pay nothing.

    Each user's debts, laid end to end by time, cover a stretch of money; so do their payments.  A payment
    pays the lines whose intervals it overlaps.  All interval starts are put in order, and at each the last
    debt and the last payment begun are the two that meet there.  So the work grows with the number of lines and
    payments, not with their product, and users with very many rows are spread over tasks.
    """
    bill = _moves(_latest(bills, "ods_billing"), "bill", "created_at", ["billing_period", "service", "tariff"], "sum > 0")
    paid = _latest(payments, "ods_payment").where("user_id is not null")
    payment = _moves(paid, "payment", "pay_date", ["pay_doc_type", "pay_doc_num"], "sum < 0")
    moves = stored(bill.unionByName(payment, allowMissingColumns=True), "moves")
    # At one time bill lines are due before refunds, and payments give before negative lines.
    order = ["at", "reversed", *[F.col(c).asc_nulls_last() for c in ("bill.billing_period", "bill.service", "bill.tariff", "payment.pay_doc_type", "payment.pay_doc_num")]]
    day = slice_busiest(moves, "user_id", F.to_date("at"))
    laid = stored(running_sum(moves, ["user_id", "owed"], day, order, "amount", "until"), "moves")

    start = (F.col("until") - F.col("amount")).cast(AMOUNT).alias("start")
    spans = laid.select("user_id", start, "owed", F.struct("until", "bill").alias("debt"), F.struct("until", F.lit(True).alias("given"), "payment").alias("money"))
    debts = spans.where("owed").drop("owed", "money")
    money = spans.where("not owed").drop("owed", "debt")
    # Behind all money of a user lies an endless stretch that nobody gave.
    given = laid.groupBy("user_id").agg(F.coalesce(F.sum(F.when(~F.col("owed"), F.col("amount"))), F.lit(0)).cast(AMOUNT).alias("start"))
    nobody = F.struct(F.lit(ENDLESS).cast(AMOUNT).alias("until"), F.lit(False).alias("given"), F.lit(None).cast(money.schema["money"].dataType["payment"].dataType).alias("payment"))
    starts = debts.unionByName(money.unionByName(given.select("user_id", "start", nobody.alias("money"))), allowMissingColumns=True)

    widths = {r["user_id"]: int(r["most"] / BUSIEST_KEYS) + 1 for r in busiest(laid, "user_id", F.max("until").alias("most"))}
    width = F.create_map(*[F.lit(x) for pair in widths.items() for x in pair]) if widths else F.create_map().cast("map<bigint,int>")
    part = F.floor(F.col("start") / F.try_element_at(width, F.col("user_id")))
    met = fill_forward(starts, ["user_id"], part, ["start"], ["debt", "money"])
    amount = F.least("debt.until", "money.until") - F.col("start")
    parts = met.withColumn("amount", amount.cast(AMOUNT)).where("amount > 0 and debt.bill is not null and (money.payment is not null or not money.given)")
    return parts.select("user_id", *[f"debt.bill.{c}" for c in ("billing_period", "service", "tariff", "created_at")],
                       "money.payment.pay_doc_num", "money.payment.pay_date", "amount")


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Which payment paid which bill, and what is still owed."""
    feeds = StagingFeeds(spark, folder)
    return allocate(feeds.billing, feeds.payment)


PAYMENT_ALLOCATION = """
WITH bill AS (
  SELECT * FROM stg_billing
  QUALIFY row_number() OVER (PARTITION BY user_id, billing_period, service, tariff
    ORDER BY created_at DESC, sum NULLS LAST, src_name NULLS LAST, load_dttm NULLS LAST) = 1),
payment AS (
  SELECT * FROM stg_payment
  QUALIFY row_number() OVER (PARTITION BY pay_doc_num
    ORDER BY pay_date DESC, user_id NULLS LAST, pay_doc_type NULLS LAST, account NULLS LAST, phone NULLS LAST,
      billing_period NULLS LAST, sum NULLS LAST) = 1),
move AS (
  SELECT user_id, sum > 0 AS owed, created_at AS moved_at, sum < 0 AS reversed, abs(sum)::DECIMAL(38,2) AS amount, true AS is_bill,
    billing_period, service, tariff, created_at, NULL AS pay_doc_type, NULL AS pay_doc_num, NULL AS pay_date FROM bill WHERE sum <> 0
  UNION ALL
  SELECT user_id, sum < 0, pay_date, sum < 0, abs(sum), false, NULL, NULL, NULL, NULL, pay_doc_type, pay_doc_num, pay_date
  FROM payment WHERE sum <> 0 AND user_id IS NOT NULL),
span AS (
  SELECT *, sum(amount) OVER (PARTITION BY user_id, owed ORDER BY moved_at, reversed, billing_period NULLS LAST, service NULLS LAST,
    tariff NULLS LAST, pay_doc_type NULLS LAST, pay_doc_num NULLS LAST ROWS UNBOUNDED PRECEDING) AS until
  FROM move),
money AS (
  SELECT user_id, until - amount AS start, until, is_bill, pay_doc_num, pay_date FROM span WHERE NOT owed
  UNION ALL
  SELECT user_id, coalesce(sum(amount) FILTER (NOT owed), 0), 1e30::DECIMAL(38,2), false, NULL, NULL FROM span GROUP BY user_id)
SELECT d.user_id, d.billing_period, d.service, d.tariff, d.created_at, m.pay_doc_num, m.pay_date,
  least(d.until, m.until) - greatest(d.until - d.amount, m.start) AS amount
FROM span d JOIN money m ON d.user_id = m.user_id AND m.start < d.until AND m.until > d.until - d.amount
WHERE d.owed AND d.is_bill AND NOT m.is_bill
"""
