"""Report every bill that is still unpaid when it falls due, once, from two streams.

Bills and payments are followed per group of users, with a timer at the next bill's due time.  The timer fires once
both feeds have passed that time, so a bill is decided when no payment that counts can still arrive.  Each state
costs far more to visit than a row, hence one per group rather than one per user or bill.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from histovault.sources.staging import table_path
from histovault.sources.store import new_state_root
from histovault.streaming.store_stream import staged_stream

DAYS_TO_PAY = 60
#: Users are dealt into so many groups by hash.  A stream that goes on from a checkpoint needs the number it began with.
USER_GROUPS = 4096

_DUE = timedelta(days=DAYS_TO_PAY) // timedelta(microseconds=1)
_STATE = "users string"
_MOVE = ["user", "billing_period", "arrived", "is_bill", "pays", "service", "tariff", "created", "cents"]
_UNPAID = "user_id long, billing_period string, due long, cents long"


def _instant(time: str) -> Column:
    """A time without zone as the same instant in UTC."""
    return F.expr(f"make_timestamp(year({time}), month({time}), day({time}), hour({time}), minute({time}), extract(SECOND FROM {time}), 'UTC')")


def _moves(stream: DataFrame, details: dict[str, Column]) -> DataFrame:
    """Rows of one feed with their arrival as event time.

    Spark drops rows up to the watermark, which is a feed's latest arrival.  Rows may arrive at that same instant,
    so their event time is a millisecond later and the watermark as much behind.
    """
    arrival = _instant("load_dttm")
    group = F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).alias("user_group")
    user = F.coalesce(F.col("user_id").cast("string"), F.lit("")).alias("user")
    rows = stream.select(group, user, F.replace("billing_period", F.lit("-"), F.lit("")).alias("billing_period"), F.unix_micros(arrival).alias("arrived"),
                         *[value.alias(name) for name, value in details.items()], (arrival + F.expr("INTERVAL 0.001 SECOND")).alias("seen"))
    return rows.withWatermark("seen", "1 millisecond")


def _take_in(users: dict[str, dict[str, list]], move: tuple) -> None:
    """Add one row to what is known of its user and period; nothing changes once the bill is decided."""
    user, period, arrived, is_bill, pays, service, tariff, created, cents = move
    if not (is_bill or pays):
        return
    known = users.setdefault(user, {}).setdefault(period, [None, None, []])
    if known is None:
        return
    due, paid, lines = known
    if pays:
        known[1] = arrived if paid is None else min(paid, arrived)
    if is_bill:
        known[0] = arrived + _DUE if due is None else min(due, arrived + _DUE)
        lines.append([service, tariff, int(created), int(cents), arrived])


def _asked(due: int, lines: list[list]) -> int:
    """What a bill asks: of each line the latest state that arrived by ``due``, the smallest sum if several are."""
    latest: dict[tuple, tuple] = {}
    for service, tariff, created, cents, arrived in lines:
        if arrived <= due:
            latest[service, tariff] = max(latest.get((service, tariff), (created, -cents)), (created, -cents))
    return -sum(cents for _, cents in latest.values())


def _follow(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the new rows of a group of users; give the bills that are due and unpaid.

    The state has an entry per user and billing period: due time, earliest payment and lines, null once decided.
    It stays, as a line that comes later doesn't make a new bill.
    """
    users = json.loads(state.get[0]) if state.exists else {}
    if not state.hasTimedOut:
        for part in rows:
            for move in zip(*(part[c].tolist() for c in _MOVE)):
                _take_in(users, move)
    watermark, unpaid, timers = state.getCurrentWatermarkMs(), [], []
    for user, periods in users.items():
        for period, known in periods.items():
            if known and known[0] is not None:
                due, paid, lines = known
                if due // 1000 >= watermark:
                    timers.append(due // 1000)
                    continue
                if paid is None or paid > due:
                    unpaid.append((int(user) if user else None, period, due, _asked(due, lines)))
                periods[period] = None
    state.update((json.dumps(users),))
    if timers:
        state.setTimeoutTimestamp(min(timers))
    if unpaid:
        # As objects, whole numbers stay exact beside a null.
        yield pd.DataFrame(unpaid, columns=["user_id", "billing_period", "due", "cents"], dtype=object)


def unpaid_bills(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Bills that no payment has met within DAYS_TO_PAY days: (user_id, billing_period, due_at, billed).

    Takes ``stg_billing`` and ``stg_payment`` as streams in order of arrival.  A bill is all lines of a user
    and period; it falls due so many days after its first line arrived.  Any payment above zero for that
    user and period which arrived by then counts, also one from before the bill.
    """
    cents = (F.col("sum") * 100).cast("long")
    created = F.unix_micros(_instant("created_at"))
    nothing = {"service": F.lit(None).cast("string"), "tariff": F.lit(None).cast("string"), "created": F.lit(0).cast("long"), "cents": F.lit(0).cast("long")}
    lines = _moves(bills, {"is_bill": F.lit(True), "pays": F.lit(False), "service": F.col("service"), "tariff": F.col("tariff"), "created": created, "cents": cents})
    # Payments that don't count stay among the rows, as they too show how far the feed has come.
    pays = F.expr("coalesce(sum > 0 and user_id is not null and billing_period is not null, false)")
    paid = _moves(payments, {"is_bill": F.lit(False), "pays": pays, **nothing})
    found = lines.unionByName(paid).groupBy("user_group").applyInPandasWithState(_follow, _UNPAID, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    due = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, due / 1000000BD)")
    return found.select("user_id", "billing_period", due.alias("due_at"), (F.col("cents").cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias("billed"))


def start_unpaid_bills(spark: SparkSession, bills: str, payments: str, root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write unpaid bills to ``root``/bills as they fall due, until both feeds are drained.

    Progress is kept in ``root``/checkpoint: started again with the same ``root``, the stream goes on where it
    stopped, and every bill is written once.
    """
    streams = (staged_stream(spark, path, table, max_files_per_trigger) for path, table in ((bills, "stg_billing"), (payments, "stg_payment")))
    writer = unpaid_bills(*streams).writeStream.format("parquet").option("path", os.path.join(root, "bills"))
    return writer.option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()


def unpaid_bills_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every bill still unpaid after 60 days, from bills and payments read as streams."""
    root = new_state_root(spark, "unpaid-bills")
    start_unpaid_bills(spark, table_path(folder, "stg_billing"), table_path(folder, "stg_payment"), root).awaitTermination()
    return spark.read.parquet(os.path.join(root, "bills"))


UNPAID_BILLS = """
WITH line AS (
  SELECT *, replace(billing_period, '-', '') AS period,
    min(load_dttm) OVER (PARTITION BY user_id, replace(billing_period, '-', '')) + INTERVAL 60 DAY AS due_at FROM stg_billing),
latest AS (
  SELECT * FROM line WHERE load_dttm <= due_at
  QUALIFY row_number() OVER (PARTITION BY user_id, period, service, tariff ORDER BY created_at DESC, sum) = 1),
bill AS (SELECT user_id, period AS billing_period, due_at, sum(sum)::DECIMAL(38,2) AS billed FROM latest GROUP BY ALL)
SELECT * FROM bill b
WHERE due_at < least((SELECT max(load_dttm) FROM stg_billing), (SELECT max(load_dttm) FROM stg_payment))
  AND NOT EXISTS (SELECT 1 FROM stg_payment p WHERE p.user_id = b.user_id AND replace(p.billing_period, '-', '') = b.billing_period
    AND p.sum > 0 AND p.load_dttm <= b.due_at)
"""
