"""Reports on usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histovault.functions.periods import Period, one_second
from histovault.operators.event_time_join import History, join_at_event_time
from histovault.operators.spread import running_sum, slice_busiest
from histovault.plans.tables import load_history
from histovault.plans.user_reports import at_year_ends
from histovault.sources.staging import StagingFeeds
from histovault.sources.store import stored

USAGE_COLUMNS = ["user_id", "timestamp_src", "device_id", "bytes_sent", "bytes_received"]


def with_subscriber_state(usage: DataFrame, master_data: DataFrame, contacts: DataFrame) -> DataFrame:
    """Live usage records with the user's master data and contact data at the time of each.

    Takes ``ods_traffic``, ``ods_mdm_user`` and ``dds_sat_user_prop``.  Records of users who are unknown,
    deleted at the time or haven't paid so far stay, without what isn't known.
    """
    histories = [
        History(master_data.where("del_ind = 0"), ["legal_type", "district", "billing_mode", "is_vip"], "eff_dttm", "exp_dttm"),
        History(contacts, ["user_account", "user_phone"]),
    ]
    return join_at_event_time(usage.where("del_ind = 0").select(*USAGE_COLUMNS), "user_id", "timestamp_src", histories)


def usage_with_subscriber_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every usage record with the subscriber's attributes as they were at that moment."""
    tables = ["ods_traffic", "ods_mdm_user", "dds_sat_user_prop"]
    load = load_history(spark, folder, tables, label="usage")
    return with_subscriber_state(*(load.final(t) for t in tables))


# --------------------------------------------------------------------------------------
# Spells of activity
# --------------------------------------------------------------------------------------
QUIET_DAYS = 90


def usage_spells(usage: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Each user's spells of activity: a record over ``quiet_days`` days after the one before starts a new spell.

    Takes staged usage records of any year; re-sent ones change nothing.  Records are first reduced to the first and
    last of each user and day, so that a user with very many records has few in their window.  That
    loses no gap, as a gap of a day or more never lies within one.  A spell has ended if it lies that far
    before the latest record of all.
    """
    if quiet_days < 1:
        raise ValueError("spells are told apart by whole days")
    gap = F.expr(f"INTERVAL '{quiet_days}' DAY")
    days = usage.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(F.min("timestamp").alias("first_use"), F.max("timestamp").alias("last_use"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    begins = F.coalesce(F.col("first_use") > F.lag("last_use").over(by_day) + gap, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(by_day))
    spells = numbered.groupBy("user_id", "spell").agg(F.min("first_use").alias("first_use"), F.max("last_use").alias("last_use"), F.count("*").alias("active_days"))
    latest = usage.agg(F.max("timestamp").cast("string")).first()[0]
    ended = F.col("last_use") + gap < F.lit(latest).cast("timestamp_ntz")
    return spells.select("user_id", "first_use", "last_use", "active_days", ended.alias("ended"))


def usage_spells_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of activity of every user, to find dormant and returning ones."""
    return usage_spells(StagingFeeds(spark, folder).traffic)


USAGE_SPELLS_BY_USER = """
WITH step AS (
  SELECT user_id, timestamp, coalesce(timestamp > lag(timestamp) OVER w + INTERVAL 90 DAY, true) AS begins
  FROM stg_traffic WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY timestamp) AS spell FROM step)
SELECT user_id, min(timestamp) AS first_use, max(timestamp) AS last_use, count(DISTINCT timestamp::DATE) AS active_days,
  max(timestamp) + INTERVAL 90 DAY < (SELECT max(timestamp) FROM stg_traffic) AS ended
FROM numbered GROUP BY user_id, spell
"""


# --------------------------------------------------------------------------------------
# Devices held at the same time
# --------------------------------------------------------------------------------------
def peak_devices(held: DataFrame) -> DataFrame:
    """The most devices that each user held at one second, and when they first did.

    Takes ``dds_link_device_users``, in which no two rows of a device overlap.  Each holding adds one at its start
    and takes one away a second after its end.  A sweep over these changes gives the number held at any time, so
    no two holdings are ever compared.  Changes are added up per second first, and users with very many
    are swept in slices of a day.  The peak lasts until the next change, which can only be a fall.
    """
    start, end = F.struct(F.col("eff_dt").alias("since"), F.lit(1).alias("change")), F.struct((F.col("exp_dt") + one_second()).alias("since"), F.lit(-1).alias("change"))
    changes = stored(held.select("user_id", F.inline(F.array(start, end))).groupBy("user_id", "since").agg(F.sum("change").alias("change")).where("change != 0"), "changes")
    swept = running_sum(changes, ["user_id"], slice_busiest(changes, "user_id", F.to_date("since")), [F.col("since")], "change", "devices")
    first = swept.groupBy("user_id", "devices").agg(F.min("since").alias("since"))
    peaks = first.groupBy("user_id").agg(F.max(F.struct("devices", "since")).alias("peak"))
    later = changes.join(peaks, "user_id").where("since > peak.since")
    return later.groupBy("user_id", "peak").agg(F.min("since").alias("falls")).select(
        "user_id", F.col("peak.devices").alias("peak_devices"), F.col("peak.since").alias("peak_from"), (F.col("falls") - one_second()).alias("peak_to"))


def peak_devices_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The most devices each user ever held at the same time, to find resold or shared subscriptions."""
    return peak_devices(load_history(spark, folder, ["dds_link_device_users"], label="peaks").final("dds_link_device_users"))


# --------------------------------------------------------------------------------------
# Distinct devices
# --------------------------------------------------------------------------------------
DEVICE_DIMENSIONS = ["tech_dt", "legal_type", "district", "billing_mode"]
#: Sketches have 2 to the power of this many registers, which keeps the standard error below 1 %.
SKETCH_SIZE = 14


def device_summaries(usage: DataFrame, master_data: DataFrame, periods: list[Period]) -> DataFrame:
    """Usage records and a sketch of their devices for every combination of DEVICE_DIMENSIONS.

    Takes ``ods_traffic`` and ``ods_mdm_user``; attributes are those valid at the end of the load year, and users
    without any drop out.  Records are summed up per user and year before the join, so a busy user is one row in it.
    """
    per_user = usage.where("del_ind = 0").groupBy("tech_dt", "user_id").agg(F.count("*").alias("record_count"), F.hll_sketch_agg("device_id", SKETCH_SIZE).alias("devices"))
    live = master_data.where("del_ind = 0").withColumnsRenamed({"eff_dttm": "eff_dt", "exp_dttm": "exp_dt"})
    attributes = at_year_ends(live, periods).select("user_id", *DEVICE_DIMENSIONS)
    return per_user.join(attributes, ["tech_dt", "user_id"]).groupBy(*DEVICE_DIMENSIONS).agg(
        F.sum("record_count").alias("record_count"), F.hll_union_agg("devices").alias("devices"))


def count_devices(summaries: DataFrame) -> DataFrame:
    """Distinct devices for every subset of DEVICE_DIMENSIONS, from stored summaries alone.

    ``split_by`` names the subset; the other dimensions are null.
    """
    split_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DEVICE_DIMENSIONS])
    counts = summaries.cube(*DEVICE_DIMENSIONS).agg(
        split_by.alias("split_by"), F.sum("record_count").alias("record_count"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("device_count"))
    return counts.select("split_by", *DEVICE_DIMENSIONS, "record_count", "device_count")


def distinct_devices_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices behind usage for every combination of year, segment, district and billing mode."""
    load = load_history(spark, folder, ["ods_traffic", "ods_mdm_user"], label="devices")
    return count_devices(stored(device_summaries(load.final("ods_traffic"), load.final("ods_mdm_user"), load.all_periods), "device-summaries"))
