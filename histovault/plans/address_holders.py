"""Who held an IP address when, through the device that had it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.operators.spread import fill_forward, slice_busiest
from histovault.plans.tables import load_history
from histovault.sources.store import stored


def address_holders(addresses: DataFrame, users: DataFrame) -> DataFrame:
    """Times at which a device had an address and a user held the device.

    Takes ``dds_sat_device`` and ``dds_link_device_users``, in each of which no two rows of a device overlap.
    So of all rows that have begun, only the last of either table can still be valid, and two rows meet
    where the later one begins.  One pass over the starts finds these meetings; comparing all rows of a device
    would take the square of their number.  Times without an address give no row.
    """
    starts = [
        rows.where("eff_dt <= exp_dt").select("device_id", F.col("eff_dt").alias("held_from"), F.struct("exp_dt", value).alias(name))
        for rows, name, value in ((addresses, "address", "device_ip_addr"), (users, "holder", "user_id"))
    ]
    begun = stored(starts[0].unionByName(starts[1], allowMissingColumns=True), "starts")
    met = fill_forward(begun, ["device_id"], slice_busiest(begun, "device_id", F.to_date("held_from")), ["held_from"], ["address", "holder"])
    held = met.withColumn("held_to", F.least("address.exp_dt", "holder.exp_dt"))
    # A row whose partner ended before it began meets nobody.
    return held.where("address.device_ip_addr is not null and holder is not null and held_from <= held_to").select(
        "address.device_ip_addr", "device_id", "holder.user_id", "held_from", "held_to")


def ip_address_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Which subscriber held an IP address at any time, to answer abuse reports and disclosure requests."""
    load = load_history(spark, folder, ["dds_sat_device", "dds_link_device_users"], label="addresses")
    return address_holders(load.final("dds_sat_device"), load.final("dds_link_device_users"))
