"""histovault: a historised telecom data warehouse built on Spark DataFrames.

The library loads raw event feeds (payments, bills, usage records, support
tickets) and yearly master-data snapshots into an operational store, a Data
Vault (hubs, links, satellites) and a yearly star-schema mart.  Every step is
a DataFrame function; a yearly load composes them and persists its state as
Parquet so that a backfill can stop and resume.
"""

__version__ = "0.1.0"
