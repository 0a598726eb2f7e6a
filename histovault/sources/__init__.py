"""Reading the staging feeds and persisting warehouse state as Parquet."""
