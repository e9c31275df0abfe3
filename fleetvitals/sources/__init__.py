"""Input readers and table storage: Parquet snapshots, CSV site lists and the warehouse."""
