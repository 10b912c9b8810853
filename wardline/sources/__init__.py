"""Data sources and sinks: the live feed, the raw folder, Parquet datasets and catalog tables."""
