"""End-to-end jobs over a data folder holding the raw tables as ``<name>.parquet``."""
