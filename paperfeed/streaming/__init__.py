"""Incremental jobs over a stream of new log rows, with restart-safe stored tables."""
