"""DataFrame -> DataFrame building blocks, grouped by topic."""
