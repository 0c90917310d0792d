"""Land-change accounting on Spark: builds per-zone dashboard files from yearly clearing maps."""
