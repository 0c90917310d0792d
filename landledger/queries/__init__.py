"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` contains a store."""
