"""Runnable jobs: each takes ``(spark, data_dir)``, reads the input tables and returns a DataFrame."""
