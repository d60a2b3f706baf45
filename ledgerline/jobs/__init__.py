"""Jobs over one landing folder: each takes ``(spark, landing_dir)`` and returns a DataFrame."""
