"""Named batch jobs over the stored tables; each takes ``(spark, base_dir)``."""
