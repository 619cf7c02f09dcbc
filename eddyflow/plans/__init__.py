"""The jobs, one module per data domain; each job takes ``(spark, data_dir)``."""
