"""Column expressions shared by the plans; all built from ``pyspark.sql.functions``."""
