"""End-to-end jobs over a folder of stored tables, each ``(spark, tables_dir) -> DataFrame``."""
