"""One function per query, each taking ``(spark, table_folder)`` and returning a DataFrame."""
