"""End-to-end jobs. Each job takes ``(spark, folder)`` and reads its tables from the folder."""
