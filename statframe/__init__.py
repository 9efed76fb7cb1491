"""statframe: survey, salary and speech analytics as composable Spark DataFrame operators.

Layout:
  functions/  column expressions (money parsing, text cleaning, hashing, level text)
  operators/  DataFrame -> DataFrame building blocks (aggregates, statistics, splits,
              regression, text features, classifiers, evaluation, geography)
  sources/    readers with declared schemas (Parquet tables, CSV exports, workbook folders)
  plans/      end-to-end jobs over a folder of tables, one function per job
  streaming/  incremental versions of the survey and speech jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
