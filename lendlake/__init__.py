"""lendlake: cleaning, checking and analysing lending-library exports on Spark.

Subpackages:
  functions  Column expressions (missing-value tokens, dates, ids, loan periods, flags)
  operators  DataFrame operators (header normalisation, key checks, joins, audit log)
  sources    CSV and Parquet inputs; catalog-table, JDBC and CSV sinks
  plans      The keyed, strict and audited jobs and their validation reports
  streaming  The same jobs over loan exports arriving as a file stream
"""

__version__ = "0.1.0"
