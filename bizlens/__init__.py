"""bizlens: business and operations analytics as Spark DataFrame jobs.

The package is organised the way a Spark job is:

* ``sources``   - explicit schemas for the raw tables, readers and writers.
* ``functions`` - Column-level helpers (rounding, safe division, date parsing,
  p-values) that stay inside Spark's JVM expressions.
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (deduplication, skew-safe "next row", spines, shares, top-per-group).
* ``plans``     - the analyses themselves, one module per business domain.
  Every public query there takes ``(spark, data_dir)`` and returns a lazy
  DataFrame; the SQL beside it states the same result for DuckDB.
* ``streaming`` - Structured Streaming versions of the jobs that must keep
  results current as rows arrive late and repeated.
"""

__version__ = "0.1.0"
