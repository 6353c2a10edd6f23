"""Clinical record cleaning, combining and reporting on Apache Spark.

Modules:

* ``functions`` -- column expressions (date parsing, text normalisation,
  symptom score extraction, share formatting).
* ``operators`` -- generic DataFrame-to-DataFrame steps (renames, fills,
  clamps, exact quantiles, joins, profiling, ordering, splitting).
* ``sources`` -- CSV, Parquet, Excel workbook and JDBC readers and writers.
* ``plans`` -- the table cleaners, the wide-table join, reports and batch jobs.
* ``streaming`` -- incremental cleaning and daily counts with Structured Streaming.
* ``runs`` -- one function per named job, reading raw tables from a folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
