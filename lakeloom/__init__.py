"""lakeloom: batch ETL, dimensional modelling and reporting on Apache Spark.

The package turns raw song catalogues, app activity logs, daily CSV event
files, bike-share feeds and payroll files into star schemas, query-first
lookup tables and reports.  Everything is expressed with the DataFrame and
Spark SQL APIs so Catalyst plans it and the work scales with the cluster.

Subpackages:
    functions  column expressions (calendar parts, durations, ages, exact rounding)
    sources    readers and writers (JSON trees, CSV folders, tables, JDBC)
    operators  reusable operators (merges, dense keys, checks, lookup layout, top-k)
    plans      the jobs and reports of each subject area
    streaming  continuous versions of the ingest jobs
"""

__version__ = "0.1.0"
