"""Daily subscription and product-usage reporting on Spark.

The package turns subscription tables (status records, coupon activity, coupon
rates, trial signups, precomputed totals) and product-usage exports (page and
feature events with audience membership) into dated metrics, JSON hand-off
documents, usage summaries and a short daily text report.

Layout:

* ``sources``   - declared schemas, table readers and writers.
* ``functions`` - column expressions shared by the jobs (dates, coupon tests, keys).
* ``operators`` - the DataFrame transformations, one module per subject.
* ``plans``     - the daily entry points that compose operators and store results.
* ``streaming`` - incremental versions of the aggregations over arriving rows.
* ``runs``      - one ready-to-run function per job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
