"""epiflow: public-health case analytics on Apache Spark.

The library lands case records and daily health indicators, cleans them into
typed trusted tables, and answers questions about case distribution, recovery,
mortality, illness duration, vaccination, control measures and intensive-care
load.  Every step is a DataFrame-to-DataFrame function, so Spark's optimizer
plans the whole job and the work is spread over the cluster.

Layout:

* ``functions``  column expressions (date parsing, percentages, age bands ...)
* ``operators``  reusable table operators (renames, audits, grouped rates,
  exact medians, latest versions, heavy hitters ...)
* ``sources``    readers and writers (Parquet/CSV zones, JSON feed, JDBC)
* ``plans``      the analyses and composite jobs built from the operators
* ``streaming``  Structured Streaming versions of the landing jobs
* ``jobs``       one function per named query, taking ``(spark, root)``
"""

__version__ = "0.1.0"
