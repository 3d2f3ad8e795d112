"""epispark: Spark-native cleaning, quality reporting and rate computation for
disease-surveillance data.

The library turns raw hospital discharge submissions, reportable-disease case
reports and county population denominators into typed clean tables,
data-quality ledgers and incidence, hospitalisation and case-fatality rates.
Every step is a lazy DataFrame transformation built from Spark SQL
expressions, so the same code runs on a laptop or a cluster.

Layout:

* ``functions``  column expressions (trimming, key padding, date parsing,
  code lists, half-even rounding)
* ``operators``  reusable DataFrame -> DataFrame steps (deduplication,
  denominator joins, profiles, frequency tables, quality ledgers)
* ``sources``    declared schemas, table readers, CSV export, audit tables
* ``plans``      the surveillance jobs composed from the operators
* ``streaming``  Structured Streaming versions of the maintained tables
* ``catalog``    every named job as a function of (spark, data_dir)
"""

__version__ = "0.1.0"
