"""claimlens: audit large tables of claim decisions for disparities between groups.

The library is a set of Spark DataFrame jobs.  Raw claim feeds are cleaned into one
current row per policy; approval rates are compared across segments; factors are
screened with chi-square tests; classifiers are trained and their holdout scores are
evaluated.  Every operator takes and returns DataFrames and runs on Spark SQL.

Layout:

* ``claimlens.sources``   -- declared schemas and readers for the landed tables, CSV text parsing
* ``claimlens.functions`` -- Column expressions (amount parsing, bins, keyword rules, lookups, p-values)
* ``claimlens.operators`` -- DataFrame-to-DataFrame operators (cleaning, rates, tests, models, metrics)
* ``claimlens.plans``     -- named jobs that read a data folder and return or write result tables
* ``claimlens.streaming`` -- Structured Streaming versions of the intake, upsert and monitoring jobs
"""

__version__ = "0.2.0"
