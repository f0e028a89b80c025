"""caselab: Spark-native analytics for tabular case studies.

The library turns raw tables into decisions with DataFrame operators that
compose through ``df.transform``:

* ``caselab.sources``   readers and writers (CSV, delimited text, ORC, Parquet)
* ``caselab.functions`` column expressions (text, dates, clocks, bands)
* ``caselab.operators`` profiling, cleaning, joins, aggregates, windows,
  statistics, feature preparation, models, clustering and evaluation
* ``caselab.plans``     ready-made analyses per domain (trips, tickets,
  funding, rides, loans, cars, territories, leads, churn, digits)
* ``caselab.streaming`` incremental versions of the trip load and the
  ticket counts
"""

__version__ = "0.1.0"
