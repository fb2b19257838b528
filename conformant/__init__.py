"""conformant: harmonise multi-country retail feeds into a validated warehouse on Spark.

The package is layered:

* ``functions`` - column expressions (text cleaning, locale dates and prices,
  global ids, surrogate keys, calendar attributes);
* ``operators`` - DataFrame to DataFrame building blocks (harmonisation,
  data-quality rules, lookups, dimensions, line numbering);
* ``sources`` - raw feed readers, fixed catalogs and table sinks;
* ``plans`` - the retail warehouse: Silver tables, Gold star schema, reports,
  audits, analytics and the batch jobs that write them;
* ``streaming`` - incremental versions (latest-state upserts, history,
  continuous ingestion and aggregation).
"""

__version__ = "0.1.0"
