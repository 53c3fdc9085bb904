"""cardlake: card and transaction analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  - column expressions (date parsing, cost formula, audit columns).
* ``sources``    - reading and writing tables: Parquet folders, CSV files, the JSON
  quality report, typed loads, partitioned and clustered tables, retention.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks: reports, feed
  integration, data-quality checks, business rules, percentiles, versioned merges.
* ``plans``      - end-to-end jobs that read a folder of tables and return a result.
* ``streaming``  - Structured Streaming versions of the feed and posting jobs.
"""

__version__ = "0.1.0"
