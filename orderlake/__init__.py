"""orderlake: Spark-native batch and streaming jobs for marketplace order data.

The library turns raw order and customer extracts (CSV export files or
Parquet copies of them) into a cleaned, customer-enriched warehouse table and
per-state reports.  Every step is a DataFrame -> DataFrame transform built
from Spark's own functions, so Catalyst plans the whole job and the work is
partitioned across the cluster.

Subpackages:

* ``functions``  -- Column helpers: missing-value tokens, zero padding, case
  mapping, timestamp parsing.
* ``operators``  -- DataFrame transforms: cleaning, joins, aggregates, upserts
  and data-quality checks.
* ``sources``    -- CSV export files, Parquet, JDBC and the warehouse table.
* ``plans``      -- Whole jobs composed from the above (ingest, ETL run,
  reports, incremental runs).
* ``streaming``  -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
