"""saldo: receivables and debt-collection analytics on Apache Spark.

The package turns raw real-estate sales, clients, units, instalment schedules and
payment sheets into collection ledgers, arrears reports, pseudonymised extracts and
audited daily runs.  Every step is a lazy DataFrame transformation, so Spark plans,
partitions and shuffles the work.

Subpackages:

* ``functions``  -- column expressions (text cleaning, lenient dates, money, labels,
  salted hashing, number formatting).
* ``operators``  -- DataFrame -> DataFrame steps: sales base, ledgers, receivables,
  data-quality checks, reports and sketches.
* ``sources``    -- typed readers and writers: Parquet tables, CSV, workbooks, JDBC.
* ``plans``      -- end-to-end jobs: the daily run with its audit table, snapshots,
  ledger history and incremental merges.
* ``streaming``  -- Structured Streaming versions of the payment-driven outputs.
* ``queries``    -- one function per named query, taking a session and a folder of
  source tables.
"""

__version__ = "0.1.0"
