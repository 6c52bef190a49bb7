"""vaultline: a Spark-native banking data warehouse.

Daily full-snapshot extracts of a core banking system (customers, accounts,
cards, loans, collateral, securities) and two transaction feeds become
cleaned staging tables, type-2 history dimensions and daily fact tables.
Everything is expressed with the DataFrame API so Catalyst plans it and the
work spreads over the cluster.

Packages:

* ``sources``   -- declared extract schemas, CSV extracts, partitioned table
  writes, table load history and the warehouse layout.
* ``functions`` -- column expressions: fingerprints, masking, codes, dates.
* ``operators`` -- generic operators: gap-free surrogate keys, type-2 history,
  merge/upsert, data-quality checks, reads of earlier table versions.
* ``plans``     -- the banking jobs: staging, dimensions, facts, the daily load,
  and reports over the finished tables.
* ``streaming`` -- Structured Streaming versions of the transfer jobs.
"""

__version__ = "0.1.0"
