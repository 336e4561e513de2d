"""Record migration and data-quality jobs on Spark DataFrames.

The package moves an internet provider's legacy subscriber exports into a
normalized or a wide target schema, provisions portal users, and reports the
records whose contact data, dates or dimension names cannot be migrated as is.

Layout:

* ``functions``  column rules (validation, parsing, contact cleaning, hashing)
* ``operators``  DataFrame building blocks (first/last wins, insert-if-absent,
  upsert, sequential ids, dimension lookups, connected components)
* ``sources``    explicit-schema readers for the legacy exports and sinks for
  target tables and reports
* ``plans``      the migration, audit, provisioning and quality jobs
* ``streaming``  the same jobs over client records that arrive as a stream
"""

__version__ = "0.1.0"
