"""tallyframe: batch and streaming analytics over stock quotes, patents,
staff, customer purchases and plain text, written as Spark DataFrame plans.

Layout:

* ``functions``  column expressions (tokenizing, integer keys, floored maxima, ...)
* ``operators``  reusable DataFrame-to-DataFrame steps (filters, joins, aggregates,
  deduplication, ranking, per-series windows)
* ``sources``    table and text readers, and the text/table writers
* ``plans``      the analytic queries, one module per subject
* ``streaming``  Structured Streaming versions of the running aggregates and ingests
"""

__version__ = "0.1.0"
