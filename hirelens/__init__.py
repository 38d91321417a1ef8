"""Recruiting-marketplace analytics on Apache Spark.

The package turns the operational tables of a recruiting marketplace (job
postings, candidate submissions and their status history, award requests and
replies, hires and payments, a double-entry ledger, vendor contracts and
exchange rates) into reporting tables: hiring funnels, fee splits in local
currency and US dollars, payment timeliness, fiscal-period buckets and
per-employer roll-ups.

Layout:

* ``sources``   - declared schemas, table readers and table writers.
* ``functions`` - column expressions (flags, value maps, date arithmetic, money).
* ``operators`` - reusable DataFrame operators (as-of join, interval join,
  top row per group, signed ledger sums).
* ``plans``     - the reports, one function per query, built from the above.
* ``streaming`` - incremental versions of two reports on Structured Streaming.
* ``jobs``      - entry points taking ``(spark, root)`` that read the tables
  under ``root`` and return a report DataFrame.
"""

__version__ = "0.1.0"
