"""Retail shelf-space analytics on Spark.

The package turns till lines, planogram feeds, store attributes and rule
tables into the tables a space-planning team needs: clean planograms,
need states, store clusters, section affinities, space-response curves,
shelf allocations, audits, rankings and published plans.

Layout
------
``sources``    declared table schemas, readers and writers
``functions``  column expressions shared by the operators
``operators``  table-to-table steps, ``f(DataFrame, ..., *, params) -> DataFrame``
``plans``      named jobs that compose operators over one folder of tables
``streaming``  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
