"""Retail marts on Spark.

Cleans the raw tables of an online shop (web sessions, page views, item views,
orders, returns, expenses, hires and quits) and builds six marts from them:
session activity, order revenue, client profiles, product sales, an employee
roster and a gap-filled daily profit and loss statement, together with key
tests, source freshness checks, data-quality reports, analytics reports,
incremental upserts and streaming maintenance of the marts.

Every operator is a lazy function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans each mart as a single job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
