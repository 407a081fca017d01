"""Site-search analytics on Spark.

Turns raw site-search exports (searches, clicks, keywords) into a click-level
table, daily engagement metrics, daily top lists and BI-ready reports, with
daily incremental loads, data-quality checks, run logs and streaming variants.
Every job is a DataFrame plan that Spark partitions and shuffles; nothing
passes whole through the driver.
"""

__version__ = "0.1.0"
