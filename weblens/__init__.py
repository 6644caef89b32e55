"""weblens: website KPIs from web-server access logs, as Spark DataFrame jobs.

The package turns raw combined-format log lines into typed access records and
computes traffic KPIs from them: views per tracked page, distinct and running
distinct client addresses, hourly traffic, referrer domains and user agents,
plus sessions, data-quality checks, approximate summaries and streaming
versions of the reports. Every operator is a DataFrame-to-DataFrame function
made of built-in Spark SQL expressions, so Catalyst plans and optimizes it.
"""

__version__ = "0.1.0"
