"""meterbook: usage metering, billing and service-health analytics on Spark.

Every job is a function from DataFrames to a DataFrame. Prices, plans, rules and
limits are ordinary tables, joined in by broadcast when their size is bounded.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
