"""claimlens: medical claim anomaly scoring on Apache Spark.

The package turns raw claim deliveries into typed tables, applies five fraud
rules, scores providers and claims, and publishes a review queue and report
tables. Every step is a DataFrame -> DataFrame function built on Spark's own
operators, so Catalyst plans and distributes the work.
"""

__all__ = ["config", "schema"]
