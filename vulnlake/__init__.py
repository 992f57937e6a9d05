"""Spark-native analytics for software vulnerability risk.

Turns raw vulnerability-description, exploitation-probability and known-exploited
feeds into clean tables, scores and ranks every vulnerability, summarises risk,
checks data quality, trains a priority classifier, plans remediation in bulk and
analyses the service access log. Every step is a DataFrame operator.
"""

__version__ = "0.1.0"
