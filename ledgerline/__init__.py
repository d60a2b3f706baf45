"""Governed retail analytics on Spark.

Landing files are conformed to column contracts and masked (bronze), enriched through
joins and derived columns (silver), validated with scored quality checks that quarantine
failing rows, loaded into catalog tables, and summarised into KPI tables (gold) with an
audit trail. Every step is a DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
