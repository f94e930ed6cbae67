"""Spark-native search, recommendation, segmentation and market analytics over
marketplace listings.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregations and windows, so Catalyst can push filters to
the Parquet scan and plan the shuffles.  ``marketlens.plans.jobs`` wires the
operators into end-to-end jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
