"""Clickstream bot detection on Apache Spark, for batch and streaming data."""
