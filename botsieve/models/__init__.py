"""Spark ML models that detect bots missed by the fixed rules."""
