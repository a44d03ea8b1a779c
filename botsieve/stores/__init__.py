"""Keyed stores for the click history and the bot registry, backed by Parquet or an external connector."""
