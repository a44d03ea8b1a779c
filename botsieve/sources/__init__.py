"""Click data sources: captured tables, text logs, topics and synthetic load."""
