"""Structured Streaming jobs. Each keeps its state under a checkpoint and can be stopped and resumed."""
