"""Structured Streaming stages. Each one can be stopped and restarted from its checkpoint."""
