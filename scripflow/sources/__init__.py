"""Explicit schemas, readers and crash-safe writers."""
