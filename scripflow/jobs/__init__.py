"""Entry points that read input locations, run operators and publish tables and reports."""
