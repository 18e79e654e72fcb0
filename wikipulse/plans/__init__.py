"""Batch jobs that chain sources, operators and sinks, and the named query catalog."""
