"""Spark jobs that roll up an online shop's event log and reconcile results across runs."""

__version__ = "0.1.0"
