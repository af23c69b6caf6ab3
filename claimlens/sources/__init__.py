"""Declared schemas, table readers and CSV text parsing."""
