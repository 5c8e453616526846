"""Declared schemas, raw-table readers, seed loading and stored tables."""
