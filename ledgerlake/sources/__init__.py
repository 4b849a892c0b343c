"""Readers of the base tables and landed files, and the table sinks."""
