"""Sinks: table replacement, schema-declared loads, text and record files."""
