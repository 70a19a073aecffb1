"""Writes and DataFrame transforms that work on any schema, key and partition columns."""
