"""Readers for the order tables, the stage streams and the lookups."""
