"""Readers and writers for input tables, vendor formats and stored outputs."""
